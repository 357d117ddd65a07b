"""File formats at the edges of the pipeline: JSON events, header CSV, Parquet.

Readers always take an explicit schema.  Writers overwrite or append whole
folders; the partitioned writer rebalances rows by their partition values so
each partition gets few files even when one value is hot.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.schemas import APP_EVENTS

# Timestamps in JSON and CSV files: ISO 8601 in UTC, microseconds kept.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
ISO_MICROS_OUT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_events_json(
    spark: SparkSession, path: str, multiline: bool = False, schema: T.StructType = APP_EVENTS
) -> DataFrame:
    """Read raw events from JSON Lines or from pretty-printed JSON arrays.

    ``multiline=True`` reads files that each hold one JSON array spread over
    many lines; otherwise every line is one object.  Missing fields are NULL.
    """
    return (
        spark.read.schema(schema)
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
        .option("timestampFormat", ISO_MICROS)
        .json(path)
    )


def write_csv(
    df: DataFrame,
    path: str,
    order_by: list[str] | None = None,
    single_file: bool = False,
    timestamp_format: str = ISO_MICROS_OUT,
) -> None:
    """Overwrite ``path`` with header CSV, optionally sorted and as one file.

    Sorting is a range-partitioned global sort; ``single_file`` funnels the
    sorted rows through one task and is meant for small outputs only.
    """
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    if single_file:
        out = out.coalesce(1)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("timestampFormat", timestamp_format)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def convert_json_to_csv(spark: SparkSession, json_path: str, output_path: str, multiline: bool = False) -> int:
    """Copy raw JSON events unchanged to header CSV; returns the copied row count.

    The count is observed while writing, so the events are read once.
    """
    events = read_events_json(spark, json_path, multiline)
    seen = Observation("copied")
    write_csv(events.observe(seen, F.count(F.lit(1)).alias("rows")), output_path)
    return int(seen.get["rows"])


def _csv_reader(spark: SparkSession, schema: T.StructType, header: bool):
    # A quoted empty field is empty text and an unquoted one NULL, values may
    # hold line breaks, and spaces and tabs are kept.
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def _all_text(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def _typed(text: "F.Column", field: T.StructField, timestamp_format: str):
    if isinstance(field.dataType, T.TimestampType):
        return F.coalesce(
            F.try_to_timestamp(text, F.lit(timestamp_format)),
            F.try_to_timestamp(text, F.lit(ISO_MICROS)),
        ).alias(field.name)
    if isinstance(field.dataType, T.StringType):
        return text.alias(field.name)
    return text.try_cast(field.dataType).alias(field.name)


def _csv_headers(spark: SparkSession, path: str) -> DataFrame:
    """The first line of every file below ``path``, as (file_path, header)."""
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block")
    )
    first = lines.where("block = 0").withColumn("line", F.monotonically_increasing_id())
    return first.groupBy("file_path").agg(F.min_by("value", "line").alias("header"))


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
) -> DataFrame:
    """Read header CSV files, matching columns by header name, never by position.

    Files in one folder may list the columns in different orders and in any
    case.  Columns that are not declared are ignored, and declared ones that a
    file lacks are NULL.  A file whose header names no declared column raises
    ``ValueError``.  Data rows are joined to their file's header (one row per
    file, sent to every task, so that the data stays in place).  Text is kept as written, spaces and tabs included; values that do
    not fit their type become NULL.
    """
    names = [f.name for f in schema.fields]
    lines = _csv_headers(spark, path)
    # Commas inside quoted names only make this bound larger than needed.
    width = lines.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1
    positional = [f"c{i}" for i in range(width)]
    cells = F.from_csv("header", F.lit(_all_text(positional).simpleString()[7:-1].replace(":", " ")), {"escape": '"'})
    headers = lines.select("file_path", cells.alias("h"))
    titles = [F.lower(F.trim(F.regexp_replace(F.col(f"h.{c}"), "^\ufeff", ""))) for c in positional]
    place = {n: F.array_position(F.array(*[F.coalesce(t, F.lit("")) for t in titles]), n.lower()) for n in names}
    headers = headers.select("file_path", "h", F.struct(*[p.alias(n) for n, p in place.items()]).alias("at"))
    unknown = headers.where(F.greatest(*[F.col("at")[n] for n in names], F.lit(0)) == 0).select("file_path").first()
    if unknown:
        raise ValueError(f"the header of {unknown.file_path} names none of the columns {', '.join(names)}")
    raw = _csv_reader(spark, _all_text(positional), header=False).csv(path)
    raw = raw.select(F.struct(*positional).alias("cells"), F.array(*positional).alias("row"), F.col("_metadata.file_path").alias("file_path"))
    rows = raw.join(F.broadcast(headers), "file_path").where(~F.col("cells").eqNullSafe(F.col("h")))
    found = {n: F.when(F.col("at")[n] > 0, F.get("row", (F.col("at")[n] - 1).cast("int"))) for n in names}
    return rows.select(*[_typed(found[f.name], f, timestamp_format) for f in schema.fields])


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a curated Parquet table."""
    df.write.mode(mode).parquet(path)


def write_partitioned(
    df: DataFrame, path: str, by: list[str], mode: str = "append", dynamic: bool = False
) -> None:
    """Write Parquet partitioned by ``by``, few files per partition.

    Rows are rebalanced on the partition columns before the write: adaptive
    execution splits a hot partition value over several tasks and merges
    small ones, so no task receives an unbounded share.  While writing, the
    minimum coalesced partition size is lowered so that a small input with
    many partition values (an hourly table) still spreads over all cores
    instead of one task writing every folder.  ``dynamic`` with overwrite
    mode replaces only the partitions present in ``df``.
    """
    spark = df.sparkSession
    key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "16KB")
    try:
        writer = df.hint("rebalance", *by).write.mode(mode).partitionBy(*by)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(path)
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def compact_table(spark: SparkSession, src: str, dst: str, target_bytes: int = 128 * 1024 * 1024) -> int:
    """Rewrite the Parquet table at ``src`` into ``dst`` as fewer, larger files.

    The scan itself packs small files into tasks of about ``target_bytes``, and each task writes
    what it read, so no rows are shuffled.  The source is left untouched.  Returns the number of
    files.
    """
    packing = {
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.files.minPartitionNum": "1",
    }
    before = {key: spark.conf.get(key, None) for key in packing}
    try:
        for key, value in packing.items():
            spark.conf.set(key, value)
        spark.read.parquet(src).write.mode("overwrite").parquet(dst)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    return len(spark.read.parquet(dst).inputFiles())


def cluster_table(df: DataFrame, path: str, user_col: str, time_col: str, files: int = 64) -> None:
    """Write a table so that the rows of one user, or of one hour, lie in few of its files.

    Rows are cut into ranges of users, and each range into slices of time.  A range gets files in
    proportion to its rows, so a very active account is spread over more slices of time instead
    of filling one file.  Filters on either column then skip most files by their statistics.
    """
    ranges = max(1, math.isqrt(files))
    placed = df.repartitionByRange(ranges, user_col).withColumn("__range", F.spark_partition_id()).checkpoint()
    micros = F.unix_micros(F.col(time_col))
    steps = [n / files for n in range(1, files)]
    # One row per range of users.
    stats = placed.groupBy("__range").agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(micros, steps, 10_000).alias("times")).orderBy("__range").collect()
    total, first, edges = sum(r.n for r in stats), 0, []
    for r in stats:
        slices = (files - len(stats)) * r.n // total + 1
        times = r.times or []
        cuts = sorted({times[round(k * files / slices) - 1] for k in range(1, slices)}) if times else []
        edges.append((r["__range"], first, cuts))
        first += len(cuts) + 1
    table = df.sparkSession.createDataFrame(edges, "__range int, first int, cuts array<long>")
    later = F.size(F.filter("cuts", lambda c: F.coalesce(micros, F.lit(-(2**62))) > c))
    target = placed.join(F.broadcast(table), "__range").withColumn("__file", F.col("first") + later)
    target.repartitionById(max(1, first), F.col("__file")).select(df.columns).write.parquet(path)
