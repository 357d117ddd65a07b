"""Batch jobs that read raw inputs and write tables.

Each returns what it wrote, read back, so a caller sees exactly the stored
rows.  Output folders default to fresh folders below spark.checkpoint.dir.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.operators import features as feat
from usagelens.operators import funnels as fun
from usagelens.operators import spans as sp
from usagelens.operators import usage as ops
from usagelens.operators.reach import reach_by_range
from usagelens.operators.sequences import gap_sessions
from usagelens.operators.users import enrich_users
from usagelens.plans.common import PROCESSED_AT, RECENT_AS_OF, USERS_AS_OF, prepare, table, wall_clock
from usagelens.schemas import PAYLOAD_EVENTS_TEXT, USAGE
from usagelens.session import checkpoint_root, work_dir
from usagelens.sources import (
    cluster_table,
    compact_table,
    read_csv_table,
    read_events_json,
    write_csv,
    write_parquet,
    write_partitioned,
)
from usagelens.sources.tables import table_path
from usagelens.streaming.jobs import split_late_events

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("event_count", T.LongType()),
    ]
)

USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("user_segment", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("join_date", T.DateType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("tenure_days", T.IntegerType()),
    ]
)

CSV_TIME = "yyyy-MM-dd HH:mm:ss"


def _read_payload(spark: SparkSession, source: str, source_format: str) -> DataFrame:
    reader = spark.read.schema(PAYLOAD_EVENTS_TEXT)
    if source_format == "csv":
        return reader.option("header", True).option("escape", '"').csv(source)
    return reader.parquet(source)


def hourly_aggregation_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    source_format: str = "parquet",
    single_file: bool = False,
) -> DataFrame:
    """Text-column payload events to hourly counts, written as sorted header CSV.

    Reads with an all-text schema, parses the time (NULL when unparseable),
    extracts the feature by the pattern rule, counts per (hour, user,
    feature) and overwrites ``out_dir`` with CSV sorted by the key.
    """
    prepare(spark)
    source = source or table_path(data_dir, "payload_events")
    hourly = ops.payload_hourly_usage(_read_payload(spark, source, source_format))
    out_dir = out_dir or work_dir(spark, "feature_usage_hourly")
    write_csv(
        hourly,
        out_dir,
        order_by=["window_start", "user_id", "feature"],
        single_file=single_file,
        timestamp_format=CSV_TIME,
    )
    return wall_clock(read_csv_table(spark, out_dir, HOURLY_SCHEMA, CSV_TIME))


def user_enrichment_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of=USERS_AS_OF
) -> DataFrame:
    """Registrations to the users dimension, written as header CSV (overwriting)."""
    users = enrich_users(table(spark, data_dir, "registrations"), as_of)
    out_dir = out_dir or work_dir(spark, "users")
    write_csv(users, out_dir)
    return read_csv_table(spark, out_dir, USERS_SCHEMA)


def windowed_hourly_etl(spark: SparkSession, json_path: str, out_dir: str, multiline: bool = True) -> DataFrame:
    """Raw JSON events to tumbling one-hour counts per user and feature, as Parquet."""
    prepare(spark)
    events = read_events_json(spark, json_path, multiline)
    write_parquet(ops.hourly_usage_windowed(events), out_dir)
    return wall_clock(spark.read.parquet(out_dir))


def feature_ranking_from_events(spark: SparkSession, data_dir: str, processed_at=PROCESSED_AT) -> DataFrame:
    """Flagship: raw events -> hourly usage -> staging -> popularity -> ranking mart."""
    hourly = ops.hourly_usage(table(spark, data_dir, "app_events"))
    staged = ops.staged_core(ops.stage_usage(hourly, processed_at))
    return feat.ranked_features(feat.feature_popularity(staged))


def events_to_marts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, processed_at=PROCESSED_AT
) -> DataFrame:
    """Hourly run: payload events -> hourly table -> staged usage -> ranking mart.

    Each stage is written and the next one reads the stored table, so a
    failure resumes from the last written stage.
    """
    prepare(spark)
    out_dir = out_dir or work_dir(spark, "events_to_marts")
    hourly = ops.payload_hourly_usage(_read_payload(spark, table_path(data_dir, "payload_events"), "parquet"))
    write_parquet(hourly, f"{out_dir}/feature_usage_hourly")
    stored = spark.read.parquet(f"{out_dir}/feature_usage_hourly")
    write_parquet(ops.stage_usage(stored, processed_at), f"{out_dir}/stg_usage")
    staged = ops.staged_core(spark.read.parquet(f"{out_dir}/stg_usage"))
    write_parquet(feat.ranked_features(feat.feature_popularity(staged)), f"{out_dir}/mart_top_features")
    return spark.read.parquet(f"{out_dir}/mart_top_features")


MART_TABLES = [
    "stg_usage",
    "int_feature_popularity",
    "int_usage_by_time",
    "int_user_feature_matrix",
    "int_user_sessions",
    "int_funnel_conversions",
    "mart_dashboard_overview",
    "mart_top_features",
]


def build_marts(usage: DataFrame, funnel_steps: DataFrame, out_dir: str, processed_at=PROCESSED_AT) -> dict:
    """Stage usage, write the intermediate tables and the two marts; return row counts.

    Staged rows are written first and every later table reads the stored
    staging table, so staging runs once.  The intermediate tables depend only
    on it, so their jobs are submitted together and Spark runs them side by
    side; the marts then read the stored popularity and span tables.  Every
    table is overwritten, so a rerun gives the same tables.
    """
    spark = usage.sparkSession
    path = {name: f"{out_dir}/{name}" for name in MART_TABLES}
    write_parquet(ops.stage_usage(usage, processed_at), path["stg_usage"])
    staged = ops.staged_core(spark.read.parquet(path["stg_usage"]))
    _write_all(
        {
            path["int_feature_popularity"]: feat.feature_popularity(staged),
            path["int_usage_by_time"]: ops.usage_by_time(staged),
            path["int_user_feature_matrix"]: ops.user_feature_matrix(staged),
            path["int_user_sessions"]: sp.user_activity_span(staged),
            path["int_funnel_conversions"]: fun.funnel_step_conversion(fun.funnel_step_counts(funnel_steps)),
        }
    )
    spans = spark.read.parquet(path["int_user_sessions"])
    popularity = spark.read.parquet(path["int_feature_popularity"])
    _write_all(
        {
            path["mart_dashboard_overview"]: sp.overview_kpis(spans),
            path["mart_top_features"]: feat.ranked_features(popularity),
        }
    )
    return {name: spark.read.parquet(p).count() for name, p in path.items()}


def _write_all(tables: dict) -> None:
    """Write independent tables with concurrently submitted Spark jobs."""
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        for done in [pool.submit(write_parquet, df, target) for target, df in tables.items()]:
            done.result()


def mart_build(spark: SparkSession, data_dir: str, out_dir: str | None = None, processed_at=PROCESSED_AT) -> DataFrame:
    """Materialise the staged, intermediate and mart tables; one row per table with its row count."""
    out_dir = out_dir or work_dir(spark, "marts")
    counts = build_marts(table(spark, data_dir, "usage_hourly"), table(spark, data_dir, "funnel_steps"), out_dir, processed_at)
    return spark.createDataFrame(
        [(name, int(counts[name])) for name in MART_TABLES], "table_name string, row_count bigint"
    )


def incremental_hourly_refresh(
    spark: SparkSession,
    data_dir: str,
    first_cutoff=dt.datetime(2024, 2, 15),
    second_cutoff=dt.datetime(2024, 4, 3),
    table_dir: str | None = None,
) -> DataFrame:
    """Initial hourly build from rows received before the first cutoff, then one refresh.

    The refresh finds the hours touched by rows received in [first, second)
    and rewrites exactly those hour partitions from all rows received before
    the second cutoff.  Rerunning the refresh rewrites the same partitions
    with the same rows.
    """
    events = table(spark, data_dir, "app_events")
    table_dir = table_dir or work_dir(spark, "hourly_refresh")
    initial = events.where(F.col("received_at") < F.lit(first_cutoff))
    write_hours(initial, table_dir, mode="overwrite", dynamic=False)
    refresh_hours(events, table_dir, first_cutoff, second_cutoff)
    return read_hours(spark, table_dir)


def _hour_key(ts):
    return F.date_format(ts, "yyyy-MM-dd'T'HH")


def write_hours(events: DataFrame, table_dir: str, mode: str, dynamic: bool = True) -> None:
    """Hourly counts of events with a time, written partitioned by hour key.

    With ``dynamic``, overwriting replaces only the hours present in ``events``.
    """
    hourly = ops.hourly_usage(events.where(F.col("timestamp").isNotNull()))
    keyed = hourly.withColumn("hour", _hour_key(F.col("window_start")))
    write_partitioned(keyed, table_dir, ["hour"], mode=mode, dynamic=dynamic)


def on_dates(time: Column, dates: list[dt.date]) -> Column:
    """Whether a time lies on one of some dates, as ranges that a scan can skip files and row groups by."""
    ranges: list[list[dt.date]] = []
    for day in sorted(dates):
        if ranges and day == ranges[-1][1]:
            ranges[-1][1] = day + dt.timedelta(days=1)
        else:
            ranges.append([day, day + dt.timedelta(days=1)])
    tests = [(time >= F.to_timestamp(F.lit(str(a)))) & (time < F.to_timestamp(F.lit(str(b)))) for a, b in ranges]
    return reduce(or_, tests, F.lit(False))


def refresh_hours(events: DataFrame, table_dir: str, since, until) -> None:
    """Rewrite the hour partitions touched by rows received in [since, until).

    The touched hours are a distinct set bounded by the calendar span of the
    data; the rows of those hours received before ``until`` are recounted
    and the partitions replaced by dynamic partition overwrite.  The scan for them is limited to
    the dates of these hours.
    """
    arrived = events.where(
        (F.col("received_at") >= F.lit(since)) & (F.col("received_at") < F.lit(until)) & F.col("timestamp").isNotNull()
    )
    hours = [r.hour for r in arrived.select(_hour_key(F.col("timestamp")).alias("hour")).distinct().collect()]
    touched = events.sparkSession.createDataFrame([(h,) for h in hours], "hour string")
    dates = [dt.date.fromisoformat(d) for d in {h[:10] for h in hours}]
    known = events.where((F.col("received_at") < F.lit(until)) & on_dates(F.col("timestamp"), dates)).withColumn("hour", _hour_key(F.col("timestamp")))
    rows = known.join(touched, "hour", "left_semi").drop("hour")
    write_hours(rows, table_dir, mode="overwrite")


def repair_hours(on_time: DataFrame, late: DataFrame, table_dir: str) -> None:
    """Recount the hours of late rows from on-time and late rows together.

    Only these hour partitions are replaced, and repeating the repair gives the same table.
    """
    touched = late.where("timestamp is not null").select(_hour_key(F.col("timestamp")).alias("hour")).distinct()
    known = on_time.unionByName(late).withColumn("hour", _hour_key(F.col("timestamp")))
    write_hours(known.join(touched, "hour", "left_semi").drop("hour"), table_dir, mode="overwrite")


def late_event_repair(spark: SparkSession, data_dir: str, limit_hours: float = 6.0, table_dir: str | None = None) -> DataFrame:
    """Hourly usage built from on-time events, then corrected by those that arrived too late.

    Late rows are stored apart.  Returns each repaired hour with its events before and after.
    """
    table_dir = table_dir or work_dir(spark, "hourly_repair")
    sinks = work_dir(spark, "late_rows")
    events = table(spark, data_dir, "app_events").where("timestamp is not null")
    split_late_events(events, limit_hours).write.partitionBy("is_late").parquet(sinks)
    stored = spark.read.parquet(sinks)
    on_time, late = (stored.where(F.col("is_late") == flag).drop("is_late") for flag in (False, True))

    def totals(name: str) -> DataFrame:
        return read_hours(spark, table_dir).groupBy("window_start").agg(F.sum("event_count").alias(name))

    write_hours(on_time, table_dir, mode="overwrite", dynamic=False)
    # The counts must be kept before the repair replaces their files.
    before = totals("events_before").checkpoint()
    repair_hours(on_time, late, table_dir)
    hours = wall_clock(late.groupBy(F.date_trunc("hour", "timestamp").alias("window_start")).agg(F.count("*").alias("late_events")))
    return (
        hours.join(before, "window_start", "left")
        .join(totals("events_after"), "window_start", "left")
        .select("window_start", F.coalesce("events_before", F.lit(0).cast("long")).alias("events_before"), "late_events", "events_after")
    )


def read_hours(spark: SparkSession, table_dir: str) -> DataFrame:
    schema = T.StructType([*HOURLY_SCHEMA.fields, T.StructField("hour", T.StringType())])
    stored = spark.read.schema(schema).parquet(table_dir)
    return wall_clock(stored.select("window_start", "user_id", "feature", "event_count"))


def partitioned_usage_write(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append staged usage to a table partitioned by year/month/day/hour of window_start."""
    staged = ops.staged_core(ops.stage_usage(table(spark, data_dir, "usage_hourly"), PROCESSED_AT))
    ws = F.col("window_start")
    parts = staged.withColumns(
        {"year": F.year(ws), "month": F.month(ws), "day": F.dayofmonth(ws), "hour": F.hour(ws)}
    )
    out_dir = out_dir or work_dir(spark, "usage_by_hour")
    write_partitioned(parts, out_dir, ["year", "month", "day", "hour"], mode="append")
    schema = T.StructType([*USAGE.fields, *[T.StructField(c, T.IntegerType()) for c in ("year", "month", "day", "hour")]])
    return wall_clock(spark.read.schema(schema).parquet(out_dir))


def purge_table(spark: SparkSession, table_dir: str, time_col: str, as_of, keep: str) -> tuple[int, int]:
    """Remove rows older than ``keep`` from a stored table; returns the rows before and after.

    The retained rows are first written to a folder of their own, so a purge that stops half-way
    loses nothing.
    """
    stored = spark.read.parquet(table_dir)
    before = stored.count()
    staged_dir = work_dir(spark, "retained")
    write_parquet(ops.apply_retention(stored, time_col, as_of, keep), staged_dir)
    retained = spark.read.schema(stored.schema).parquet(staged_dir)
    write_parquet(retained, table_dir)
    return before, retained.count()


def retention_purge(
    spark: SparkSession, data_dir: str, as_of=RECENT_AS_OF, keep: str = "90 days", out_dir: str | None = None
) -> DataFrame:
    """A stored copy of the raw events, purged in place by the retention policy."""
    out_dir = out_dir or work_dir(spark, "app_events_retained")
    write_parquet(table(spark, data_dir, "app_events"), out_dir)
    purge_table(spark, out_dir, "timestamp", as_of, keep)
    return wall_clock(spark.read.parquet(out_dir))


#: Stored table, its time column, and how long its rows are kept.
RETENTION = [
    ("raw_events", "timestamp", "90 days"),
    ("aggregated_hourly", "window_start", "2 years"),
    ("user_sessions", "session_start", "1 year"),
    ("funnel_data", "timestamp", "1 year"),
]


def retention_run(
    spark: SparkSession,
    data_dir: str,
    run_dates=(dt.date(2024, 4, 15), dt.date(2025, 2, 15), dt.date(2026, 2, 15)),
    out_dir: str | None = None,
) -> DataFrame:
    """Purge stored copies of all four tables at successive dates and report what each purge removed."""
    out_dir = out_dir or work_dir(spark, "retention")
    events = table(spark, data_dir, "app_events")
    stored = {
        "raw_events": events,
        "aggregated_hourly": table(spark, data_dir, "usage_hourly"),
        "user_sessions": gap_sessions(events),
        "funnel_data": table(spark, data_dir, "funnel_steps"),
    }
    _write_all({f"{out_dir}/{name}": rows for name, rows in stored.items()})
    report = []
    for as_of in run_dates:
        for name, time_col, keep in RETENTION:
            before, kept = purge_table(spark, f"{out_dir}/{name}", time_col, as_of, keep)
            report.append((as_of, name, before, before - kept, kept))
    return spark.createDataFrame(report, "as_of date, table_name string, rows_before long, rows_removed long, rows_kept long")


def clean_events_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per event: usable ones in the clean table, the others with their reason in quarantine."""
    out_dir = out_dir or work_dir(spark, "events_once")
    events = ops.clean_events(table(spark, data_dir, "app_events"))
    kind = F.when(F.col("reject_reason").isNull(), "clean").otherwise("quarantine")
    events.withColumn("kind", kind).write.mode("overwrite").partitionBy("kind").parquet(out_dir)
    return wall_clock(spark.read.schema(events.schema).parquet(out_dir).select(events.columns))


def table_compaction(spark: SparkSession, src: str, dst: str, target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Compact the Parquet table at ``src`` into ``dst``; returns the compacted rows."""
    prepare(spark)
    compact_table(spark, src, dst, target_bytes)
    return wall_clock(spark.read.parquet(dst))


def clustered_events_table(spark: SparkSession, data_dir: str, files: int = 64, out_dir: str | None = None) -> DataFrame:
    """The events rewritten so that one user or one hour lies in few files; ``data_file`` names each row's file."""
    events = table(spark, data_dir, "app_events")
    checkpoint_root(spark)
    out_dir = out_dir or work_dir(spark, "clustered_events")
    cluster_table(events, out_dir, "user_id", "timestamp", files)
    return wall_clock(spark.read.schema(events.schema).parquet(out_dir).select("*", F.col("_metadata.file_name").alias("data_file")))


def feature_reach_by_range(
    spark: SparkSession, data_dir: str, first=dt.date(2024, 1, 1), last=dt.date(2024, 3, 31), out_dir: str | None = None
) -> DataFrame:
    """A mart with the exact users of every feature for each range of days, ready to look up."""
    staged = ops.staged_core(ops.stage_usage(table(spark, data_dir, "usage_hourly"), PROCESSED_AT))
    out_dir = out_dir or work_dir(spark, "feature_reach_by_range")
    write_parquet(reach_by_range(staged, first, last), out_dir)
    return spark.read.parquet(out_dir)


def read_usage_csv(spark: SparkSession, path: str) -> DataFrame:
    """Hourly usage from header CSV files, columns matched by name."""
    prepare(spark)
    return wall_clock(read_csv_table(spark, path, USAGE, CSV_TIME))
