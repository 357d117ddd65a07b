"""Per-user activity spans over the hourly fact, and statistics over spans.

A span is a user's whole history in the hourly table: first and last active
hour, distinct features, events and hourly rows.  Statistics over spans work on
one value per user; quantiles and the mode first reduce the spans to distinct
durations with counts and locate positions with range-partitioned running
counts, so no step is ordered in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import hours_between
from usagelens.session import checkpoint_root
from usagelens.operators.usage import day_window, filter_usage

SPAN_COLUMNS = [
    "user_id",
    "session_start",
    "session_end",
    "feature_count",
    "total_events",
    "hourly_periods_active",
    "session_duration_hours",
]

# Span length categories by hours: (name, upper bound exclusive or None), first match wins.
LENGTH_CATEGORIES = [
    ("Quick (< 30min)", 0.5),
    ("Short (30min - 2h)", 2.0),
    ("Medium (2h - 5h)", 5.0),
    ("Long (> 5h)", None),
]


def user_activity_span(staged: DataFrame) -> DataFrame:
    """One span per user over all of that user's hourly rows."""
    agg = staged.groupBy("user_id").agg(
        F.min("window_start").alias("session_start"),
        F.max("window_start").alias("session_end"),
        F.countDistinct("feature").alias("feature_count"),
        F.sum("event_count").cast("long").alias("total_events"),
        F.count(F.lit(1)).alias("hourly_periods_active"),
    )
    return agg.withColumn(
        "session_duration_hours", hours_between(F.col("session_start"), F.col("session_end"))
    ).select(*SPAN_COLUMNS)


def filter_sessions(
    spans: DataFrame, start: dt.date | str, end: dt.date | str, user: str | None = None
) -> DataFrame:
    """Spans whose start lies in the inclusive date range, optionally for one user.

    Spans are not recomputed from the range, so totals may reach outside it.
    """
    lo, hi = day_window(start, end)
    cond = (F.col("session_start") >= lo) & (F.col("session_start") < hi)
    if user is not None:
        cond = cond & (F.col("user_id") == F.lit(user))
    return spans.where(cond)


def overview_kpis(spans: DataFrame) -> DataFrame:
    """One-row overview over all spans; the row exists even with no spans."""
    return spans.agg(
        F.count(F.lit(1)).alias("total_unique_users"),
        F.sum("total_events").cast("long").alias("total_events"),
        F.avg("total_events").cast("double").alias("avg_events_per_user"),
        F.avg("feature_count").cast("double").alias("avg_features_per_user"),
        F.avg("session_duration_hours").cast("double").alias("avg_session_duration_hours"),
    )


def filtered_kpis(
    staged: DataFrame,
    spans: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    feature: str | None = None,
    user: str | None = None,
) -> DataFrame:
    """Dashboard KPIs under filters, as exactly one row.

    Usage figures come from the filtered hourly rows; the mean duration comes
    from spans filtered by start date and user (the feature is ignored
    there).  Both inputs are tagged and unioned so one global aggregate
    produces the row.
    """
    usage_rows = filter_usage(staged, start, end, feature, user).select(
        F.col("event_count").cast("long").alias("event_count"),
        F.col("user_id"),
        F.lit(None).cast("double").alias("duration"),
    )
    span_rows = filter_sessions(spans, start, end, user).select(
        F.lit(None).cast("long").alias("event_count"),
        F.lit(None).cast("string").alias("user_id"),
        F.col("session_duration_hours").alias("duration"),
    )
    agg = usage_rows.unionByName(span_rows).agg(
        F.coalesce(F.sum("event_count"), F.lit(0)).cast("long").alias("total_events"),
        F.countDistinct("user_id").alias("unique_users"),
        F.avg("duration").alias("avg_session_duration_hours"),
    )
    return agg.select(
        "total_events",
        "unique_users",
        F.when(F.col("unique_users") > 0, F.col("total_events") / F.col("unique_users"))
        .otherwise(F.lit(0.0))
        .alias("events_per_user"),
        "avg_session_duration_hours",
    )


def sorted_positions(counts: DataFrame) -> DataFrame:
    """Distinct values with their counts and their range of positions in sorted order.

    Input: (v, c) with distinct v.  Output: (v, c, first_pos, upto, n): the
    value occupies positions [first_pos, upto) of the sorted list of n
    values.  The values are range-partitioned once and checkpointed, so that
    both uses below see the same partitions; each partition computes its running counts locally, and
    the offset of every partition comes from the per-partition totals -- one
    row per partition -- so no task ever holds more than its own range.
    """
    parts = max(1, counts.sparkSession.sparkContext.defaultParallelism)
    ranged = counts.repartitionByRange(parts, "v").withColumn("pid", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("pid").agg(F.sum("c").alias("pc"))
    offsets = totals.select(
        "pid",
        F.coalesce(
            F.sum("pc").over(Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("offset"),
        F.sum("pc").over(Window.partitionBy()).alias("n"),
    )
    local = Window.partitionBy("pid").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranged.withColumn("upto_local", F.sum("c").over(local))
        .join(F.broadcast(offsets), "pid")
        .select(
            "v",
            "c",
            (F.col("offset") + F.col("upto_local") - F.col("c")).alias("first_pos"),
            (F.col("offset") + F.col("upto_local")).alias("upto"),
            "n",
        )
    )


STAT_COLUMNS = ["n", "mean_v", "std_v", "min_v", "max_v", "mode_v", "q1_v", "median_v", "q3_v"]

def distribution_stats(values: DataFrame, col: str) -> DataFrame:
    """One row: count, mean, median, mode, sample deviation, extremes and quartiles.

    The values are reduced once to (value, count) pairs, checkpointed to the
    shared checkpoint folder; everything else reads those pairs, and
    ``sorted_positions`` orders them over range partitions.  Quantile p
    is linearly interpolated at position p*(n-1) of the sorted values.  The
    mode is the most frequent value, the smallest on a tie.  The sample
    deviation is taken around the exact mean in the final aggregate.
    """
    spark = values.sparkSession
    checkpoint_root(spark)
    v = F.col(col).cast("double")
    counts = values.where(v.isNotNull()).groupBy(v.alias("v")).agg(F.count(F.lit(1)).alias("c")).checkpoint()
    head = counts.agg(
        F.sum("c").alias("n"),
        F.sum(F.col("v") * F.col("c")).alias("total"),
        F.min("v").alias("lo"),
        F.max("v").alias("hi"),
    ).first()
    n = int(head["n"] or 0)
    if n == 0:
        schema = ", ".join(["n long"] + [f"{c} double" for c in STAT_COLUMNS[1:]])
        return spark.createDataFrame([(0,) + (None,) * 8], schema)
    mean = head["total"] / n
    running = sorted_positions(counts)

    def value_at(pos):
        return F.max(F.when((F.col("first_pos") <= pos) & (pos < F.col("upto")), F.col("v")))

    def quantile(p):
        pos = F.lit(p * (n - 1))
        lo, hi = F.floor(pos), F.ceil(pos)
        return value_at(lo) + (pos - lo) * (value_at(hi) - value_at(lo))

    squares = F.sum(F.col("c") * (F.col("v") - F.lit(mean)) ** 2)
    std = F.sqrt(squares / F.lit(n - 1)) if n > 1 else F.lit(None)
    return running.agg(
        std.cast("double").alias("std_v"),
        F.min(F.struct((-F.col("c")).alias("neg_count"), F.col("v").alias("value")))["value"].alias("mode_v"),
        quantile(0.25).alias("q1_v"),
        quantile(0.5).alias("median_v"),
        quantile(0.75).alias("q3_v"),
    ).select(
        F.lit(n).cast("long").alias("n"),
        F.lit(mean).cast("double").alias("mean_v"),
        "std_v",
        F.lit(head["lo"]).cast("double").alias("min_v"),
        F.lit(head["hi"]).cast("double").alias("max_v"),
        "mode_v",
        "q1_v",
        "median_v",
        "q3_v",
    )


def session_duration_stats(spans: DataFrame, col: str = "session_duration_hours") -> DataFrame:
    """Summary statistics of span durations in hours, as one row."""
    stats = distribution_stats(spans, col)
    return stats.select(
        F.col("n").alias("n_spans"),
        F.col("mean_v").alias("mean_hours"),
        F.col("median_v").alias("median_hours"),
        F.col("mode_v").alias("mode_hours"),
        F.col("std_v").alias("std_hours"),
        F.col("min_v").alias("min_hours"),
        F.col("max_v").alias("max_hours"),
        F.col("q1_v").alias("q1_hours"),
        F.col("q3_v").alias("q3_hours"),
    )


def session_length_categories(spans: DataFrame, col: str = "session_duration_hours") -> DataFrame:
    """Spans per length category (quick, short, medium, long); only non-empty categories."""
    h = F.col(col)
    expr = None
    for name, upper in LENGTH_CATEGORIES:
        if upper is None:
            expr = expr.otherwise(F.lit(name))
        else:
            expr = F.when(h < upper, F.lit(name)) if expr is None else expr.when(h < upper, F.lit(name))
    return spans.groupBy(expr.alias("category")).agg(F.count(F.lit(1)).alias("spans"))
