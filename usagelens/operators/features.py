"""Feature-level aggregates, rankings and heatmaps.

Features are ranked within range partitions, so a vocabulary of any size fits.
Per-user and per-event work is always
grouped first with partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import half_up_ratio, utc_date
from usagelens.session import checkpoint_root


def feature_popularity(staged: DataFrame) -> DataFrame:
    """Per feature: total events, distinct users, active days, mean hourly count, events per user."""
    # Distinct counts multiply rows, so hours are summed per user and day first.
    daily = staged.groupBy("feature", "user_id", utc_date(F.col("window_start")).alias("day")).agg(
        F.sum("event_count").cast("long").alias("events"), F.count("event_count").alias("hours")
    )
    agg = daily.groupBy("feature").agg(
        F.sum("events").alias("total_events"),
        F.countDistinct("user_id").alias("unique_users"),
        F.countDistinct("day").alias("active_days"),
        (F.sum("events") / F.sum("hours")).alias("avg_events_per_occurrence"),
    )
    return agg.withColumn(
        "events_per_user", half_up_ratio(F.col("total_events"), F.col("unique_users"))
    )


def ranked_features(popularity: DataFrame) -> DataFrame:
    """Every feature with its rank by total events and its share of all events.

    rank is a row number by total_events descending, ties by feature; the
    share is rounded half up to 2 places from the exact ratio.
    """
    order = [F.col("total_events").desc(), F.col("feature").asc()]
    checkpoint_root(popularity.sparkSession)
    # Range partitions hold the features in order; a partition's ranks follow on from those before it.
    placed = popularity.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    sizes = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.sum("total_events").alias("events")).orderBy("part").collect()
    before = [sum(r.n for r in sizes[:k]) for k in range(len(sizes))]
    offset = F.element_at(F.create_map(*[F.lit(x) for r, n in zip(sizes, before) for x in (r.part, n)]), F.col("part")) if sizes else F.lit(0)
    total = F.lit(sum(r.events or 0 for r in sizes)).cast("decimal(38,0)")
    return placed.select(
        "feature",
        "total_events",
        "unique_users",
        "events_per_user",
        (F.row_number().over(Window.partitionBy("part").orderBy(*order)) + offset).cast("int").alias("rank"),
        half_up_ratio(F.col("total_events"), total, places=2, scale=100).alias("percentage_of_total"),
    )


def feature_totals(staged: DataFrame) -> DataFrame:
    """Summed events and distinct users per feature."""
    return staged.groupBy("feature").agg(
        F.sum("event_count").cast("long").alias("total_events"),
        F.countDistinct("user_id").alias("unique_users"),
    )


def top_features(staged: DataFrame, n: int = 10) -> DataFrame:
    """The n features with the most events, ties by name, with distinct users and rank."""
    top = feature_totals(staged).orderBy(F.col("total_events").desc(), F.col("feature").asc()).limit(n)
    order = Window.orderBy(F.col("total_events").desc(), F.col("feature").asc())
    return top.withColumn("rank", F.row_number().over(order).cast("int"))


def top_features_by_hours(usage: DataFrame, n: int = 10) -> DataFrame:
    """The n features with the most hourly rows (not events); NULL is a feature, ranked last on ties."""
    counts = usage.groupBy("feature").agg(F.count(F.lit(1)).alias("hourly_events"))
    return counts.orderBy(F.col("hourly_events").desc(), F.col("feature").asc_nulls_last()).limit(n)


def feature_stats(staged: DataFrame, n: int | None = 10) -> DataFrame:
    """Per feature: total, mean and sample deviation (2 places, half even) and distinct users."""
    stats = staged.groupBy("feature").agg(
        F.sum("event_count").cast("long").alias("total_events"),
        F.bround(F.avg("event_count"), 2).alias("mean_events"),
        F.bround(F.stddev_samp("event_count"), 2).alias("std_events"),
        F.countDistinct("user_id").alias("unique_users"),
    )
    ordered = stats.orderBy(F.col("total_events").desc(), F.col("feature").asc())
    return ordered.limit(n) if n is not None else ordered


def feature_reach(staged: DataFrame) -> DataFrame:
    """Exact distinct users per feature, most reached first."""
    return (
        staged.groupBy("feature")
        .agg(F.countDistinct("user_id").alias("unique_users"))
        .orderBy(F.col("unique_users").desc(), F.col("feature").asc())
    )


def feature_hour_heatmap(staged: DataFrame) -> DataFrame:
    """Feature x hour-of-day totals with all 24 hours for every feature (0 when absent)."""
    sums = staged.groupBy("feature", F.hour("window_start").alias("hour_of_day")).agg(
        F.sum("event_count").cast("long").alias("event_count")
    )
    grid = (
        staged.select("feature")
        .distinct()
        .select("feature", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"))
    )
    return grid.join(sums, ["feature", "hour_of_day"], "left").select(
        "feature",
        F.col("hour_of_day").cast("int"),
        F.coalesce(F.col("event_count"), F.lit(0)).cast("long").alias("event_count"),
    )


def top_feature_trends(staged: DataFrame, grain: str = "day", n: int = 3) -> DataFrame:
    """Per-period sums for the n features with the largest overall totals."""
    if grain not in ("day", "week", "month"):
        raise ValueError(f"grain must be day, week or month, not {grain!r}")
    top = (
        staged.groupBy("feature")
        .agg(F.sum("event_count").alias("total"))
        .orderBy(F.col("total").desc(), F.col("feature").asc())
        .limit(n)
        .select("feature")
    )
    return (
        staged.join(F.broadcast(top), "feature", "left_semi")
        .groupBy(F.date_trunc(grain, F.col("window_start")).alias("period_start"), "feature")
        .agg(F.sum("event_count").cast("long").alias("event_count"))
    )


def usage_by_category(staged: DataFrame, categories: DataFrame, default: str = "other") -> DataFrame:
    """Events and distinct users per feature category; unmapped features fall under ``default``."""
    lookup = categories.select("feature", "category")
    return (
        staged.join(lookup, "feature", "left")
        .withColumn("category", F.coalesce(F.col("category"), F.lit(default)))
        .groupBy("category")
        .agg(
            F.sum("event_count").cast("long").alias("total_events"),
            F.countDistinct("user_id").alias("unique_users"),
        )
    )


__all__ = [
    "feature_hour_heatmap",
    "feature_popularity",
    "feature_reach",
    "feature_stats",
    "feature_totals",
    "ranked_features",
    "top_feature_trends",
    "top_features",
    "top_features_by_hours",
    "usage_by_category",
]
