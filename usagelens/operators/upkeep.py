"""Exact upkeep of usage marts: what changes when more events are counted.

Distinct counts cannot be added up, but they can be kept: a feature's users are the (user,
feature) pairs that have at least one hour, and its active days the (feature, day) pairs that
do.  A run adds the changed hours to these stored counts, and the marts follow from them
without another look at old events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions import half_up_ratio, hours_between, lower_trim, trim_spaces
from usagelens.operators.spans import SPAN_COLUMNS
from usagelens.operators.usage import MAX_HOURLY_COUNT, hourly_usage

HOURLY_SCHEMA = "window_start timestamp, user_id string, feature string, event_count long, count_before long, event_date string"
PAIRS_SCHEMA = "user_id string, feature string, events long, hours long, first_hour timestamp, last_hour timestamp"
DAYS_SCHEMA = "feature string, day string, hours long"


def counted_hours(events: DataFrame) -> DataFrame:
    """Hourly counts of events that have a time, with the date each hour belongs to."""
    hourly = hourly_usage(events.where(F.col("timestamp").isNotNull()))
    return hourly.withColumn("event_date", F.date_format("window_start", "yyyy-MM-dd"))


def add_hours(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Stored hourly counts with more counts added; ``count_before`` is what was stored, 0 for new keys."""
    old = stored.withColumn("count_before", F.col("event_count"))
    new = added.withColumn("count_before", F.lit(0).cast("long"))
    keys = ["window_start", "user_id", "feature", "event_date"]
    return old.unionByName(new).groupBy(*keys).agg(
        F.sum("event_count").alias("event_count"), F.sum("count_before").alias("count_before")
    )


def staged_changes(hourly: DataFrame) -> DataFrame:
    """How each changed hour alters staged usage, whose keys are trimmed.

    ``events`` and ``hours`` are differences.  Counts only grow, so a staged hour leaves exactly
    when it grows above the largest count that staging accepts; ``left`` marks these.
    """
    now, before = F.col("event_count"), F.col("count_before")
    is_in, was_in = now <= MAX_HOURLY_COUNT, before.between(1, MAX_HOURLY_COUNT)
    return hourly.where("event_count != count_before and user_id is not null and feature is not null").select(
        trim_spaces(F.col("user_id")).alias("user_id"),
        lower_trim(F.col("feature")).alias("feature"),
        F.col("event_date").alias("day"),
        (F.when(is_in, now).otherwise(0) - F.when(was_in, before).otherwise(0)).alias("events"),
        (is_in.cast("long") - was_in.cast("long")).alias("hours"),
        F.when(is_in, F.col("window_start")).alias("hour"),
        (was_in & ~is_in).alias("left"),
    )


def merge_pairs(pairs: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored (user, feature) counts with changes added; ``left`` marks pairs that lost an hour."""
    new = changes.select("user_id", "feature", "events", "hours", F.col("hour").alias("first_hour"), F.col("hour").alias("last_hour"), "left")
    merged = pairs.withColumn("left", F.lit(False)).unionByName(new).groupBy("user_id", "feature").agg(
        F.sum("events").alias("events"),
        F.sum("hours").alias("hours"),
        F.min("first_hour").alias("first_hour"),
        F.max("last_hour").alias("last_hour"),
        F.max("left").alias("left"),
    )
    return merged.where("hours > 0")


def merge_days(days: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored (feature, day) counts of hours with changes added."""
    merged = days.unionByName(changes.select("feature", "day", "hours")).groupBy("feature", "day").agg(F.sum("hours").alias("hours"))
    return merged.where("hours > 0")


def with_edges(pairs: DataFrame, staged: DataFrame) -> DataFrame:
    """First and last hours looked up again in staged usage for pairs that lost an hour."""
    lost = pairs.where("left").select("user_id", "feature")
    edges = staged.join(lost, ["user_id", "feature"], "left_semi").groupBy("user_id", "feature").agg(
        F.min("window_start").alias("first_again"), F.max("window_start").alias("last_again")
    )
    return pairs.join(edges, ["user_id", "feature"], "left").withColumns(
        {"first_hour": F.coalesce("first_again", "first_hour"), "last_hour": F.coalesce("last_again", "last_hour")}
    ).drop("first_again", "last_again")


def popularity_of_pairs(pairs: DataFrame, days: DataFrame) -> DataFrame:
    """The feature popularity table from stored counts."""
    users = pairs.groupBy("feature").agg(F.sum("events").alias("total_events"), F.count(F.lit(1)).alias("unique_users"), F.sum("hours").alias("hours"))
    active = days.groupBy("feature").agg(F.count(F.lit(1)).alias("active_days"))
    return users.join(active, "feature").select(
        "feature",
        "total_events",
        "unique_users",
        "active_days",
        (F.col("total_events") / F.col("hours")).alias("avg_events_per_occurrence"),
        half_up_ratio(F.col("total_events"), F.col("unique_users")).alias("events_per_user"),
    )


def spans_of_pairs(pairs: DataFrame) -> DataFrame:
    """The activity span of every user from stored counts."""
    spans = pairs.groupBy("user_id").agg(
        F.min("first_hour").alias("session_start"),
        F.max("last_hour").alias("session_end"),
        F.count(F.lit(1)).alias("feature_count"),
        F.sum("events").alias("total_events"),
        F.sum("hours").alias("hourly_periods_active"),
    )
    return spans.withColumn("session_duration_hours", hours_between(F.col("session_start"), F.col("session_end"))).select(*SPAN_COLUMNS)
