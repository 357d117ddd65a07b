"""The hourly usage fact: building, staging, filtering and re-graining it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions import lower_trim, trim_spaces, whole_days_between
from usagelens.functions.text import extract_feature as _extract_feature
from usagelens.functions.timestamps import parse_event_time

SOURCE_JOB = "spark_hourly_aggregation"
MAX_HOURLY_COUNT = 1000

USAGE_COLUMNS = ["window_start", "user_id", "feature", "event_count"]


def hourly_usage(events: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Count events per (UTC hour, user_id, feature).

    NULL keys form their own groups and nothing is trimmed, so the counts sum
    to the number of input rows.  The count is a partial aggregate: each map
    task sends at most one row per key, however hot a user is.
    """
    return events.groupBy(
        F.date_trunc("hour", F.col(time_col)).alias("window_start"),
        F.col("user_id"),
        F.col("feature"),
    ).agg(F.count(F.lit(1)).alias("event_count"))


def hourly_usage_windowed(events: DataFrame, size: str = "1 hour", time_col: str = "timestamp") -> DataFrame:
    """Tumbling-window counts per (user_id, feature), window flattened to start and end.

    Rows with a NULL event time fall in no window and drop out.
    """
    return (
        events.where(F.col(time_col).isNotNull())
        .groupBy("user_id", "feature", F.window(F.col(time_col), size).alias("w"))
        .agg(F.count(F.lit(1)).alias("event_count"))
        .select(
            "user_id",
            "feature",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "event_count",
        )
    )


def extract_feature(payload_events: DataFrame, payload_col: str = "event_payload") -> DataFrame:
    """Add ``feature`` pulled out of the JSON text payload (pattern rule)."""
    return payload_events.withColumn("feature", _extract_feature(F.col(payload_col)))


def drop_bad_timestamps(df: DataFrame, col: str = "event_timestamp") -> DataFrame:
    """Replace a text timestamp column by its parsed value, dropping rows that fail."""
    parsed = df.withColumn(col, parse_event_time(F.col(col)))
    return parsed.where(F.col(col).isNotNull())


def payload_hourly_usage(payload_events: DataFrame) -> DataFrame:
    """Hourly counts from text-column payload events.

    The event time is parsed from text (NULL when unparseable), the feature is
    taken from the payload, and user_id is kept exactly as given.
    """
    rows = payload_events.select(
        F.date_trunc("hour", parse_event_time(F.col("event_timestamp"))).alias("window_start"),
        F.col("user_id"),
        _extract_feature(F.col("event_payload")).alias("feature"),
    )
    return hourly_usage(rows, time_col="window_start")


def stage_usage(usage: DataFrame, processed_at: dt.datetime | str, source_job: str = SOURCE_JOB) -> DataFrame:
    """Staging model of the hourly fact.

    Keeps rows with non-NULL keys and ``0 < event_count <= 1000``, trims spaces
    from user_id, trims and lower-cases feature, and stamps the producing job
    and the processing time.  Rows that collide after trimming are not merged.
    """
    count = F.col("event_count")
    return usage.where(
        F.col("window_start").isNotNull()
        & F.col("user_id").isNotNull()
        & F.col("feature").isNotNull()
        & count.isNotNull()
        & (count > 0)
        & (count <= MAX_HOURLY_COUNT)
    ).select(
        F.col("window_start").cast("timestamp").alias("window_start"),
        trim_spaces(F.col("user_id")).alias("user_id"),
        lower_trim(F.col("feature")).alias("feature"),
        count.cast("int").alias("event_count"),
        F.lit(source_job).alias("source_job"),
        F.lit(processed_at).cast("timestamp").alias("processed_at"),
    )


def staged_core(staged: DataFrame) -> DataFrame:
    """Staged usage without the audit columns."""
    return staged.select(*USAGE_COLUMNS)


def add_time_grains(usage: DataFrame, time_col: str = "window_start") -> DataFrame:
    """Add day_start, week_start (Monday) and month_start; no aggregation."""
    ts = F.col(time_col)
    return usage.withColumns(
        {
            "day_start": F.date_trunc("day", ts),
            "week_start": F.date_trunc("week", ts),
            "month_start": F.date_trunc("month", ts),
        }
    )


def usage_by_time(staged: DataFrame) -> DataFrame:
    """Sum of event_count per (hour, user_id, feature) with its day, week and month starts."""
    hourly = staged.groupBy(
        F.date_trunc("hour", F.col("window_start")).alias("hour_start"), "user_id", "feature"
    ).agg(F.sum("event_count").cast("long").alias("event_count"))
    grained = add_time_grains(hourly, "hour_start")
    return grained.select(
        "hour_start", "day_start", "week_start", "month_start", "user_id", "feature", "event_count"
    )


def day_window(start: dt.date | str, end: dt.date | str):
    """Inclusive date range as a half-open timestamp interval [start, end + 1 day)."""
    lo = F.to_timestamp(F.lit(str(start)))
    hi = F.to_timestamp(F.date_add(F.lit(str(end)).cast("date"), 1))
    return lo, hi


def filter_usage(
    staged: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    feature: str | None = None,
    user: str | None = None,
) -> DataFrame:
    """Dashboard filter: ``start <= window_start < end + 1 day`` plus optional equality."""
    lo, hi = day_window(start, end)
    cond = (F.col("window_start") >= lo) & (F.col("window_start") < hi)
    if feature is not None:
        cond = cond & (F.col("feature") == F.lit(feature))
    if user is not None:
        cond = cond & (F.col("user_id") == F.lit(user))
    return staged.where(cond)


def user_feature_hours(usage: DataFrame) -> DataFrame:
    """Number of hourly rows per (user_id, feature), whatever their counts."""
    return usage.groupBy("user_id", "feature").agg(F.count(F.lit(1)).alias("hourly_events"))


def user_feature_matrix(staged: DataFrame) -> DataFrame:
    """Per (user_id, feature): events, hourly rows, first and latest use, span in whole days."""
    agg = staged.groupBy("user_id", "feature").agg(
        F.sum("event_count").cast("long").alias("total_feature_events"),
        F.count(F.lit(1)).alias("feature_usage_sessions"),
        F.min("window_start").alias("first_feature_use"),
        F.max("window_start").alias("latest_feature_use"),
    )
    return agg.withColumn(
        "feature_usage_span_days",
        whole_days_between(F.col("first_feature_use"), F.col("latest_feature_use")),
    )


def events_over_time(staged: DataFrame, grain: str = "day") -> DataFrame:
    """Sum of event_count per day, week (Monday) or month; empty periods are not filled."""
    if grain not in ("day", "week", "month"):
        raise ValueError(f"grain must be day, week or month, not {grain!r}")
    return staged.groupBy(F.date_trunc(grain, F.col("window_start")).alias("period_start")).agg(
        F.sum("event_count").cast("long").alias("event_count")
    )


def apply_retention(df: DataFrame, time_col: str, as_of: dt.date | str, keep: str) -> DataFrame:
    """Keep rows whose time is at or after ``as_of - keep`` at 00:00 UTC.

    ``keep`` is a SQL interval such as '90 days', '2 years' or '1 year'.  Rows
    with a NULL time are removed.
    """
    cutoff = F.to_timestamp(F.lit(str(as_of))) - F.expr(f"INTERVAL {keep}")
    return df.where(F.col(time_col) >= cutoff)


def clean_events(events: DataFrame) -> DataFrame:
    """One row per event with tidy keys, its number of deliveries, and why it is unusable, if it is.

    Rows that share an event_id are copies of one delivery.
    """
    kept = ["user_id", "event", "feature", "timestamp", "received_at", "topic"]
    once = events.groupBy("event_id").agg(F.min(F.struct(*kept)).alias("e"), F.count(F.lit(1)).alias("deliveries"))
    return once.select("event_id", "e.*", "deliveries").withColumns(
        {
            "user_id": trim_spaces(F.col("user_id")),
            "feature": lower_trim(F.col("feature")),
            "reject_reason": F.when(F.col("timestamp").isNull(), "no_timestamp").when(F.col("user_id").isNull(), "no_user"),
        }
    )


def filter_domains(staged: DataFrame) -> DataFrame:
    """Values offered by the dashboard filters as (dimension, value) rows.

    first_date and last_date are the smallest and largest UTC dates of
    window_start; then one row per distinct feature and per distinct user.
    No staged rows give no rows.
    """
    dates = staged.agg(
        F.date_format(F.min("window_start"), "yyyy-MM-dd").alias("first_date"),
        F.date_format(F.max("window_start"), "yyyy-MM-dd").alias("last_date"),
    ).select(
        F.explode(
            F.array(
                F.struct(F.lit("first_date").alias("dimension"), F.col("first_date").alias("value")),
                F.struct(F.lit("last_date").alias("dimension"), F.col("last_date").alias("value")),
            )
        ).alias("d")
    ).select("d.dimension", "d.value").where(F.col("value").isNotNull())
    features = staged.select(F.lit("feature").alias("dimension"), F.col("feature").alias("value")).distinct()
    users = staged.select(F.lit("user").alias("dimension"), F.col("user_id").alias("value")).distinct()
    return dates.unionByName(features).unionByName(users)
