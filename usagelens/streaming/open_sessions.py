"""Inactivity sessions on a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions import hours_between


def stream_sessions(events: DataFrame, gap_seconds: int = 30 * 60, min_events: int = 3, delay: str = "5 minutes") -> DataFrame:
    """Inactivity sessions per user on a stream, emitted once the watermark closes them.

    An event at most ``gap_seconds`` after the one before stays in its session.  The state holds
    one row per open session: its bounds, its events, and the name of each feature once.
    """
    rows = events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()).withWatermark("timestamp", delay)
    sessions = rows.groupBy("user_id", F.session_window("timestamp", f"{gap_seconds} seconds")).agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("event_count"),
        F.size(F.collect_set("feature")).cast("long").alias("feature_count"),
    )
    return sessions.where(F.col("event_count") >= min_events).select(
        "user_id",
        "session_start",
        "session_end",
        F.to_date("session_start").alias("session_date"),
        "event_count",
        "feature_count",
        hours_between(F.col("session_start"), F.col("session_end")).alias("session_duration_hours"),
    )
