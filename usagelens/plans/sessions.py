"""Inactivity sessions from raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.operators import sequences as seq
from usagelens.plans.common import profiles, table, wall_clock
from usagelens.session import work_dir
from usagelens.sources import write_parquet, write_partitioned
from pyspark.sql import types as T

SESSION_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("session_start", T.TimestampType()),
        T.StructField("session_end", T.TimestampType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("feature_count", T.LongType()),
        T.StructField("session_duration_hours", T.DoubleType()),
        T.StructField("session_date", T.DateType()),
    ]
)


def gap_sessions(
    spark: SparkSession, data_dir: str, gap_seconds: int = 1800, min_events: int = 3, out_dir: str | None = None
) -> DataFrame:
    """Sessions split by 30 minutes of inactivity, at least 3 events each.

    The sessions table is written partitioned by session_date, overwriting,
    and returned as read back.
    """
    sessions = seq.gap_sessions(table(spark, data_dir, "app_events"), gap_seconds, min_events)
    out_dir = out_dir or work_dir(spark, "sessions")
    write_partitioned(sessions, out_dir, ["session_date"], mode="overwrite")
    stored = spark.read.schema(SESSION_SCHEMA).parquet(out_dir)
    return wall_clock(
        stored.select(
            "user_id", "session_start", "session_end", "session_date", "event_count", "feature_count",
            F.col("session_duration_hours"),
        )
    )


def session_usage_mart(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly usage with session and user segment, written as a table and read back."""
    out_dir = out_dir or work_dir(spark, "session_usage")
    write_parquet(seq.session_usage(table(spark, data_dir, "app_events"), profiles(spark, data_dir)), out_dir)
    return wall_clock(spark.read.parquet(out_dir))
