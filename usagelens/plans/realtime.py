"""Batch forms of the real-time jobs, over a whole stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.plans.common import table, wall_clock
from usagelens.session import work_dir
from usagelens.streaming import jobs


def late_event_split(spark: SparkSession, data_dir: str, limit_hours: float = 6.0, out_dir: str | None = None) -> DataFrame:
    """Events flagged late or on time, written to two sinks and read back together.

    Late rows (more than ``limit_hours`` between event and arrival, or no
    event time) feed the hourly repair run; the two sinks together hold every
    input row once.
    """
    flagged = jobs.split_late_events(table(spark, data_dir, "app_events"), limit_hours)
    out_dir = out_dir or work_dir(spark, "late_split")
    flagged.write.mode("overwrite").partitionBy("is_late").parquet(out_dir)
    stored = spark.read.parquet(out_dir)
    return wall_clock(
        stored.select(
            "event_id", "user_id", "feature", "timestamp", "received_at", "lag_seconds",
            F.col("is_late").cast("boolean"),
        )
    )


def publish_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feature-popularity windows over all events, written as keyed JSON messages and read back."""
    windows = jobs.feature_popularity_windows(table(spark, data_dir, "app_events"), delay=None)
    out_dir = out_dir or work_dir(spark, "messages")
    messages = jobs.publish_metrics(windows)
    messages.write.mode("append").parquet(out_dir)
    return spark.read.schema(messages.schema).parquet(out_dir)
