"""Data-quality jobs over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagelens.operators import quality as q
from usagelens.plans.common import table
from usagelens.session import work_dir


def check_not_null(spark: SparkSession, data_dir: str, cols=("window_start", "event_count")) -> DataFrame:
    """NULL rows per declared not-null column of the stored hourly fact."""
    return q.check_not_null(table(spark, data_dir, "usage_hourly"), list(cols))


def check_range(spark: SparkSession, data_dir: str, col: str = "event_count", lo: int = 1, hi: int = 1000) -> DataFrame:
    """Stored hourly rows with a count outside [lo, hi]."""
    return q.check_range(table(spark, data_dir, "usage_hourly"), col, lo, hi)


def check_unique(spark: SparkSession, data_dir: str, key: str = "user_id") -> DataFrame:
    """Registered user ids occurring more than once."""
    return q.check_unique(table(spark, data_dir, "registrations"), key)


def check_accepted_values(spark: SparkSession, data_dir: str, col: str = "subscription_tier", values=None) -> DataFrame:
    """Subscription values outside the accepted list."""
    return q.check_accepted_values(table(spark, data_dir, "registrations"), col, values)


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly usage by user ids that are not registered."""
    return q.check_relationship(table(spark, data_dir, "usage_hourly"), table(spark, data_dir, "registrations"), "user_id")


def check_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity spans with negative durations or zero events, if any."""
    return q.check_sessions(table(spark, data_dir, "usage_hourly"))


def quality_gate(spark: SparkSession, data_dir: str, key: str = "event_id") -> DataFrame:
    """Null-rate and duplicate-rate gate over the raw application events."""
    return q.quality_gate(table(spark, data_dir, "app_events"), key=key)


def data_quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All checks as one report, written as a table and read back."""
    report = q.data_quality_report(
        table(spark, data_dir, "usage_hourly"),
        table(spark, data_dir, "registrations"),
        table(spark, data_dir, "app_events"),
    )
    out_dir = out_dir or work_dir(spark, "data_quality_report")
    report.coalesce(1).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)
