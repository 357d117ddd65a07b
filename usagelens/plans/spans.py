"""Jobs over per-user activity spans and the dashboard KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagelens.operators import histogram as hist
from usagelens.operators import spans as sp
from usagelens.plans.common import RANGE_END, RANGE_START, staged, wall_clock


def _spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.user_activity_span(staged(spark, data_dir))


def user_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """One activity span per staged user."""
    return wall_clock(_spans(spark, data_dir))


def filter_sessions(spark: SparkSession, data_dir: str, start=RANGE_START, end=RANGE_END, user=None) -> DataFrame:
    """Spans starting inside the date range (and of one user)."""
    return wall_clock(sp.filter_sessions(_spans(spark, data_dir), start, end, user))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row dashboard overview over all spans."""
    return sp.overview_kpis(_spans(spark, data_dir))


def filtered_kpis(
    spark: SparkSession, data_dir: str, start=RANGE_START, end=RANGE_END, feature=None, user=None
) -> DataFrame:
    """Dashboard KPIs under filters, one row."""
    rows = staged(spark, data_dir)
    return sp.filtered_kpis(rows, sp.user_activity_span(rows), start, end, feature, user)


def session_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of span durations."""
    return sp.session_duration_stats(_spans(spark, data_dir))


def session_duration_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Histogram of span durations."""
    return hist.equal_width_histogram(_spans(spark, data_dir), "session_duration_hours", bins, "spans")


def session_length_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans per length category."""
    return sp.session_length_categories(_spans(spark, data_dir))
