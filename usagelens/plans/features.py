"""Jobs ranking and profiling features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagelens.operators import features as feat
from usagelens.plans.common import staged, table, wall_clock


def feature_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature popularity over staged usage."""
    return feat.feature_popularity(staged(spark, data_dir))


def ranked_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-features mart: every feature with rank and share of all events."""
    return feat.ranked_features(feat.feature_popularity(staged(spark, data_dir)))


def top_features(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top n features by events with distinct users and rank."""
    return feat.top_features(staged(spark, data_dir), n)


def top_features_by_hours(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top n features by number of stored hourly rows."""
    return feat.top_features_by_hours(table(spark, data_dir, "usage_hourly"), n)


def feature_stats(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top n features with mean, sample deviation and distinct users."""
    return feat.feature_stats(staged(spark, data_dir), n)


def feature_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per feature."""
    return feat.feature_reach(staged(spark, data_dir))


def feature_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature by hour-of-day totals, all 24 hours present."""
    return feat.feature_hour_heatmap(staged(spark, data_dir))


def top_feature_trends(spark: SparkSession, data_dir: str, grain: str = "day", n: int = 3) -> DataFrame:
    """Per-period usage of the n overall top features."""
    return wall_clock(feat.top_feature_trends(staged(spark, data_dir), grain, n))


def usage_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and users per feature category ('other' when unmapped)."""
    return feat.usage_by_category(staged(spark, data_dir), table(spark, data_dir, "feature_categories"))
