"""Jobs over the hourly usage fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagelens.operators import usage as ops
from usagelens.plans.common import (
    PROCESSED_AT,
    RANGE_END,
    RANGE_START,
    staged,
    staged_usage,
    table,
    wall_clock,
)


def hourly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw application events counted per UTC hour, user and feature."""
    return wall_clock(ops.hourly_usage(table(spark, data_dir, "app_events")))


def stage_usage(spark: SparkSession, data_dir: str, processed_at=PROCESSED_AT) -> DataFrame:
    """The staging model over the stored hourly fact."""
    return wall_clock(staged_usage(spark, data_dir, processed_at))


def extract_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload events with the feature pulled from the JSON text payload."""
    return ops.extract_feature(table(spark, data_dir, "payload_events"))


def drop_bad_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload events whose text timestamp parses, with the parsed value."""
    return wall_clock(ops.drop_bad_timestamps(table(spark, data_dir, "payload_events")))


def add_time_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged usage with day, Monday-week and month starts."""
    return wall_clock(ops.add_time_grains(staged(spark, data_dir)))


def usage_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged usage summed per hour, user and feature, with its time grains."""
    return wall_clock(ops.usage_by_time(staged(spark, data_dir)))


def filter_usage(
    spark: SparkSession, data_dir: str, start=RANGE_START, end=RANGE_END, feature=None, user=None
) -> DataFrame:
    """Dashboard filter over staged usage."""
    return wall_clock(ops.filter_usage(staged(spark, data_dir), start, end, feature, user))


def user_feature_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rows per user and feature in the stored fact."""
    return ops.user_feature_hours(table(spark, data_dir, "usage_hourly"))


def user_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and feature: events, rows, first and latest use, span in days."""
    return wall_clock(ops.user_feature_matrix(staged(spark, data_dir)))


def events_over_time(spark: SparkSession, data_dir: str, grain: str = "day") -> DataFrame:
    """Total staged events per day, week or month."""
    return wall_clock(ops.events_over_time(staged(spark, data_dir), grain))


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date range, features and users offered by the dashboard filters."""
    return ops.filter_domains(staged(spark, data_dir))
