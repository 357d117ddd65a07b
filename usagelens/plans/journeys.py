"""Jobs on how users come back, move between features, and leave."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from usagelens.operators import journeys as ops
from usagelens.operators import sequences
from usagelens.plans.common import profiles, staged, table, wall_clock


def active_users_by_day(spark: SparkSession, data_dir: str, first_day=dt.date(2024, 1, 1), last_day=dt.date(2024, 3, 31)) -> DataFrame:
    """Daily, weekly and monthly active users for every calendar day."""
    return ops.active_users_by_day(table(spark, data_dir, "app_events"), first_day, last_day)


def feature_transitions(spark: SparkSession, data_dir: str, max_gap_minutes: int = 30) -> DataFrame:
    """Which feature users turn to next after each feature."""
    return ops.feature_transitions(table(spark, data_dir, "app_events"), max_gap_minutes)


def churn_outcomes(spark: SparkSession, data_dir: str, as_of=(dt.date(2024, 2, 1), dt.date(2024, 3, 1)), period_days: int = 30) -> DataFrame:
    """Which active users then stopped using the product."""
    return wall_clock(ops.churn_outcomes(staged(spark, data_dir), list(as_of), period_days))


def weekly_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each starting week are still active in every later week."""
    return ops.weekly_retention(staged(spark, data_dir))


def adoption_speed_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per feature and segment who discovered and used it, and the median time between."""
    return ops.adoption_speed(table(spark, data_dir, "app_events"), profiles(spark, data_dir))


def ordered_funnel_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered-funnel conversion per sign-up month."""
    reached = sequences.ordered_funnel(table(spark, data_dir, "app_events"))
    return ops.funnel_by_cohort(reached, table(spark, data_dir, "registrations"), sequences.DEFAULT_FUNNELS)
