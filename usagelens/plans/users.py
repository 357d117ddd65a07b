"""Jobs over users: profiles, segments, cohorts and model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.operators import histogram as hist
from usagelens.operators import profiles as prof
from usagelens.operators import reach
from usagelens.operators import spans as sp
from usagelens.operators import users as ops
from usagelens.operators.users import user_totals
from usagelens.plans.common import RECENT_AS_OF, profiles, staged, table, wall_clock


def usage_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged usage with the user profile attached (NULLs for unknown users)."""
    return wall_clock(ops.usage_with_users(staged(spark, data_dir), profiles(spark, data_dir)))


def usage_by_segment(spark: SparkSession, data_dir: str, dim: str = "user_segment") -> DataFrame:
    """Events and distinct users per demographic value and feature."""
    # One row per user and feature meets the profiles, not one per hour.
    totals = staged(spark, data_dir).groupBy("user_id", "feature").agg(F.sum("event_count").alias("event_count"))
    return ops.usage_by_segment(totals.join(profiles(spark, data_dir), "user_id", "left"), dim)


def cohort_feature_adoption(spark: SparkSession, data_dir: str, as_of=RECENT_AS_OF, days: int = 90) -> DataFrame:
    """Active users and events per sign-up cohort month and feature, recent events only."""
    return ops.cohort_feature_adoption(table(spark, data_dir, "app_events"), profiles(spark, data_dir), as_of, days)


def user_feature_sets(spark: SparkSession, data_dir: str, user_ids=None) -> DataFrame:
    """One model-ready row per registered user."""
    spans = sp.user_activity_span(staged(spark, data_dir))
    return ops.user_feature_sets(profiles(spark, data_dir), spans, table(spark, data_dir, "funnel_steps"), user_ids)


def top_users(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n most active users by events."""
    return ops.top_users(staged(spark, data_dir), n)


def top_user_feature_heatmap(spark: SparkSession, data_dir: str, n_users: int = 10, n_features: int = 5) -> DataFrame:
    """Mean hourly count of top users on top features, long form."""
    return ops.top_user_feature_heatmap(staged(spark, data_dir), n_users, n_features)


def engagement_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per engagement segment."""
    return ops.engagement_segments(staged(spark, data_dir))


def usage_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and share per feature-breadth tier; three rows always."""
    return ops.usage_tiers(staged(spark, data_dir))


def user_activity_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Histogram of per-user total events in equal-width bins."""
    totals = user_totals(staged(spark, data_dir))
    return hist.equal_width_histogram(totals, "events", bins, "users")


def usage_with_past_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly usage with the user profile that was valid at that hour."""
    return wall_clock(prof.usage_with_past_profiles(staged(spark, data_dir), table(spark, data_dir, "registrations")))


def segment_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uptake of each feature per user segment, and how many users remain to be won."""
    return reach.segment_targets(staged(spark, data_dir), profiles(spark, data_dir))
