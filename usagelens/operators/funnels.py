"""Funnel step counts, conversions and summaries.

Step-count tables hold one row per (funnel, step), so the conversion windows
partitioned by funnel_type run over a handful of rows per funnel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import half_up_ratio
from usagelens.operators.usage import day_window

FUNNEL_TYPES = ["onboarding", "feature_adoption", "workflow_completion"]


def funnel_step_counts(funnel_steps: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Distinct users per (funnel_type, [extra keys], funnel_step, step_order).

    Earlier steps are not required: a journey that starts at step 5 counts
    at step 5.  Repeats count a user once per step.
    """
    keys = ["funnel_type", *(extra_keys or []), "funnel_step", "step_order"]
    return funnel_steps.groupBy(*keys).agg(F.countDistinct("user_id").alias("users_at_step"))


def _step_window(partition: list[str]) -> Window:
    return Window.partitionBy(*partition).orderBy(F.col("step_order").asc(), F.col("funnel_step").asc())


def funnel_step_conversion(step_counts: DataFrame, partition: list[str] | None = None) -> DataFrame:
    """Users against the previous step present: rate in percent, half up to 2 places.

    NULL on the first step or when the previous step has no users; a rate can
    exceed 100.
    """
    w = _step_window(partition or ["funnel_type"])
    prev = F.lag("users_at_step").over(w)
    return step_counts.withColumn("users_at_previous_step", prev).withColumn(
        "step_conversion_rate",
        half_up_ratio(F.col("users_at_step"), F.col("users_at_previous_step"), places=2, scale=100),
    )


def funnel_overall_conversion(step_counts: DataFrame, partition: list[str] | None = None) -> DataFrame:
    """Users against the funnel's first step present, in percent, unrounded; and the drop-off."""
    w = _step_window(partition or ["funnel_type"]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.first("users_at_step").over(w)
    rate = F.when(first > 0, F.col("users_at_step") * F.lit(100.0) / first).otherwise(F.lit(0.0))
    return step_counts.withColumn("conversion_rate", rate).withColumn(
        "drop_off_rate", F.lit(100.0) - F.col("conversion_rate")
    )


def funnel_by_segment(funnel_steps: DataFrame, profiles: DataFrame) -> DataFrame:
    """Step counts, step-to-step and overall conversion per (funnel_type, user_segment)."""
    reached = funnel_steps.select("funnel_type", "funnel_step", "step_order", "user_id").distinct()
    segmented = reached.join(profiles.select("user_id", "user_segment"), "user_id", "left")
    counts = funnel_step_counts(segmented, ["user_segment"])
    part = ["funnel_type", "user_segment"]
    with_step = funnel_step_conversion(counts, part)
    both = funnel_overall_conversion(with_step, part)
    return both.select(
        "funnel_type",
        "user_segment",
        "funnel_step",
        F.col("step_order").cast("int"),
        "users_at_step",
        "step_conversion_rate",
        "conversion_rate",
    )


def _of_type(funnel_steps: DataFrame, funnel_type: str) -> DataFrame:
    return funnel_steps.where(F.col("funnel_type") == F.lit(funnel_type))


def adoption_summary(funnel_steps: DataFrame) -> DataFrame:
    """Per adopted feature: distinct users at any step and distinct steps seen."""
    return (
        _of_type(funnel_steps, "feature_adoption")
        .groupBy("feature_name")
        .agg(
            F.countDistinct("user_id").alias("unique_users"),
            F.countDistinct("funnel_step").alias("distinct_steps"),
        )
        .orderBy(F.col("unique_users").desc(), F.col("feature_name").asc())
    )


def adoption_by_step(funnel_steps: DataFrame) -> DataFrame:
    """Distinct users per (adopted feature, adoption step)."""
    return (
        _of_type(funnel_steps, "feature_adoption")
        .groupBy("feature_name", "funnel_step")
        .agg(F.countDistinct("user_id").alias("unique_users"))
    )


def workflow_summary(funnel_steps: DataFrame) -> DataFrame:
    """Per workflow attempt: distinct users and distinct steps reached."""
    return (
        _of_type(funnel_steps, "workflow_completion")
        .groupBy("workflow_id")
        .agg(
            F.countDistinct("user_id").alias("unique_users"),
            F.countDistinct("funnel_step").alias("distinct_steps"),
        )
        .orderBy(F.col("unique_users").desc(), F.col("workflow_id").asc())
    )


def workflow_by_step(funnel_steps: DataFrame) -> DataFrame:
    """Distinct users per (workflow attempt, step)."""
    return (
        _of_type(funnel_steps, "workflow_completion")
        .groupBy("workflow_id", "funnel_step")
        .agg(F.countDistinct("user_id").alias("unique_users"))
    )


def filter_funnel_events(
    funnel_steps: DataFrame, start: dt.date | str, end: dt.date | str, user: str | None = None
) -> DataFrame:
    """Step rows inside the inclusive date range (and of one user); each row judged alone."""
    lo, hi = day_window(start, end)
    cond = (F.col("timestamp") >= lo) & (F.col("timestamp") < hi)
    if user is not None:
        cond = cond & (F.col("user_id") == F.lit(user))
    return funnel_steps.where(cond)
