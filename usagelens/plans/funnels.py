"""Jobs over funnel step logs and funnels derived from raw events."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.operators import funnels as ops
from usagelens.operators import sequences as seq
from usagelens.plans.common import RANGE_END, RANGE_START, profiles, table, wall_clock
from usagelens.session import work_dir
from usagelens.sources import write_partitioned


def _steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "funnel_steps")


def funnel_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per funnel step, all three funnels in one table."""
    return ops.funnel_step_counts(_steps(spark, data_dir))


def funnel_step_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-to-step conversion within each funnel."""
    return ops.funnel_step_conversion(ops.funnel_step_counts(_steps(spark, data_dir))).select(
        "funnel_type", "funnel_step", "step_order", "users_at_step", "users_at_previous_step", "step_conversion_rate"
    )


def funnel_overall_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion and drop-off against each funnel's first step."""
    return ops.funnel_overall_conversion(ops.funnel_step_counts(_steps(spark, data_dir))).select(
        "funnel_type", "funnel_step", "step_order", "users_at_step", "conversion_rate", "drop_off_rate"
    )


def funnel_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel counts and conversions per user segment."""
    return ops.funnel_by_segment(_steps(spark, data_dir), profiles(spark, data_dir))


def adoption_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per adopted feature: users and distinct steps."""
    return ops.adoption_summary(_steps(spark, data_dir))


def adoption_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per adopted feature and step."""
    return ops.adoption_by_step(_steps(spark, data_dir))


def workflow_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workflow attempt: users and distinct steps."""
    return ops.workflow_summary(_steps(spark, data_dir))


def workflow_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per workflow attempt and step."""
    return ops.workflow_by_step(_steps(spark, data_dir))


def filter_funnel_events(spark: SparkSession, data_dir: str, start=RANGE_START, end=RANGE_END, user=None) -> DataFrame:
    """Funnel step rows inside the date range (and of one user)."""
    return wall_clock(ops.filter_funnel_events(_steps(spark, data_dir), start, end, user))


def ordered_funnel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Funnel progress derived from raw events, appended to a funnel table.

    The table is partitioned by funnel_type and the UTC date of first_reached.
    A further run on the same table appends only steps that are new or now
    reached earlier; the job returns each user's steps once, as first reached.
    """
    reached = seq.ordered_funnel(table(spark, data_dir, "app_events"))
    out_dir = out_dir or work_dir(spark, "funnel_table")
    key = ["funnel_type", "user_id", "step_order"]
    try:
        known = spark.read.parquet(out_dir).groupBy(*key).agg(F.min("first_reached").alias("known")).checkpoint()
        reached = reached.join(known, key, "left").where("known is null or first_reached < known").drop("known")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    dated = reached.withColumn("event_date", F.to_date("first_reached"))
    write_partitioned(dated, out_dir, ["funnel_type", "event_date"], mode="append")
    stored = spark.read.parquet(out_dir).groupBy(*key).agg(
        F.min_by("step_name", "first_reached").alias("step_name"), F.min("first_reached").alias("first_reached")
    )
    return wall_clock(
        stored.select("funnel_type", "user_id", F.col("step_order").cast("int"), "step_name", "first_reached")
    )
