"""Anomalies, churn risk and profile history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from usagelens.operators import adoption, forecast
from usagelens.operators import insights as ins
from usagelens.operators.users import profile_snapshots
from usagelens.plans.common import profiles, staged, table, wall_clock
from usagelens.session import work_dir


def usage_anomaly_detection(spark: SparkSession, data_dir: str, z_threshold: float = 3.0) -> DataFrame:
    """User hours and overall hours whose event totals are far above their normal level."""
    return wall_clock(ins.usage_anomalies(staged(spark, data_dir), z_threshold))


def churn_prediction(spark: SparkSession, data_dir: str, as_of=dt.date(2024, 4, 1)) -> DataFrame:
    """How likely each user is to stop using the product, learned from earlier outcomes."""
    return wall_clock(
        ins.churn_scores(staged(spark, data_dir), profiles(spark, data_dir), table(spark, data_dir, "funnel_steps"), as_of)
    )


def user_profile_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile versions per user with validity ranges."""
    return profile_snapshots(table(spark, data_dir, "registrations"))


def experiment_assignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether experiments were assigned soundly: overlaps, unknown users, uneven splits."""
    return ins.assignment_check(table(spark, data_dir, "experiment_assignments"), table(spark, data_dir, "registrations"))


def experiment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage and onboarding conversion per experiment variant; users seen in several variants are left out."""
    assigned = ins.sole_variants(table(spark, data_dir, "experiment_assignments")).where("variant is not null")
    return ins.experiment_comparison(staged(spark, data_dir), table(spark, data_dir, "funnel_steps"), assigned, by=("experiment_id",))


def feature_adoption_prediction(
    spark: SparkSession, data_dir: str, as_of=dt.datetime(2024, 3, 1), horizon_days: int = 30, out_dir: str | None = None
) -> DataFrame:
    """How likely each user is to start using each feature they have not used yet.

    Predictions are stored in ``out_dir``, with a report beside them of how well they rank what
    users did afterwards.
    """
    out_dir = out_dir or work_dir(spark, "adoption")
    usage = staged(spark, data_dir)
    scored = adoption.predict_adoption(usage, table(spark, data_dir, "registrations"), as_of, horizon_days)
    scored.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    scored = spark.read.parquet(f"{out_dir}/predictions")
    adoption.ranking_quality(scored, usage, as_of, horizon_days).write.mode("overwrite").json(f"{out_dir}/quality")
    return scored


def usage_forecast(spark: SparkSession, data_dir: str, as_of=dt.datetime(2024, 3, 18), days: int = 14, out_dir: str | None = None) -> DataFrame:
    """Each feature's expected events per hour for the next days.

    The forecast is stored in ``out_dir``, with its error against later events beside it.
    """
    out_dir = out_dir or work_dir(spark, "forecast")
    events = table(spark, data_dir, "app_events")
    forecast.forecast_usage(events, as_of, days).write.mode("overwrite").parquet(f"{out_dir}/forecast")
    ahead = spark.read.parquet(f"{out_dir}/forecast")
    forecast.forecast_error(ahead, events, as_of).write.mode("overwrite").json(f"{out_dir}/error")
    return wall_clock(ahead)
