"""Shared inputs of the named jobs and output conventions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.operators.usage import stage_usage, staged_core
from usagelens.operators.users import enrich_users, user_profiles
from usagelens.session import configure
from usagelens.sources import read_table

# Default clocks and date ranges of the named jobs.
PROCESSED_AT = dt.datetime(2024, 4, 1)
USERS_AS_OF = dt.date(2024, 4, 1)
RANGE_START = dt.date(2024, 2, 1)
RANGE_END = dt.date(2024, 2, 29)
RECENT_AS_OF = dt.date(2024, 4, 15)


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the library's session settings."""
    return configure(spark)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, name)


def staged_usage(spark: SparkSession, data_dir: str, processed_at=PROCESSED_AT) -> DataFrame:
    """usage_hourly through the staging model."""
    return stage_usage(table(spark, data_dir, "usage_hourly"), processed_at)


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged usage without audit columns."""
    return staged_core(staged_usage(spark, data_dir))


def profiles(spark: SparkSession, data_dir: str, as_of=USERS_AS_OF) -> DataFrame:
    """One enriched profile per registered user_id."""
    return user_profiles(enrich_users(table(spark, data_dir, "registrations"), as_of))


def wall_clock(df: DataFrame) -> DataFrame:
    """Timestamps as UTC wall-clock values (TIMESTAMP_NTZ), so no reader's zone shifts them."""
    cols = [
        F.col(f"`{f.name}`").cast(T.TimestampNTZType()).alias(f.name)
        if isinstance(f.dataType, T.TimestampType)
        else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return df.select(*cols)
