"""Histories of user profiles: periodic loads into stored versions, and usage with past profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.operators.users import user_segment


def profiles_before(registrations: DataFrame, day: dt.date) -> DataFrame:
    """Each user's registration with the latest join_date before a day.

    Registrations without a date are ignored.  Of different ones on the same date the largest by
    their columns counts, so that the choice is the same every time.
    """
    others = [c for c in registrations.columns if c not in ("user_id", "join_date")]
    known = registrations.where(F.col("join_date") < F.lit(day))
    latest = known.groupBy("user_id").agg(F.max(F.struct("join_date", *others)).alias("p"))
    return latest.select("user_id", "p.*").select(registrations.columns)


def load_versions(current: DataFrame, profiles: DataFrame, day: dt.date) -> tuple[DataFrame, DataFrame]:
    """Compare profiles with the current versions; returns the new current versions and those that end.

    A version ends on the load day if any column differs, NULL being equal to NULL, and the new
    profile starts that day.  Users without a profile keep their version.
    """
    columns = profiles.columns
    both = current.select("user_id", F.struct(*columns).alias("old"), "valid_from").join(
        profiles.select("user_id", F.struct(*columns).alias("new")), "user_id", "full"
    )
    changed = F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))
    row = F.when(changed, F.col("new")).otherwise(F.col("old"))
    start = F.when(changed, F.lit(day)).otherwise(F.col("valid_from"))
    now = both.select(row.alias("row"), start.alias("valid_from")).select("row.*", "valid_from")
    ended = both.where(changed & F.col("old").isNotNull()).select("old.*", "valid_from", F.lit(day).alias("valid_to"))
    return now, ended


PAST_COLUMNS = ["registered_on", "subscription_tier", "user_segment", "region", "is_active"]


def usage_with_past_profiles(staged: DataFrame, registrations: DataFrame) -> DataFrame:
    """Every usage row with the registration that was valid at its hour; NULLs where there was none.

    A registration is valid from its join_date until the user's next one.  A user's dates are
    first turned into intervals, then usage is joined on the user with the interval as a
    condition, so each row meets at most the few registrations of its own user and a hot user's
    rows can be split over tasks.  Different registrations on one date count as one: the largest
    by its columns.
    """
    columns = ["subscription_tier", "trial_end_date", "region", "is_active"]
    dated = registrations.where(F.col("join_date").isNotNull())
    daily = dated.groupBy("user_id", "join_date").agg(F.max(F.struct(*columns)).alias("p"))
    dates = F.array_sort(F.collect_list(F.struct("join_date", "p")))
    # One entry per registration date of a user.
    history = daily.groupBy("user_id").agg(dates.alias("versions"))
    ends = F.transform("versions", lambda v, i: F.struct(v.join_date.alias("registered_on"), F.try_element_at("versions", i + 2).join_date.alias("until"), v.p.alias("p")))
    versions = history.select(F.col("user_id"), F.explode(ends).alias("v")).select("user_id", "v.registered_on", "v.until", "v.p.*")
    versions = versions.withColumn("user_segment", user_segment())
    usage, past = staged.alias("u"), versions.alias("v")
    hour = F.col("u.window_start")
    valid = (F.col("u.user_id") == F.col("v.user_id")) & (hour >= F.col("v.registered_on").cast("timestamp"))
    valid = valid & (F.col("v.until").isNull() | (hour < F.col("v.until").cast("timestamp")))
    return usage.join(past, valid, "left").select("u.*", *[F.col(f"v.{c}") for c in PAST_COLUMNS])
