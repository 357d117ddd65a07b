"""Who uses which feature: exact users for every range of days, and uptake per user segment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reach_by_range(staged: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct users and events per feature for every range of days from ``first`` to ``last``.

    A user counts in a range exactly once: on the first active day in it, which is the day whose
    previous active day lies before the range.  So it is enough to count users per pair of
    successive active days.  Everything after that first aggregate has at most one row per
    feature and pair of days, however many users there are.
    """
    day = F.to_date("window_start")
    daily = staged.where(day.between(F.lit(first), F.lit(last))).groupBy("feature", "user_id", day.alias("day")).agg(F.sum("event_count").cast("long").alias("events"))
    before = F.lag("day").over(Window.partitionBy("feature", "user_id").orderBy("day"))
    steps = daily.withColumn("before", before).groupBy("feature", "before", "day").agg(F.count(F.lit(1)).alias("users"), F.sum("events").alias("events"))

    starts = F.sequence(F.coalesce(F.date_add("before", 1), F.lit(first)), F.col("day"))
    new_users = steps.select("feature", F.explode(starts).alias("range_start"), F.col("day").alias("range_end"), "users")
    new_users = new_users.groupBy("feature", "range_start", "range_end").agg(F.sum("users").alias("users"))
    events = steps.groupBy("feature", F.col("day").alias("range_end")).agg(F.sum("events").alias("events"))
    ranges = events.select("feature").distinct().select("feature", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("range_start"))
    ranges = ranges.select("feature", "range_start", F.explode(F.sequence("range_start", F.lit(last))).alias("range_end"))

    so_far = Window.partitionBy("feature", "range_start").orderBy("range_end")
    filled = ranges.join(new_users, ["feature", "range_start", "range_end"], "left").join(events, ["feature", "range_end"], "left")
    return filled.select(
        "range_start", "range_end", "feature", F.sum("users").over(so_far).alias("unique_users"), F.sum("events").over(so_far).alias("total_events")
    ).where("unique_users > 0")


SEGMENT_COLUMNS = ["user_segment", "region", "gender"]


def segment_targets(staged: DataFrame, profiles: DataFrame) -> DataFrame:
    """How far each segment of users has taken up each feature, for all combinations of segment columns.

    ``grouped_by`` names the columns of a combination; the others are NULL.  ``lift`` compares a
    segment's adoption rate with that of all users and is NULL for features that none of them uses.
    """
    users = profiles.select("user_id", *SEGMENT_COLUMNS)
    names = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in SEGMENT_COLUMNS])
    sizes = users.cube(*SEGMENT_COLUMNS).agg(names.alias("grouped_by"), F.count(F.lit(1)).alias("users"))
    # Pairs of user and feature are counted per full segment first, then for all combinations.
    used = staged.select("user_id", "feature").distinct().join(users, "user_id")
    counts = used.groupBy("feature", *SEGMENT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    sets = F.explode(F.array(*[F.lit(n) for n in range(2 ** len(SEGMENT_COLUMNS))])).alias("kept")
    kept = [F.col("kept").bitwiseAND(1 << n) > 0 for n in range(len(SEGMENT_COLUMNS))]
    adopters = counts.select("feature", "n", *SEGMENT_COLUMNS, sets).select(
        "feature",
        "n",
        F.concat_ws(",", *[F.when(k, F.lit(c)) for k, c in zip(kept, SEGMENT_COLUMNS, strict=True)]).alias("grouped_by"),
        *[F.when(k, F.col(c)).alias(c) for k, c in zip(kept, SEGMENT_COLUMNS, strict=True)],
    ).groupBy("feature", "grouped_by", *SEGMENT_COLUMNS).agg(F.sum("n").alias("adopters"))
    features = staged.groupBy().agg(F.collect_set("feature").alias("features"))  # one row: the product's vocabulary
    every = sizes.crossJoin(F.broadcast(features)).select("*", F.explode("features").alias("feature")).drop("features").alias("s")
    a = adopters.alias("a")
    same = (F.col("s.feature") == F.col("a.feature")) & (F.col("s.grouped_by") == F.col("a.grouped_by"))
    for c in SEGMENT_COLUMNS:
        same = same & F.col(f"s.{c}").eqNullSafe(F.col(f"a.{c}"))
    joined = every.join(a, same, "left").select("s.*", F.coalesce("a.adopters", F.lit(0).cast("long")).alias("adopters"))
    rate = F.col("adopters") / F.col("users")
    overall = F.max(F.when(F.col("grouped_by") == "", rate)).over(Window.partitionBy("feature"))
    return joined.select(
        "feature", "grouped_by", *SEGMENT_COLUMNS, "users", "adopters", (F.col("users") - F.col("adopters")).alias("remaining_users"),
        rate.alias("adoption_rate"), F.when(overall > 0, rate / overall).alias("lift"),
    )
