"""How users come back, move between features, and leave."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import half_up_ratio

DAY_MICROS = 86_400_000_000


def active_users_by_day(events: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Distinct users per calendar day, and over the 7 and the 30 days ending with it.

    Each day on which a user was active counts for that day and the 29 after it.  The smallest
    distance per (user, day) then decides all three counts, so no distinct count is needed.
    """
    active = events.where("user_id is not null and timestamp is not null").select("user_id", F.to_date("timestamp").alias("active")).distinct()
    reach = (
        active.where(F.col("active").between(F.date_sub(F.lit(first_day), 29), F.lit(last_day)))
        .select("user_id", "active", F.explode(F.sequence(F.lit(0), F.lit(29))).alias("ago"))
        .select("user_id", F.date_add("active", F.col("ago")).alias("day"), "ago")
        .where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
        .groupBy("day", "user_id")
        .agg(F.min("ago").alias("ago"))
    )
    counts = reach.groupBy("day").agg(
        F.count_if(F.col("ago") == 0).alias("daily_users"),
        F.count_if(F.col("ago") < 7).alias("weekly_users"),
        F.count("*").alias("monthly_users"),
    )
    calendar = events.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))
    return (
        calendar.join(counts, "day", "left")
        .fillna(0, ["daily_users", "weekly_users", "monthly_users"])
        .withColumn("stickiness", F.when(F.col("monthly_users") > 0, F.col("daily_users") / F.col("monthly_users")))
    )


def feature_transitions(events: DataFrame, max_gap_minutes: int = 30) -> DataFrame:
    """Which feature users turn to next, at most ``max_gap_minutes`` after each event.

    Copies of an event (equal event_id) count once.  The order is looked up per user and day, so a
    heavy account is spread over many tasks; the first minutes of a day also close the day before.
    """
    gap = max_gap_minutes * 60_000_000
    once = (
        events.where("user_id is not null and timestamp is not null and feature is not null")
        .groupBy("event_id")
        .agg(F.min(F.struct("timestamp", "user_id", "feature")).alias("e"))
        .select("event_id", "e.user_id", "e.feature", F.unix_micros("e.timestamp").alias("at"))
        .withColumn("day", F.floor(F.col("at") / DAY_MICROS))
    )
    closes = F.col("at") - F.col("day") * DAY_MICROS <= gap
    days = F.when(closes, F.array("day", F.col("day") - 1)).otherwise(F.array("day"))
    spread = once.withColumn("part", F.explode(days))
    following = Window.partitionBy("user_id", "part").orderBy("at", "event_id")
    steps = (
        spread.withColumn("to_feature", F.lead("feature").over(following))
        .withColumn("next_at", F.lead("at").over(following))
        .where((F.col("part") == F.col("day")) & (F.col("next_at") - F.col("at") <= gap))
    )
    per_user = steps.groupBy(F.col("feature").alias("from_feature"), "to_feature", "user_id").agg(F.count("*").alias("n"))
    pairs = per_user.groupBy("from_feature", "to_feature").agg(F.sum("n").alias("transitions"), F.count("*").alias("users"))
    total = F.sum("transitions").over(Window.partitionBy("from_feature"))
    return pairs.withColumn("share", F.col("transitions") / total)


def churn_outcomes(staged: DataFrame, as_of: list[dt.date], period_days: int = 30) -> DataFrame:
    """Users active in the period before each date, and whether they stayed away in the period after it."""
    at = F.col("window_start")
    start = F.col("as_of").cast("timestamp")
    period = F.expr(f"INTERVAL {period_days} DAYS")
    before = at < start
    return (
        staged.withColumn("as_of", F.explode(F.array(*[F.lit(d) for d in as_of])))
        .where((at >= start - period) & (at < start + period))
        .groupBy("as_of", "user_id")
        .agg(
            F.max(F.when(before, at)).alias("last_use"),
            F.sum(F.when(before, F.col("event_count"))).cast("long").alias("events_before"),
            (F.count_if(~before) == 0).alias("churned"),
        )
        .where("last_use is not null")
    )


def weekly_retention(staged: DataFrame) -> DataFrame:
    """Users of each starting week who are active in every later week, up to the last week with usage."""
    week = F.to_date(F.date_trunc("week", "window_start"))
    last = staged.agg(F.max(week)).first()[0]
    active = staged.select("user_id", week.alias("week")).distinct()
    counts = (
        active.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", F.expr("int(datediff(week, cohort_week) / 7)").alias("weeks_later"))
        .agg(F.count("*").alias("active_users"))
    )
    weeks = F.sequence(F.lit(0), F.expr("int(datediff(last, cohort_week) / 7)"))
    grid = (
        counts.where("weeks_later = 0")
        .withColumn("last", F.lit(last).cast("date"))
        .select("cohort_week", F.col("active_users").alias("cohort_users"), F.explode(weeks).alias("weeks_later"))
    )
    users = F.coalesce("active_users", F.lit(0).cast("long"))
    return grid.join(counts, ["cohort_week", "weeks_later"], "left").select(
        "cohort_week", "weeks_later", "cohort_users", users.alias("active_users"), (100.0 * users / F.col("cohort_users")).alias("retention_rate")
    )


def adoption_speed(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """How long users of each segment take from discovering a feature to using it.

    The median is exact: counts per minute of delay tell in which minute the middle values lie,
    and only the delays of that minute are put in order.
    """
    pair = ["user_id", "feature"]
    known = events.where("user_id is not null and feature is not null and timestamp is not null")
    found = known.where("event = 'feature_discovery'").groupBy(*pair).agg(F.min("timestamp").alias("found"))
    used = known.where("event = 'feature_use'").join(found, pair).where("timestamp >= found").groupBy(*pair).agg(F.min("timestamp").alias("used"))
    delay = F.unix_micros("used") - F.unix_micros("found")
    rows = (
        found.join(used, pair, "left")
        .join(profiles.select("user_id", "user_segment"), "user_id", "left")
        .select("feature", "user_segment", delay.alias("delay"), F.floor(delay / 60_000_000).alias("minute"))
    )
    per_minute = rows.groupBy("feature", "user_segment", "minute").agg(F.count("*").alias("n"))
    totals = per_minute.groupBy("feature", "user_segment").agg(
        F.sum("n").alias("discovered_users"), F.coalesce(F.sum(F.when(F.col("minute").isNotNull(), F.col("n"))), F.lit(0)).cast("long").alias("adopted_users")
    )
    # A missing segment is a segment of its own.
    same = F.col("a.feature").eqNullSafe(F.col("b.feature")) & F.col("a.user_segment").eqNullSafe(F.col("b.user_segment"))
    group = Window.partitionBy("feature", "user_segment")
    places = (
        per_minute.where("minute is not null")
        .withColumn("upto", F.sum("n").over(group.orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("total", F.sum("n").over(group))
        .withColumn("low", F.expr("(total + 1) div 2"))
        .withColumn("high", F.expr("total div 2 + 1"))
        .where("upto >= low and upto - n < high")
    )
    middle = (
        rows.alias("a")
        .join(places.alias("b"), same & (F.col("a.minute") == F.col("b.minute")))
        .select("a.feature", "a.user_segment", "a.minute", "a.delay", "low", "high", (F.col("upto") - F.col("n")).alias("before"))
        .withColumn("place", F.col("before") + F.row_number().over(Window.partitionBy("feature", "user_segment", "minute").orderBy("delay")))
        .where("place between low and high")
        .groupBy("feature", "user_segment")
        .agg((F.avg("delay") / 3_600_000_000).alias("median_hours"))
    )
    return totals.alias("a").join(middle.alias("b"), same, "left").select("a.*", "b.median_hours")


def funnel_by_cohort(reached: DataFrame, registrations: DataFrame, funnels: list[tuple]) -> DataFrame:
    """Conversion of each sign-up month through ordered funnels, every step present.

    ``reached`` has one row per (funnel_type, user_id, step_order).  Users sign up on their latest
    known join_date; those without one are left out.
    """
    joined = registrations.where("join_date is not null").groupBy("user_id").agg(F.max("join_date").alias("joined"))
    key = ["funnel_type", "cohort_month"]
    counts = (
        reached.join(joined, "user_id")
        .groupBy("funnel_type", F.to_date(F.trunc("joined", "month")).alias("cohort_month"), "step_order")
        .agg(F.count("*").alias("n"))
    )
    steps = F.create_map(*[x for name, events, _ in funnels for x in (F.lit(name), F.array(*[F.lit(e) for e in events]))])
    grid = counts.where("step_order = 1").select(*key, F.posexplode(steps[F.col("funnel_type")]).alias("place", "step_name"))
    users = grid.withColumn("step_order", F.col("place") + 1).join(counts, [*key, "step_order"], "left").withColumn("users_at_step", F.coalesce("n", F.lit(0).cast("long")))
    order = Window.partitionBy(*key).orderBy("step_order")
    return users.select(
        *key,
        F.col("step_order").cast("int"),
        "step_name",
        "users_at_step",
        half_up_ratio(F.col("users_at_step"), F.lag("users_at_step").over(order), scale=100).alias("step_conversion_rate"),
        (100.0 * F.col("users_at_step") / F.first("users_at_step").over(order)).alias("conversion_rate"),
    )
