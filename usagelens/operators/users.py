"""The users dimension and user-level analytics.

Per-user aggregates are partial aggregates, so a hot account is reduced map
side before the shuffle.  Joins to the users dimension are plain equi-joins:
adaptive execution broadcasts the dimension when its measured size is under
the broadcast threshold and otherwise keeps a sort-merge join whose skewed
partitions it splits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_COLUMNS = ["gender", "age", "user_segment", "region", "is_active"]

# Engagement segments: (name, minimum distinct features, minimum total events), first match wins.
ENGAGEMENT_RULES = [
    ("Power User", 5, 20),
    ("Active User", 3, 10),
    ("Regular User", 2, 5),
]
CASUAL_SEGMENT = "Casual User"

# Feature-breadth tiers: (name, lowest distinct features, highest or None).
USAGE_TIERS = [
    ("Light Usage (1-2 features)", 1, 2),
    ("Medium Usage (3-5 features)", 3, 5),
    ("Heavy Usage (6+ features)", 6, None),
]


def user_segment() -> Column:
    """'Premium' for exactly the premium tier, else 'Free' without a trial end date, else 'Trial'."""
    return (
        F.when(F.col("subscription_tier") == F.lit("premium"), F.lit("Premium"))
        .when(F.col("trial_end_date").isNull(), F.lit("Free"))
        .otherwise(F.lit("Trial"))
    )


def enrich_users(registrations: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Users dimension from registrations: fractional age, tenure and segment.

    user_segment is 'Premium' when the tier is exactly 'premium', else 'Free'
    without a trial end date, else 'Trial' (expired trials included).  One
    row per registration row; the clock is the ``as_of`` parameter.
    """
    today = F.lit(str(as_of)).cast("date")
    return registrations.select(
        "user_id",
        "gender",
        (F.datediff(today, F.col("birth_date")) / F.lit(365.0)).alias("age"),
        user_segment().alias("user_segment"),
        "region",
        "join_date",
        "is_active",
        F.datediff(today, F.col("join_date")).cast("int").alias("tenure_days"),
    )


def user_profiles(users: DataFrame) -> DataFrame:
    """One profile per user_id: the row with the latest join_date.

    The maximum of a struct led by join_date is a partial aggregate, so
    repeated registrations never meet in one task.  Rows tied on the latest
    date with different values are decided by the remaining columns in
    order (NULL lowest), which keeps the choice repeatable.
    """
    cols = [c for c in users.columns if c != "user_id"]
    latest = users.groupBy("user_id").agg(
        F.max(F.struct(F.col("join_date").alias("__latest"), *[F.col(c) for c in cols])).alias("p")
    )
    return latest.select("user_id", *[F.col(f"p.{c}").alias(c) for c in cols])


def usage_with_users(staged: DataFrame, profiles: DataFrame) -> DataFrame:
    """Attach profile columns to usage rows; usage by unknown users is kept with NULLs."""
    return staged.join(profiles.select("user_id", *PROFILE_COLUMNS), "user_id", "left").select(
        "window_start", "user_id", "feature", "event_count", *PROFILE_COLUMNS
    )


def usage_by_segment(enriched_usage: DataFrame, dim: str = "user_segment") -> DataFrame:
    """Events and distinct users per (value of a demographic column, feature)."""
    if dim not in ("user_segment", "gender", "region"):
        raise ValueError(f"dim must be user_segment, gender or region, not {dim!r}")
    return enriched_usage.groupBy(F.col(dim).cast("string").alias("segment_value"), "feature").agg(
        F.sum("event_count").cast("long").alias("total_events"),
        F.countDistinct("user_id").alias("unique_users"),
    )


def user_totals(staged: DataFrame) -> DataFrame:
    """Per user: distinct features and summed events."""
    return staged.groupBy("user_id").agg(
        F.countDistinct("feature").alias("features"),
        F.sum("event_count").cast("long").alias("events"),
    )


def top_users(staged: DataFrame, n: int = 10) -> DataFrame:
    """The n users with the most events, ties by user_id."""
    totals = staged.groupBy("user_id").agg(F.sum("event_count").cast("long").alias("total_events"))
    return totals.orderBy(F.col("total_events").desc(), F.col("user_id").asc()).limit(n)


def top_user_feature_heatmap(staged: DataFrame, n_users: int = 10, n_features: int = 5) -> DataFrame:
    """Mean hourly event count of the top users on the top features, in long form.

    Every top user with at least one row on a top feature gets one row per top
    feature, 0.0 where that user never used it.  Both top lists are bounded by
    their n and broadcast.
    """
    users = top_users(staged, n_users).select("user_id")
    feats = (
        staged.groupBy("feature")
        .agg(F.sum("event_count").alias("total"))
        .orderBy(F.col("total").desc(), F.col("feature").asc())
        .limit(n_features)
        .select("feature")
    )
    cells = (
        staged.join(F.broadcast(users), "user_id", "left_semi")
        .join(F.broadcast(feats), "feature", "left_semi")
        .groupBy("user_id", "feature")
        .agg(F.avg("event_count").alias("mean_event_count"))
    )
    # At most n_features names: small enough to carry as a literal array.
    names = [row["feature"] for row in feats.collect()]
    grid = (
        cells.select("user_id")
        .distinct()
        .select("user_id", F.explode(F.array(*[F.lit(name) for name in names]).cast("array<string>")).alias("feature"))
    )
    return grid.join(cells, ["user_id", "feature"], "left").select(
        "user_id",
        "feature",
        F.coalesce(F.col("mean_event_count"), F.lit(0.0)).cast("double").alias("mean_event_count"),
    )


def engagement_segment(features, events):
    """Segment name for distinct features and total events (first matching rule)."""
    expr = None
    for name, min_features, min_events in ENGAGEMENT_RULES:
        cond = (features >= min_features) & (events >= min_events)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(CASUAL_SEGMENT))


def engagement_segments(staged: DataFrame) -> DataFrame:
    """Users per engagement segment; segments partition the users."""
    totals = user_totals(staged)
    return totals.groupBy(engagement_segment(F.col("features"), F.col("events")).alias("segment")).agg(
        F.count(F.lit(1)).alias("users")
    )


def usage_tiers(staged: DataFrame) -> DataFrame:
    """Users and percentage per feature-breadth tier; all three tiers always appear."""
    features = F.col("features")
    counts = []
    for name, lo, hi in USAGE_TIERS:
        cond = features >= lo if hi is None else features.between(lo, hi)
        counts.append(F.count_if(cond).alias(name))
    per_tier = user_totals(staged).agg(*counts, F.count(F.lit(1)).alias("all_users"))
    stack_args = ", ".join(f"'{name}', `{name}`" for name, _, _ in USAGE_TIERS)
    stacked = per_tier.selectExpr(f"stack({len(USAGE_TIERS)}, {stack_args}) as (tier, users)", "all_users")
    return stacked.select(
        "tier",
        F.col("users").cast("long"),
        F.when(F.col("all_users") > 0, F.col("users") * F.lit(100.0) / F.col("all_users"))
        .otherwise(F.lit(0.0))
        .alias("percentage"),
    )


def cohort_feature_adoption(
    events: DataFrame, profiles: DataFrame, as_of: dt.date | str, days: int = 90
) -> DataFrame:
    """Active users and events per (sign-up cohort month, feature) over the last ``days`` days."""
    cutoff = F.to_timestamp(F.date_sub(F.lit(str(as_of)).cast("date"), days))
    recent = events.where(F.col("timestamp") >= cutoff).groupBy("user_id", "feature").agg(F.count(F.lit(1)).alias("n"))
    cohorts = profiles.select("user_id", F.trunc("join_date", "month").alias("cohort_month"))
    return (
        recent.join(cohorts, "user_id", "inner")
        .groupBy("cohort_month", "feature")
        .agg(
            F.count(F.lit(1)).alias("active_users"),
            F.sum("n").alias("total_events"),
        )
        .orderBy(F.col("cohort_month").asc(), F.col("total_events").desc(), F.col("feature").asc())
    )


def user_feature_sets(
    profiles: DataFrame,
    spans: DataFrame,
    funnel_steps: DataFrame,
    user_ids: list[str] | None = None,
) -> DataFrame:
    """One model-ready feature row per profile: demographics, engagement and funnel progress."""
    furthest = funnel_steps.groupBy("user_id").agg(
        F.max(F.when(F.col("funnel_type") == "onboarding", F.col("step_order"))).alias("onboarding_step"),
        F.max(F.when(F.col("funnel_type") == "feature_adoption", F.col("step_order"))).alias("adoption_step"),
        F.max(F.when(F.col("funnel_type") == "workflow_completion", F.col("step_order"))).alias(
            "workflow_step"
        ),
    )
    base = profiles.select("user_id", "gender", "age", "user_segment", "region")
    if user_ids is not None:
        base = base.where(F.col("user_id").isin(list(user_ids)))
    engagement = spans.select(
        "user_id", "feature_count", "total_events", "hourly_periods_active", "session_duration_hours"
    )
    return (
        base.join(engagement, "user_id", "left")
        .join(furthest, "user_id", "left")
        .select(
            "user_id",
            "gender",
            "age",
            "user_segment",
            "region",
            F.coalesce(F.col("feature_count"), F.lit(0)).cast("long").alias("feature_count"),
            F.coalesce(F.col("total_events"), F.lit(0)).cast("long").alias("total_events"),
            F.coalesce(F.col("hourly_periods_active"), F.lit(0)).cast("long").alias("hourly_periods_active"),
            "session_duration_hours",
            F.col("onboarding_step").cast("int"),
            F.col("adoption_step").cast("int"),
            F.col("workflow_step").cast("int"),
        )
    )


TRACKED = ["gender", "birth_date", "subscription_tier", "trial_end_date", "region", "is_active"]


def profile_snapshots(registrations: DataFrame, tracked: list[str] | None = None) -> DataFrame:
    """History of profile versions per user (slowly changing dimension, type 2).

    A user has at most one version per join_date: of different registrations on one date, or
    without a date, the largest by its columns counts.  A new version starts whenever a tracked
    attribute differs from the version before it.  valid_from is the version's join_date and
    valid_to the next version's; the last one is current, so every user has exactly one.  The
    window per user holds that user's registration dates only.
    """
    tracked = TRACKED if tracked is None else tracked
    rows = registrations.groupBy("user_id", "join_date").agg(F.max(F.struct(*tracked)).alias("attrs"))
    order = Window.partitionBy("user_id").orderBy(F.col("join_date").asc_nulls_first())
    before = F.lag("attrs").over(order)
    changes = rows.withColumn("changed", before.isNull() | ~F.col("attrs").eqNullSafe(before)).where("changed")
    following = F.lead(F.struct("join_date")).over(order)
    return changes.select(
        "user_id",
        F.row_number().over(order).cast("int").alias("version"),
        "attrs.*",
        F.col("join_date").alias("valid_from"),
        following.join_date.alias("valid_to"),
        following.isNull().alias("is_current"),
    )
