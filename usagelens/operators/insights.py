"""Usage anomalies, churn risk and experiments, from the hourly fact."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import logistic_score

ANOMALY_COLUMNS = ["scope", "user_id", "window_start", "event_count", "baseline_mean", "baseline_std", "z_score"]


def usage_anomalies(staged: DataFrame, z_threshold: float = 3.0, min_hours: int = 24) -> DataFrame:
    """Hours whose event total departs from its normal level.

    Two scopes:

    * ``user``: a user's hourly total against the mean and sample deviation of
      that user's active hours.  Users with fewer than ``min_hours`` of them
      are compared with the hours of all users.  The per-user window holds one
      row per active hour of the user, so its size is bounded by the calendar,
      not by the event volume.
    * ``overall``: the hourly total over all users against all hours.

    A row is flagged when its z-score lies more than ``z_threshold`` from
    zero: spikes and drops both depart from the normal level.
    """
    hourly = staged.groupBy("user_id", F.date_trunc("hour", F.col("window_start")).alias("window_start")).agg(
        F.sum("event_count").cast("long").alias("event_count")
    )
    pooled = hourly.agg(F.avg("event_count"), F.stddev_samp("event_count")).first()
    per_user = Window.partitionBy("user_id")
    own = F.col("hours") >= min_hours
    users = (
        hourly.withColumn("baseline_mean", F.avg("event_count").over(per_user))
        .withColumn("baseline_std", F.stddev_samp("event_count").over(per_user))
        .withColumn("hours", F.count(F.lit(1)).over(per_user))
        .withColumn("baseline_mean", F.when(own, F.col("baseline_mean")).otherwise(F.lit(pooled[0])))
        .withColumn("baseline_std", F.when(own, F.col("baseline_std")).otherwise(F.lit(pooled[1])))
        .where(F.col("baseline_std") > 0)
        .select(F.lit("user").alias("scope"), "user_id", "window_start", "event_count", "baseline_mean", "baseline_std")
    )
    totals = hourly.groupBy("window_start").agg(F.sum("event_count").cast("long").alias("event_count"))
    # One row per hour of the calendar: the whole-table window stays small.
    everything = Window.partitionBy()
    overall = (
        totals.withColumn("baseline_mean", F.avg("event_count").over(everything))
        .withColumn("baseline_std", F.stddev_samp("event_count").over(everything))
        .where(F.col("baseline_std") > 0)
        .select(
            F.lit("overall").alias("scope"),
            F.lit(None).cast("string").alias("user_id"),
            "window_start",
            "event_count",
            "baseline_mean",
            "baseline_std",
        )
    )
    scored = users.unionByName(overall).withColumn(
        "z_score", (F.col("event_count") - F.col("baseline_mean")) / F.col("baseline_std")
    )
    return scored.where(F.abs("z_score") > z_threshold).select(*ANOMALY_COLUMNS)


#: What the churn model sees of a user.
CHURN_SIGNALS = ["log_weeks_idle", "log_recent_events", "log_active_hours", "activity_trend", "onboarding_progress"]
#: Days without use after which a user counts as gone.
CHURN_DAYS = 30


def churn_signals(staged: DataFrame, funnel_steps: DataFrame, dates: list[dt.date], window_days: int = 14) -> DataFrame:
    """For each date, the signals of every user with usage before it, and whether they then stayed away.

    * log_weeks_idle: from the last active hour to the date;
    * log_recent_events, log_active_hours: in the ``window_days`` days before the date;
    * activity_trend: (recent - previous) / (recent + previous) events over two
      consecutive windows, 0 when both are empty;
    * onboarding_progress: furthest onboarding step reached before the date, of 7;
    * churned: no usage in the ``CHURN_DAYS`` days from the date on.
    """
    start, at = F.col("as_of").cast("timestamp"), F.col("window_start")
    every = F.explode(F.array(*[F.lit(d) for d in dates]))

    def ago(days: int):
        return start - F.expr(f"INTERVAL {days} DAYS")

    recent, previous = (at < start) & (at >= ago(window_days)), (at < ago(window_days)) & (at >= ago(2 * window_days))
    usage = (
        staged.withColumn("as_of", every)
        .groupBy("as_of", "user_id")
        .agg(
            F.max(F.when(at < start, at)).alias("last_active"),
            F.coalesce(F.sum(F.when(recent, F.col("event_count"))), F.lit(0)).alias("recent"),
            F.coalesce(F.sum(F.when(previous, F.col("event_count"))), F.lit(0)).alias("previous"),
            F.count_if(recent).alias("hours"),
            (F.count_if((at >= start) & (at < ago(-CHURN_DAYS))) == 0).cast("double").alias("churned"),
        )
        .where("last_active is not null")
    )
    onboarding = (
        funnel_steps.where("funnel_type = 'onboarding'")
        .withColumn("as_of", every)
        .where(F.col("timestamp") < start)
        .groupBy("as_of", "user_id")
        .agg(F.max("step_order").alias("step"))
    )
    both = F.col("recent") + F.col("previous")
    weeks = (F.unix_micros(start) - F.unix_micros("last_active")) / F.lit(7 * 86_400_000_000.0)
    return usage.join(onboarding, ["as_of", "user_id"], "left").select(
        "as_of",
        "user_id",
        "last_active",
        F.log1p(weeks).alias("log_weeks_idle"),
        F.log1p("recent").alias("log_recent_events"),
        F.log1p("hours").alias("log_active_hours"),
        F.when(both > 0, (F.col("recent") - F.col("previous")) / both).otherwise(0.0).alias("activity_trend"),
        (F.coalesce("step", F.lit(0)) / 7.0).alias("onboarding_progress"),
        "churned",
    )


def churn_scores(staged: DataFrame, profiles: DataFrame, funnel_steps: DataFrame, as_of: dt.date) -> DataFrame:
    """Likelihood that each user stays away for ``CHURN_DAYS`` days from ``as_of`` on.

    A logistic regression learns from the outcomes of two earlier dates that were known by
    ``as_of``; nothing later is read.  Users without usage cannot leave and have no row.
    ``churn_score`` is NULL if there is no earlier usage to learn from.  Risk is 'high' from 0.7
    and 'medium' from 0.4.
    """
    known = staged.where(F.col("window_start") < F.lit(as_of).cast("timestamp"))
    learned = [as_of - dt.timedelta(days=CHURN_DAYS + more) for more in (0, 14)]
    vectors = VectorAssembler(inputCols=CHURN_SIGNALS, outputCol="signals")
    outcomes = vectors.transform(churn_signals(known, funnel_steps, learned)).select("signals", "churned")
    now = churn_signals(known, funnel_steps, [as_of]).drop("churned")
    if outcomes.isEmpty():
        scored = now.withColumn("churn_score", F.lit(None).cast("double"))
    else:
        model = LogisticRegression(featuresCol="signals", labelCol="churned", regParam=0.001).fit(outcomes)
        weights = dict(zip(CHURN_SIGNALS, model.coefficients.toArray(), strict=True))
        scored = now.withColumn("churn_score", logistic_score(weights, model.intercept))
    score = F.col("churn_score")
    return scored.join(profiles.select("user_id", "user_segment"), "user_id", "left").select(
        "user_id",
        "user_segment",
        "last_active",
        *CHURN_SIGNALS,
        "churn_score",
        F.when(score >= 0.7, "high").when(score >= 0.4, "medium").when(score.isNotNull(), "low").alias("risk"),
    )


def sole_variants(assignments: DataFrame) -> DataFrame:
    """Per experiment and user: the variant, NULL without one, and whether there were several."""
    first, last = F.min("variant"), F.max("variant")
    return assignments.groupBy("experiment_id", "user_id").agg(
        F.when(first == last, first).alias("variant"), F.coalesce(first != last, F.lit(False)).alias("mixed")
    )


def assignment_check(assignments: DataFrame, registrations: DataFrame) -> DataFrame:
    """Per experiment: users in several variants, unregistered users and how uneven the split is.

    ``split_deviation`` is the chi-squared sum of the variants' users against equal sizes.
    """
    users = sole_variants(assignments)
    registered = registrations.select("user_id").distinct().withColumn("registered", F.lit(True))
    per_experiment = users.join(registered, "user_id", "left").groupBy("experiment_id").agg(
        F.count("*").alias("users"), F.count_if("mixed").alias("mixed_users"), F.count_if(F.col("registered").isNull()).alias("unregistered_users")
    )
    sizes = users.where("variant is not null").groupBy("experiment_id", "variant").agg(F.count("*").alias("n"))
    n = F.coalesce("n", F.lit(0).cast("long"))
    split = (
        assignments.where("variant is not null")
        .select("experiment_id", "variant")
        .distinct()
        .join(sizes, ["experiment_id", "variant"], "left")
        .groupBy("experiment_id")
        .agg(F.count("*").alias("variants"), F.sum(n).alias("total"), F.sum(n.cast("double") * n).alias("squares"))
    )
    # With k variants and mean e = total / k, the sum of (n - e)^2 / e is (k * squares - total^2) / total.
    deviation = (F.col("variants") * F.col("squares") - F.col("total").cast("double") * F.col("total")) / F.col("total")
    return per_experiment.join(split, "experiment_id", "left").select(
        "experiment_id",
        F.coalesce("variants", F.lit(0).cast("long")).alias("variants"),
        "users",
        "mixed_users",
        "unregistered_users",
        F.when(F.col("total") > 0, deviation).alias("split_deviation"),
    )


def experiment_comparison(
    staged: DataFrame,
    funnel_steps: DataFrame,
    assignments: DataFrame,
    funnel_type: str = "onboarding",
    control: str = "control",
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Feature usage and funnel conversion per experiment variant, compared with the control.

    ``assignments`` holds (user_id, variant), one row per user and, if several
    experiments are compared at once, per value of the columns ``by``.  Per variant:
    assigned users, mean and sample deviation of events per user, mean
    distinct features per user (users without usage count as 0), and the
    share of users who reached the last step of ``funnel_type``.  Each
    variant is compared with ``control``: the difference in mean events
    with Welch's t statistic, and the difference in conversion with a
    pooled two-proportion z-score.  The per-user work is grouped before the
    join; the comparison runs over one row per variant.
    """
    usage = staged.groupBy("user_id").agg(
        F.sum("event_count").cast("double").alias("events"),
        F.countDistinct("feature").cast("double").alias("features"),
    )
    last_step = funnel_steps.where(F.col("funnel_type") == funnel_type).agg(F.max("step_order").alias("last"))
    reached = (
        funnel_steps.where(F.col("funnel_type") == funnel_type)
        .groupBy("user_id")
        .agg(F.max("step_order").alias("furthest"))
    )
    per_user = (
        assignments.select(*by, "user_id", "variant")
        .join(usage, "user_id", "left")
        .join(reached, "user_id", "left")
        .select(
            *by,
            "variant",
            F.coalesce("events", F.lit(0.0)).alias("events"),
            F.coalesce("features", F.lit(0.0)).alias("features"),
            F.col("furthest"),
        )
    )
    # The funnel's last step is one number; it is fetched once and used as a literal.
    last = last_step.first()["last"]
    per_user = per_user.withColumn(
        "converted", F.coalesce(F.col("furthest") == F.lit(last), F.lit(False)).cast("int")
    ).drop("furthest")
    variants = per_user.groupBy(*by, "variant").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("events").alias("mean_events"),
        F.stddev_samp("events").alias("std_events"),
        F.avg("features").alias("mean_features"),
        F.sum("converted").cast("long").alias("converted_users"),
    ).withColumn("conversion_rate", F.col("converted_users") / F.col("users"))
    # One row per variant: the control's figures are spread over the rows by a small window.
    everything = Window.partitionBy(*by)
    is_control = F.col("variant") == F.lit(control)

    def control_value(col):
        return F.max(F.when(is_control, F.col(col))).over(everything)

    c_users, c_mean, c_std, c_rate = (control_value(c) for c in ["users", "mean_events", "std_events", "conversion_rate"])
    c_conv = control_value("converted_users")
    se_mean = F.sqrt(F.col("std_events") ** 2 / F.col("users") + c_std**2 / c_users)
    pooled = (F.col("converted_users") + c_conv) / (F.col("users") + c_users)
    se_rate = F.sqrt(pooled * (1 - pooled) * (F.lit(1.0) / F.col("users") + F.lit(1.0) / c_users))
    return variants.select(
        *by,
        "variant",
        "users",
        "mean_events",
        "std_events",
        "mean_features",
        "converted_users",
        "conversion_rate",
        (F.col("mean_events") - c_mean).alias("events_diff_vs_control"),
        F.when(se_mean > 0, (F.col("mean_events") - c_mean) / se_mean).alias("events_t"),
        (F.col("conversion_rate") - c_rate).alias("conversion_diff_vs_control"),
        F.when(se_rate > 0, (F.col("conversion_rate") - c_rate) / se_rate).alias("conversion_z"),
    )
