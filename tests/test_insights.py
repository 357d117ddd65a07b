"""Anomalies, churn scores, profile versions and mart loading."""

import datetime as dt

from pyspark.sql import functions as F

from usagelens.operators import insights as ins
from usagelens.operators.usage import stage_usage
from usagelens.operators.users import profile_snapshots
from usagelens.plans import marts
from usagelens.sources import read_table

T = dt.datetime
USAGE = "window_start timestamp, user_id string, feature string, event_count int"


def test_planted_spike_is_flagged(spark):
    rows = [(T(2024, 1, 1) + dt.timedelta(hours=h), "u", "f", 2 + (h % 2)) for h in range(48)]
    rows.append((T(2024, 1, 3, 5), "u", "f", 500))
    flagged = ins.usage_anomalies(spark.createDataFrame(rows, USAGE), z_threshold=3.0).collect()
    assert {(r.scope, r.window_start) for r in flagged} == {("user", T(2024, 1, 3, 5)), ("overall", T(2024, 1, 3, 5))}


def test_risk_rises_with_the_share_of_users_who_leave(spark, sf001):
    usage = stage_usage(read_table(spark, sf001, "usage_hourly"), T(2024, 4, 1))
    profiles = read_table(spark, sf001, "registrations").select("user_id", F.lit("any").alias("user_segment")).distinct()
    as_of = dt.date(2024, 3, 1)
    scores = ins.churn_scores(usage, profiles, read_table(spark, sf001, "funnel_steps"), as_of)
    later = usage.where("window_start >= '2024-03-01' and window_start < '2024-03-31'").select("user_id").distinct().withColumn("back", F.lit(1))
    rows = scores.join(later, "user_id", "left").select("churn_score", F.col("back").isNull().cast("int").alias("left")).toPandas()
    thirds = rows.sort_values("churn_score")["left"].to_numpy()
    n = len(thirds) // 3
    assert thirds[:n].mean() < thirds[n:-n].mean() < thirds[-n:].mean()


def test_churn_scores_ignore_what_comes_later(spark):
    usage = [(T(2024, 1, 1 + d), f"u{k}", "f", 1 + k) for k in range(6) for d in range(0, 30, k + 1)]
    usage += [(T(2024, 2, 1 + d), f"u{k}", "f", 2) for k in range(3) for d in range(20)]
    later = [(T(2024, 4, 2), f"u{k}", "f", 9) for k in range(6)] + [(T(2024, 4, 2), "new", "f", 9)]
    steps = [("onboarding", "u1", 7, T(2024, 1, 2))]
    profiles = spark.createDataFrame([("u1", "Free")], "user_id string, user_segment string")

    def scores(usage, steps):
        steps = spark.createDataFrame(steps, "funnel_type string, user_id string, step_order int, timestamp timestamp")
        return {r.user_id: round(r.churn_score, 6) for r in ins.churn_scores(spark.createDataFrame(usage, USAGE), profiles, steps, dt.date(2024, 3, 20)).collect()}

    before = scores(usage, steps)
    assert set(before) == {f"u{k}" for k in range(6)}
    assert scores(usage + later, [*steps, ("onboarding", "u2", 7, T(2024, 4, 2))]) == before


def test_assignments_that_overlap_or_split_unevenly_show(spark):
    rows = [("e", f"a{k}", "x") for k in range(3)] + [("e", "b", "y"), ("e", "b", "y"), ("e", "c", "x"), ("e", "c", "y"), ("e", "d", None), ("none", "d", None)]
    assignments = spark.createDataFrame(rows, "experiment_id string, user_id string, variant string")
    registered = spark.createDataFrame([("a0",), ("a1",), ("a2",), ("b",), ("b",), ("c",)], "user_id string")
    got = {tuple(r) for r in ins.assignment_check(assignments, registered).collect()}
    assert got == {("e", 2, 6, 1, 1, 1.0), ("none", 0, 1, 0, 1, None)}


def test_profile_versions(spark):
    d = dt.date
    regs = spark.createDataFrame(
        [
            ("u", "F", d(1990, 1, 1), "basic", None, "EU", True, d(2022, 1, 1)),
            ("u", "F", d(1990, 1, 1), "basic", None, "EU", True, d(2022, 1, 1)),
            ("u", "F", d(1990, 1, 1), "premium", None, "EU", True, d(2023, 1, 1)),
            ("u", "F", d(1990, 1, 1), "premium", None, "EU", True, d(2023, 6, 1)),
            ("v", None, None, None, None, None, None, d(2022, 5, 5)),
        ],
        "user_id string, gender string, birth_date date, subscription_tier string, trial_end_date date, "
        "region string, is_active boolean, join_date date",
    )
    got = [(r.user_id, r.version, r.subscription_tier, r.valid_from, r.valid_to, r.is_current)
           for r in profile_snapshots(regs).orderBy("user_id", "version").collect()]
    assert got == [
        ("u", 1, "basic", d(2022, 1, 1), d(2023, 1, 1), False),
        ("u", 2, "premium", d(2023, 1, 1), None, True),
        ("v", 1, None, d(2022, 5, 5), None, True),
    ]


def test_mart_loading_prefers_stored_then_derives(spark, sf0001):
    usage, steps = read_table(spark, sf0001, "usage_hourly"), read_table(spark, sf0001, "funnel_steps")
    rows = marts.mart_load_with_fallback(spark, sf0001).collect()
    stored = {r.table_name: (r.source, r.row_count) for r in rows if r.load == "stored"}
    derived = {r.table_name: (r.source, r.row_count) for r in rows if r.load == "fallback"}
    assert {s for s, _ in stored.values()} == {"parquet"}
    assert {s for s, _ in derived.values()} == {"derived"}
    assert {k: n for k, (_, n) in stored.items()} == {k: n for k, (_, n) in derived.items()}
    tables, source = marts.load_marts(spark, [("/nonexistent", "csv")], usage, None)
    assert source == "derived" and tables["int_funnel_conversions"].count() == 0
    import tempfile

    from usagelens.plans.jobs import build_marts

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    build_marts(usage, steps, folder)
    tables, source = marts.load_marts(spark, [(folder, "parquet")], usage, None)
    assert source.startswith("parquet") and tables["int_funnel_conversions"].count() > 0
    tables["mart_top_features"].collect()


def test_experiment_comparison_against_hand_computation(spark):
    import math

    usage = spark.createDataFrame(
        [(T(2024, 1, 1), "a1", "f", 2), (T(2024, 1, 1), "a2", "f", 4), (T(2024, 1, 1), "b1", "f", 10),
         (T(2024, 1, 1), "b1", "g", 2), (T(2024, 1, 1), "b2", "g", 6)],
        USAGE,
    )
    steps = spark.createDataFrame(
        [("onboarding", "a1", 3), ("onboarding", "b1", 3), ("onboarding", "b2", 3), ("onboarding", "a2", 1)],
        "funnel_type string, user_id string, step_order int",
    )
    arms = spark.createDataFrame(
        [("a1", "control"), ("a2", "control"), ("a3", "control"), ("b1", "treatment"), ("b2", "treatment")],
        "user_id string, variant string",
    )
    got = {r.variant: r for r in ins.experiment_comparison(usage, steps, arms).collect()}
    c, t = got["control"], got["treatment"]
    assert (c.users, c.converted_users, t.users, t.converted_users) == (3, 1, 2, 2)
    assert math.isclose(c.mean_events, 2.0) and math.isclose(t.mean_events, 9.0)
    assert math.isclose(t.mean_features, 1.5) and math.isclose(c.mean_features, 2 / 3)
    se = math.sqrt(statistics_var([12.0, 6.0]) / 2 + statistics_var([2.0, 4.0, 0.0]) / 3)
    assert math.isclose(t.events_t, 7.0 / se)
    pooled = 3 / 5
    z = (1.0 - 1 / 3) / math.sqrt(pooled * (1 - pooled) * (1 / 2 + 1 / 3))
    assert math.isclose(t.conversion_z, z) and c.conversion_z == 0.0


def statistics_var(xs):
    import statistics

    return statistics.variance(xs)
