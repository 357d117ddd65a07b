"""Hand-worked cases of active users, feature transitions and churn outcomes."""

import datetime as dt

from usagelens.operators import journeys
from usagelens.plans import jobs

T, D = dt.datetime, dt.date
EVENTS = "event_id long, user_id string, feature string, timestamp timestamp"


def test_transitions_cross_midnight_and_count_copies_once(spark):
    rows = [
        (1, "u", "a", T(2024, 1, 1, 23, 45)),
        (2, "u", "b", T(2024, 1, 2, 0, 15)),  # exactly 30 minutes later
        (2, "u", "b", T(2024, 1, 2, 0, 15)),
        (3, "u", "a", T(2024, 1, 2, 0, 45, 1)),  # a second too late
        (4, "v", "a", T(2024, 1, 1, 9)),
        (5, "v", "a", T(2024, 1, 1, 9)),
        (6, "v", None, T(2024, 1, 1, 9, 1)),
    ]
    got = {tuple(r) for r in journeys.feature_transitions(spark.createDataFrame(rows, EVENTS)).collect()}
    assert got == {("a", "b", 1, 1, 0.5), ("a", "a", 1, 1, 0.5)}


def test_active_users_reach_7_and_30_days(spark):
    rows = [(1, "u", "a", T(2024, 1, 1, 5)), (2, "v", "a", T(2023, 12, 31, 23)), (3, None, "a", T(2024, 1, 2))]
    got = {r.day: tuple(r)[1:] for r in journeys.active_users_by_day(spark.createDataFrame(rows, EVENTS), D(2024, 1, 1), D(2024, 2, 1)).collect()}
    assert len(got) == 32
    assert got[D(2024, 1, 1)] == (1, 2, 2, 0.5)
    assert got[D(2024, 1, 7)] == (0, 1, 2, 0.0)
    assert got[D(2024, 1, 30)] == (0, 0, 1, 0.0)
    assert got[D(2024, 1, 31)] == (0, 0, 0, None)


def test_churned_users_have_no_use_in_the_period_after(spark):
    usage = spark.createDataFrame(
        [(T(2024, 1, 31, 23), "left", 2), (T(2024, 1, 2), "left", 3), (T(2024, 1, 5), "stays", 1), (T(2024, 2, 1), "stays", 9), (T(2024, 2, 3), "new", 1)],
        "window_start timestamp, user_id string, event_count int",
    )
    got = {r.user_id: (r.last_use, r.events_before, r.churned) for r in journeys.churn_outcomes(usage, [D(2024, 2, 1)]).collect()}
    assert got == {"left": (T(2024, 1, 31, 23), 5, True), "stays": (T(2024, 1, 5), 1, False)}


def test_repeated_repair_changes_nothing(spark, tmp_path):
    schema = "user_id string, feature string, timestamp timestamp"
    on_time = spark.createDataFrame([("u", "a", T(2024, 1, 1, 5, 1)), ("u", "a", T(2024, 1, 1, 7))], schema)
    late = spark.createDataFrame([("u", "a", T(2024, 1, 1, 5, 2)), ("u", "b", T(1970, 1, 1))], schema)
    path = str(tmp_path / "hours")
    jobs.write_hours(on_time, path, mode="overwrite", dynamic=False)
    for _ in range(2):
        jobs.repair_hours(on_time, late, path)
        got = {tuple(r) for r in jobs.read_hours(spark, path).collect()}
        assert got == {(T(2024, 1, 1, 5), "u", "a", 2), (T(2024, 1, 1, 7), "u", "a", 1), (T(1970, 1, 1), "u", "b", 1)}


def test_weeks_without_use_are_present(spark):
    usage = spark.createDataFrame([(T(2024, 1, 7, 23), "u"), (T(2024, 1, 22), "u"), (T(2024, 1, 3), "v"), (T(2024, 1, 9), "w")], "window_start timestamp, user_id string")
    got = {tuple(r) for r in journeys.weekly_retention(usage).collect()}
    a, b = D(2024, 1, 1), D(2024, 1, 8)
    assert got == {(a, 0, 2, 2, 100.0), (a, 1, 2, 0, 0.0), (a, 2, 2, 0, 0.0), (a, 3, 2, 1, 50.0), (b, 0, 1, 1, 100.0), (b, 1, 1, 0, 0.0), (b, 2, 1, 0, 0.0)}


def test_adoption_speed_has_exact_medians(spark):
    def row(user, event, minute, feature="a"):
        return user, feature, event, T(2024, 1, 1) + dt.timedelta(minutes=minute)

    rows = [row("p", "feature_use", 1), row("p", "feature_discovery", 5), row("p", "feature_use", 65)]  # 1 hour
    rows += [row("q", "feature_discovery", 0), row("q", "feature_discovery", 9), row("q", "feature_use", 240)]  # 4 hours
    rows += [row("r", "feature_discovery", 0), row("s", "feature_discovery", 0), row("s", "feature_use", 30)]
    profiles = spark.createDataFrame([("p", "Free"), ("q", "Free"), ("r", "Free")], "user_id string, user_segment string")
    got = {tuple(r) for r in journeys.adoption_speed(spark.createDataFrame(rows, "user_id string, feature string, event string, timestamp timestamp"), profiles).collect()}
    assert got == {("a", "Free", 3, 2, 2.5), ("a", None, 1, 1, 0.5)}


def test_cohorts_pass_through_every_step(spark):
    reached = spark.createDataFrame([("f", "u", 1), ("f", "u", 2), ("f", "v", 1), ("f", "w", 1), ("f", "x", 1)], "funnel_type string, user_id string, step_order int")
    joined = [("u", D(2023, 1, 5)), ("u", D(2023, 2, 5)), ("v", D(2023, 2, 1)), ("w", D(2023, 2, 28)), ("x", None)]
    got = journeys.funnel_by_cohort(reached, spark.createDataFrame(joined, "user_id string, join_date date"), [("f", ["one", "two", "three", "four"], 1)])
    month = D(2023, 2, 1)
    assert [tuple(r)[2:] for r in got.orderBy("step_order").collect()] == [(1, "one", 3, None, 100.0), (2, "two", 1, 33.33, 100 / 3), (3, "three", 0, 0.0, 0.0), (4, "four", 0, None, 0.0)]
    assert {(r.funnel_type, r.cohort_month) for r in got.collect()} == {("f", month)}
