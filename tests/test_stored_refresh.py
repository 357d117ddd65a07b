"""Stored tables that later runs bring up to date, on small made-up rows."""

import datetime as dt

import pytest
from usagelens.session import work_dir

EVENTS = "event_id long, user_id string, event string, feature string, timestamp timestamp, received_at timestamp, topic string"


def _events(spark, rows):
    """Events (user, feature, time, arrival), each on the topic 'error-logs' if the feature is 'crash'."""
    return spark.createDataFrame([(n, u, "click", f, t, r, "error-logs" if f == "crash" else "user-events") for n, (u, f, t, r) in enumerate(rows)], EVENTS)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


D1, D2, D3 = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 4)
NINE, TEN = dt.datetime(2024, 1, 1, 9, 5), dt.datetime(2024, 1, 1, 10, 5)


@pytest.fixture(scope="module")
def busy(spark):
    """User b's first hour grows beyond the largest accepted count with late events."""
    rows = [("a", "Search ", NINE, NINE), (" a", "search", TEN, TEN), ("b", "search", TEN, TEN), (None, "x", NINE, NINE), ("a", None, NINE, NINE), ("a", "x", None, NINE)]
    rows += [("b", "search", NINE, NINE)] * 600 + [("b", "search", NINE, D2)] * 500 + [("c", "export", D2, D2)]
    return _events(spark, rows).repartition(4)


REGISTRATIONS = "user_id string, gender string, birth_date date, join_date date, subscription_tier string, trial_end_date date, region string, is_active boolean"


def test_usage_keeps_the_profile_of_its_hour(spark):
    from usagelens.operators.profiles import usage_with_past_profiles

    day = dt.date
    registrations = spark.createDataFrame(
        [("a", None, None, day(2024, 1, 5), "free", None, "EU", True), ("a", None, None, day(2024, 3, 5), "premium", None, "US", None), ("a", None, None, None, "basic", None, "US", None)],
        REGISTRATIONS,
    )
    hours = [dt.datetime(2024, 1, 4, 23), dt.datetime(2024, 1, 5), dt.datetime(2024, 3, 4, 23), dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 5)]
    usage = spark.createDataFrame([(h, u, "f", 1) for u in "ab" for h in hours], "window_start timestamp, user_id string, feature string, event_count int")
    got = sorted((r.user_id, r.window_start, r.user_segment, r.region) for r in usage_with_past_profiles(usage, registrations).collect())
    values = [(None, None), ("Free", "EU"), ("Free", "EU"), ("Premium", "US"), ("Premium", "US")]
    assert got == [("a", h, *v) for h, v in zip(hours, values, strict=True)] + [("b", h, None, None) for h in hours]


def test_every_user_has_one_current_profile(spark):
    from usagelens.operators.users import profile_snapshots

    day = dt.date
    rows = [("a", None, None, None, "free", None, "EU", True), ("a", None, None, None, "basic", None, "EU", True)]
    rows += [("b", None, None, day(2024, 1, 1), tier, None, None, None) for tier in ("free", "premium")] + [("b", None, None, day(2024, 2, 1), "free", None, None, None)]
    got = sorted((r.user_id, r.version, r.subscription_tier, r.valid_from, r.valid_to, r.is_current) for r in profile_snapshots(spark.createDataFrame(rows, REGISTRATIONS)).collect())
    assert got == [("a", 1, "free", None, None, True), ("b", 1, "premium", day(2024, 1, 1), day(2024, 2, 1), False), ("b", 2, "free", day(2024, 2, 1), None, True)]


def test_prediction_beats_popularity(spark, sf001):
    from usagelens.plans.insights import feature_adoption_prediction

    out = work_dir(spark, "adoption")
    scored = feature_adoption_prediction(spark, sf001, out_dir=out)
    assert scored.where("score is null or score < 0 or score > 1").isEmpty()
    assert scored.groupBy("user_id", "feature").count().where("count > 1").isEmpty()
    report = spark.read.json(f"{out}/quality").first()
    assert report.adopted >= 100 and report.model > report.popularity + 0.05


def test_prediction_without_earlier_adoptions(spark):
    from usagelens.operators.adoption import predict_adoption

    usage = [(D1, "a", "x", 1), (D2, "b", "y", 1), (D3, "a", "y", 1)]
    usage = spark.createDataFrame(usage, "window_start timestamp, user_id string, feature string, event_count int")
    users = spark.createDataFrame([("a",), ("b",), ("c",)], "user_id string")
    got = {(r.user_id, r.feature): r.score for r in predict_adoption(usage, users, D3).collect()}
    assert got.keys() == {("a", "y"), ("b", "x")} and all(0 < x < 1 for x in got.values())
    assert predict_adoption(usage.limit(0), users, D3).collect() == []


def test_one_user_or_hour_lies_in_few_files(spark):
    from usagelens.sources import cluster_table

    start = dt.datetime(2024, 1, 1)
    # Made-up events; one account has a third of them, and some lack a user or a time.
    rows = [("hot" if n % 3 == 0 else None if n % 97 == 0 else f"u{n % 211}", None if n % 89 == 0 else start + dt.timedelta(minutes=n % 7919)) for n in range(12_000)]
    path = work_dir(spark, "clustered")
    cluster_table(spark.createDataFrame(rows, "user_id string, timestamp timestamp"), path, "user_id", "timestamp", files=64)
    got = spark.read.parquet(path).selectExpr("*", "_metadata.file_name as file").toPandas()
    assert len(got) == len(rows) and 48 <= got.file.nunique() <= 64
    assert got.file.value_counts().max() <= 3 * len(rows) / got.file.nunique()
    assert got.groupby("user_id").file.nunique().mean() <= 64 / 3
    assert got.groupby(got.timestamp.dt.floor("h")).file.nunique().mean() <= 64 / 3


def test_stored_marts_load_without_base_tables(spark, busy):
    from usagelens.operators.usage import hourly_usage
    from usagelens.plans import jobs, marts

    def unreadable():
        raise AssertionError("base tables were read")

    folder = work_dir(spark, "marts")
    steps = spark.createDataFrame([], "funnel_type string, user_id string, funnel_step string, step_order int, timestamp timestamp, feature_name string, workflow_id string")
    jobs.build_marts(hourly_usage(busy), steps, folder)
    tables, source = marts.load_marts(spark, [(f"{folder}/none", "csv"), (folder, "parquet")], unreadable, None)
    assert source.startswith("parquet") and tables["mart_top_features"].count() == 2


def test_forecast_beats_simple_ones(spark, sf001):
    from usagelens.plans.insights import usage_forecast

    out = work_dir(spark, "forecast")
    ahead = usage_forecast(spark, sf001, out_dir=out)
    assert ahead.where("predicted_events is null or predicted_events < 0").isEmpty()
    assert {r["count"] for r in ahead.groupBy("feature").count().collect()} == {336}
    error = spark.read.json(f"{out}/error").first()
    assert error.forecast < min(error.last_week, error["mean"])
