"""Small hand-built inputs for thresholds, ties, NULLs, padding and empty input."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from usagelens.functions import extract_feature as feature_of
from usagelens.functions import half_up_ratio, parse_event_time
from usagelens.operators import features as feat
from usagelens.operators import funnels as fun
from usagelens.operators import spans as sp
from usagelens.operators import usage as ops
from usagelens.operators import users as usr
from usagelens.operators.histogram import equal_width_histogram

T = dt.datetime
USAGE = "window_start timestamp, user_id string, feature string, event_count int"


@pytest.fixture(scope="module")
def usage(spark):
    rows = [
        (T(2024, 1, 7, 23), "a", "search", 3),
        (T(2024, 1, 8, 1), "a", "search", 1),
        (T(2024, 1, 8, 1), " a ", " Export ", 2),
        (T(2024, 1, 8, 9), "b", "export", 2),
        (T(2024, 2, 1, 0), "c", "share", 1000),
        (T(2024, 2, 1, 1), "c", "share", 1001),
        (T(2024, 2, 1, 2), "c", "share", 0),
        (None, "d", "search", 1),
        (T(2024, 1, 8, 9), None, "search", 1),
    ]
    return spark.createDataFrame(rows, USAGE)


@pytest.fixture(scope="module")
def staged(usage):
    return ops.staged_core(ops.stage_usage(usage, T(2024, 4, 1)))


def test_staging_keeps_valid_rows_trims_and_lowers(staged):
    got = sorted((r.user_id, r.feature, r.event_count) for r in staged.collect())
    assert got == [("a", "export", 2), ("a", "search", 1), ("a", "search", 3), ("b", "export", 2), ("c", "share", 1000)]


def test_ranking_ties_break_by_name(staged):
    rows = feat.ranked_features(feat.feature_popularity(staged)).orderBy("rank").collect()
    assert [(r.feature, r.rank, r.percentage_of_total) for r in rows] == [
        ("share", 1, 99.21),
        ("export", 2, 0.4),
        ("search", 3, 0.4),
    ]


def test_span_and_matrix(staged):
    spans = {r.user_id: r for r in sp.user_activity_span(staged).collect()}
    a = spans["a"]
    assert (a.feature_count, a.total_events, a.hourly_periods_active, a.session_duration_hours) == (2, 6, 3, 2.0)
    assert spans["b"].session_duration_hours == 0.0
    matrix = {(r.user_id, r.feature): r for r in ops.user_feature_matrix(staged).collect()}
    assert matrix[("a", "search")].feature_usage_span_days == 0
    pop = {r.feature: r for r in feat.feature_popularity(staged).collect()}
    assert pop["search"].active_days == 2


def test_weekly_totals_start_on_monday(staged):
    weeks = {r.period_start: r.event_count for r in ops.events_over_time(staged, "week").collect()}
    assert weeks == {T(2024, 1, 1): 3, T(2024, 1, 8): 5, T(2024, 1, 29): 1000}


def test_extract_feature_rule(spark):
    # Made-up payloads, some deliberately malformed or truncated.
    payloads = ['{"feature":"a"}', '{"feature": "a"}', '{"x":{"feature":"n"}}', None, '{"feature":""}', '{"feature":"Tr', "{}"]
    df = spark.createDataFrame([(p,) for p in payloads], "p string")
    got = [r.f for r in df.select(feature_of(F.col("p")).alias("f")).collect()]
    assert got == ["a", "", "n", None, "", "", ""]


def test_event_time_text_forms(spark):
    # Made-up time texts, most deliberately invalid.
    texts = ["2024-01-05 10:20:30", "2024-01-05T10:20:30Z", "2024-01-05T10:20:30", "2024-13-01 00:00:00",
             "05/01/2024 10:00", "1706745600", "", None, "2024-02-30 00:00:00", "N/A"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_event_time(F.col("t")).alias("ts")).collect()]
    assert got[:3] == [T(2024, 1, 5, 10, 20, 30)] * 3
    assert got[3:] == [None] * 7


def test_half_up_is_exact(spark):
    df = spark.createDataFrame([(201, 200), (1, 3), (2, 3), (5, 0), (None, 2)], "n long, d long")
    got = [r.v for r in df.select(half_up_ratio(F.col("n"), F.col("d")).alias("v")).collect()]
    assert got == [1.01, 0.33, 0.67, None, None]


def test_enrichment_segments(spark):
    regs = spark.createDataFrame(
        [
            ("u1", None, dt.date(2000, 1, 1), dt.date(2023, 1, 1), "premium", dt.date(2023, 1, 15), None, True),
            ("u2", None, None, dt.date(2023, 1, 1), "Premium", None, None, None),
            ("u3", None, dt.date(2000, 1, 1), dt.date(2023, 1, 1), None, dt.date(2023, 1, 15), None, True),
        ],
        "user_id string, gender string, birth_date date, join_date date, subscription_tier string, "
        "trial_end_date date, region string, is_active boolean",
    )
    got = {r.user_id: r for r in usr.enrich_users(regs, dt.date(2024, 4, 1)).collect()}
    assert [got[u].user_segment for u in ("u1", "u2", "u3")] == ["Premium", "Free", "Trial"]
    assert got["u2"].age is None
    assert got["u1"].tenure_days == 456


def test_filter_keeps_whole_end_day(spark):
    df = spark.createDataFrame([(T(2024, 1, 8, 23), "u", "f", 1), (T(2024, 1, 9), "u", "f", 1)], USAGE)
    assert ops.filter_usage(df, dt.date(2024, 1, 1), dt.date(2024, 1, 8)).count() == 1


def test_engagement_rules(spark):
    rows = []
    for user, n_features, events in [("p", 5, 20), ("a", 5, 19), ("r1", 3, 9), ("r2", 2, 5), ("c", 1, 99)]:
        for i in range(n_features):
            rows.append((T(2024, 1, 1), user, f"f{i}", events if i == 0 else 0))
    df = spark.createDataFrame(rows, USAGE)
    totals = usr.user_totals(df).select(
        "user_id", usr.engagement_segment(F.col("features"), F.col("events")).alias("s")
    )
    got = {r.user_id: r.s for r in totals.collect()}
    assert got == {"p": "Power User", "a": "Active User", "r1": "Regular User", "r2": "Regular User", "c": "Casual User"}


def test_usage_tiers_always_three_rows(spark):
    empty = spark.createDataFrame([], USAGE)
    rows = usr.usage_tiers(empty).collect()
    assert sorted((r.tier, r.users, r.percentage) for r in rows) == [
        ("Heavy Usage (6+ features)", 0, 0.0),
        ("Light Usage (1-2 features)", 0, 0.0),
        ("Medium Usage (3-5 features)", 0, 0.0),
    ]


def test_duration_stats_and_categories(spark):
    df = spark.createDataFrame([(h,) for h in [1.0, 1.0, 3.0, 3.0, 7.0, 9.0]], "session_duration_hours double")
    r = sp.session_duration_stats(df).first()
    assert (r.n_spans, r.mode_hours, r.q1_hours, r.median_hours, r.q3_hours) == (6, 1.0, 1.5, 3.0, 6.0)
    one = sp.session_duration_stats(df.limit(1)).first()
    assert one.std_hours is None and one.n_spans == 1
    cats = spark.createDataFrame([(h,) for h in [0.0, 0.5, 2.0, 5.0]], "session_duration_hours double")
    got = {r.category: r.spans for r in sp.session_length_categories(cats).collect()}
    assert got == {"Quick (< 30min)": 1, "Short (30min - 2h)": 1, "Medium (2h - 5h)": 1, "Long (> 5h)": 1}


def test_histogram_edges(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 1.0, 2.0, 10.0]], "v double")
    rows = equal_width_histogram(df, "v", bins=5, count_name="n").orderBy("bin").collect()
    assert [r.n for r in rows] == [2, 1, 0, 0, 1]
    assert rows[-1].bin_end == 10.0
    same = spark.createDataFrame([(4.0,), (4.0,)], "v double")
    rows = equal_width_histogram(same, "v", bins=20, count_name="n").collect()
    assert [(r.bin, r.bin_start, r.bin_end, r.n) for r in rows] == [(1, 4.0, 4.0, 2)]


def test_conversion_rates(spark):
    counts = spark.createDataFrame(
        [("f", "s1", 1, 4), ("f", "s2", 2, 2), ("f", "s3", 3, 3)],
        "funnel_type string, funnel_step string, step_order int, users_at_step long",
    )
    step = {r.step_order: r.step_conversion_rate for r in fun.funnel_step_conversion(counts).collect()}
    assert step == {1: None, 2: 50.0, 3: 150.0}
    overall = {r.step_order: r.conversion_rate for r in fun.funnel_overall_conversion(counts).collect()}
    assert overall == {1: 100.0, 2: 50.0, 3: 75.0}


EVENTS = "event_id long, user_id string, event string, feature string, timestamp timestamp"


def test_distributed_positions_match_a_sorted_list(spark, sf001):
    from usagelens.plans.common import staged

    spans = sp.user_activity_span(staged(spark, sf001))
    counts = spans.groupBy(F.col("session_duration_hours").alias("v")).agg(F.count(F.lit(1)).alias("c"))
    wide = sorted((r.v, r.c, r.first_pos, r.upto, r.n) for r in sp.sorted_positions(counts).collect())
    expected, at = [], 0
    total = sum(r.c for r in counts.collect())
    for r in sorted(counts.collect(), key=lambda r: r.v):
        expected.append((r.v, r.c, at, at + r.c, total))
        at += r.c
    assert wide == expected and wide[-1][3] == wide[-1][4]
