"""Search against known distances, and quality checks finding planted faults."""

import datetime as dt

import pytest

from usagelens.operators import quality as q


@pytest.fixture(scope="module")
def dirty(spark):
    # Made-up rows with planted faults: NULLs, an unknown user, padding, out-of-range counts.
    usage = spark.createDataFrame(
        [
            (dt.datetime(2024, 1, 1), "u1", "search", 1),
            (None, "u1", "search", 1),
            (dt.datetime(2024, 1, 1), "ghost", "search", None),
            (dt.datetime(2024, 1, 1), " u1", "search", 1001),
            (dt.datetime(2024, 1, 1), "u1", "search", 1000),
            (dt.datetime(2024, 1, 1), None, "search", 0),
        ],
        "window_start timestamp, user_id string, feature string, event_count int",
    )
    regs = spark.createDataFrame(
        [("u1", "premium"), ("u1", "premium"), ("u2", "Premium"), ("u3", None), ("u4", " premium")],
        "user_id string, subscription_tier string",
    )
    return usage, regs


def test_checks_find_planted_faults(dirty):
    usage, regs = dirty
    assert {r.column_name: r.null_rows for r in q.check_not_null(usage, ["window_start", "event_count"]).collect()} == {
        "window_start": 1,
        "event_count": 1,
    }
    assert q.check_range(usage, "event_count", 1, 1000).first().failing_rows == 2
    assert {r.user_id: r.occurrences for r in q.check_unique(regs, "user_id").collect()} == {"u1": 2}
    assert {r.value: r.rows for r in q.check_accepted_values(regs, "subscription_tier").collect()} == {
        "premium": 2,
        " premium": 1,
    }
    assert {r.user_id: r.orphan_rows for r in q.check_relationship(usage, regs, "user_id").collect()} == {
        "ghost": 1,
        " u1": 1,
    }


def test_gate_thresholds_and_empty_input(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)] + [(i, "x") for i in range(3, 21)], "k long, v string")
    got = {r.check_name: (round(r.value, 6), r.passed) for r in q.quality_gate(df, ["v"], "k").collect()}
    assert got == {"null_rate:v": (round(1 / 21, 6), True), "duplicate_rate": (round(1 / 21, 6), False)}
    empty = spark.createDataFrame([], "k long, v string")
    assert all(r.value == 0.0 and r.passed for r in q.quality_gate(empty, ["v"], "k").collect())


def test_sessions_check_reports_only_problems(spark):
    ok = spark.createDataFrame([(dt.datetime(2024, 1, 1), "u", "f", 1)], "window_start timestamp, user_id string, feature string, event_count int")
    assert q.check_sessions(ok).count() == 0
    zero = spark.createDataFrame([(dt.datetime(2024, 1, 1), "u", "f", 0)], "window_start timestamp, user_id string, feature string, event_count int")
    row = q.check_sessions(zero).first()
    assert (row.table_name, row.total_records, row.zero_event_sessions) == ("user_activity_span", 1, 1)
