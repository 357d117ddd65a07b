"""Plan properties and data laws on the regular tables."""

import io
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from usagelens.operators import features as feat
from usagelens.operators import usage as ops
from usagelens.operators import users as usr
from usagelens.plans import features, funnels, quality, spans, usage, users
from usagelens.sources import read_table


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_batch_plans_hold_no_python(spark, sf0001):
    for job in [features.ranked_features, usage.hourly_usage, spans.session_duration_stats, users.usage_with_users,
                funnels.funnel_by_segment, quality.check_relationship, users.cohort_feature_adoption]:
        text = plan_text(job(spark, sf0001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, job.__name__


def test_date_filter_and_columns_reach_the_scan(spark, sf0001):
    text = plan_text(usage.filter_usage(spark, sf0001))
    assert "GreaterThanOrEqual(window_start" in text and "LessThan(window_start" in text
    text = plan_text(users.top_users(spark, sf0001))
    assert "ReadSchema: struct<window_start:timestamp,user_id:string,feature:string,event_count:int>" in text


def test_hourly_counts_sum_to_input_rows(spark, sf001):
    events = read_table(spark, sf001, "app_events")
    total = ops.hourly_usage(events).agg(F.sum("event_count")).first()[0]
    assert total == events.count()
    windowed = ops.hourly_usage_windowed(events).agg(F.sum("event_count")).first()[0]
    assert windowed == events.where(F.col("timestamp").isNotNull()).count()


def test_segments_and_tiers_partition_users(spark, sf001):
    staged = ops.staged_core(ops.stage_usage(read_table(spark, sf001, "usage_hourly"), "2024-04-01"))
    n_users = staged.select("user_id").distinct().count()
    assert usr.engagement_segments(staged).agg(F.sum("users")).first()[0] == n_users
    tiers = usr.usage_tiers(staged).collect()
    assert sum(r.users for r in tiers) == n_users and abs(sum(r.percentage for r in tiers) - 100.0) < 1e-9


def test_repartitioning_changes_nothing(spark, sf001):
    staged = ops.staged_core(ops.stage_usage(read_table(spark, sf001, "usage_hourly"), "2024-04-01"))
    a = feat.ranked_features(feat.feature_popularity(staged)).collect()
    b = feat.ranked_features(feat.feature_popularity(staged.repartition(37, "user_id"))).collect()
    assert sorted(a) == sorted(b)
