"""Laws of the jobs that maintain tables."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from usagelens.plans import jobs
from usagelens.sources import read_table


def test_refresh_is_idempotent_and_equals_full_recompute(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = jobs.incremental_hourly_refresh(spark, sf0001, table_dir=f"{folder}/t")
    before = sorted(first.collect(), key=repr)
    events = read_table(spark, sf0001, "app_events")
    jobs.refresh_hours(events, f"{folder}/t", jobs.dt.datetime(2024, 2, 15), jobs.dt.datetime(2024, 4, 3))
    after = sorted(jobs.read_hours(spark, f"{folder}/t").collect(), key=repr)
    assert before == after
    assert sum(r.event_count for r in after) == events.where(
        F.col("timestamp").isNotNull() & (F.col("received_at") < F.lit("2024-04-03"))
    ).count()


def test_partitioned_write_files_hold_one_hour_each(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = jobs.partitioned_usage_write(spark, sf0001, out_dir=f"{folder}/u")
    mismatched = out.where(
        (F.year("window_start") != F.col("year")) | (F.hour("window_start") != F.col("hour"))
        | (F.dayofmonth("window_start") != F.col("day")) | (F.month("window_start") != F.col("month"))
    )
    assert mismatched.count() == 0
    leaves = glob.glob(f"{folder}/u/year=*/month=*/day=*/hour=*")
    assert leaves and all(len(glob.glob(os.path.join(p, "*.parquet"))) <= 2 for p in leaves)
    once = out.count()
    again = jobs.partitioned_usage_write(spark, sf0001, out_dir=f"{folder}/u")
    assert again.count() == 2 * once


def test_retention_purges_a_stored_copy_and_keeps_the_source(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    kept = jobs.retention_purge(spark, sf0001, out_dir=f"{folder}/kept")
    assert kept.where(F.col("timestamp") < F.lit("2024-01-16")).count() == 0
    assert read_table(spark, sf0001, "app_events").count() > kept.count() > 0


def test_successive_purges_work_on_what_the_last_one_left(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    dates = [jobs.dt.date(2024, 4, 15), jobs.dt.date(2024, 4, 15), jobs.dt.date(2026, 2, 15)]
    rows = jobs.retention_run(spark, sf0001, dates, folder).collect()
    assert len(rows) == 12
    for name in {r.table_name for r in rows}:
        first, again, last = (r for r in rows if r.table_name == name)
        assert all(r.rows_removed + r.rows_kept == r.rows_before for r in (first, again, last))
        assert again.rows_before == first.rows_kept == last.rows_before and again.rows_removed == 0
    assert {r.table_name: r.rows_kept for r in rows[8:]}["raw_events"] == 0


def test_clean_events_hold_each_event_once(spark, odd):
    events = read_table(spark, odd, "app_events")
    out = jobs.clean_events_build(spark, odd)
    assert out.count() == events.select("event_id").distinct().count()
    assert out.agg(F.sum("deliveries")).first()[0] == events.count()
    assert out.where("reject_reason is null and (timestamp is null or user_id is null)").count() == 0
