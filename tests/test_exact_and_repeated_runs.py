"""Exactness at large counts, files with differing headers, and jobs run again on the same table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.functions import half_up_ratio
from usagelens.operators.features import ranked_features
from usagelens.operators.histogram import equal_width_histogram
from usagelens.plans import funnels, jobs
from usagelens.sources.files import read_csv_table

COLUMNS = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("event_count", T.IntegerType())])


def test_csv_columns_follow_each_files_header(spark, tmp_path):
    files = {
        "declared.csv": "user_id,event_count\na,1\n",
        "extra.csv": "note,event_count,user_id\nx,2,b\n",
        "missing.csv": "user_id\nc\n",
        "case.csv": 'EVENT_COUNT,"User_Id"\n4,"d, e"\n',
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    got = {(r.user_id, r.event_count) for r in read_csv_table(spark, str(tmp_path), COLUMNS).collect()}
    assert got == {("a", 1), ("b", 2), ("c", None), ("d, e", 4)}
    (tmp_path / "other.csv").write_text("x,y\n1,2\n")
    with pytest.raises(ValueError, match="other.csv"):
        read_csv_table(spark, str(tmp_path), COLUMNS)


def test_ratios_are_exact_for_huge_counts(spark):
    rows = [(1_005_000_000_000 + k * 10**16, 2 * 10**14) for k in range(5)] + [(201, 200), (1, 0)]
    found = spark.createDataFrame(rows, "n long, d long").select(half_up_ratio(F.col("n"), F.col("d"))).collect()
    assert [r[0] for r in found] == [(200 * n + d) // (2 * d) / 100 if d else None for n, d in rows]


def test_many_features_are_ranked_over_partitions(spark):
    n = 20_000
    rows = spark.range(n).select(
        F.format_string("f%05d", "id").alias("feature"), (F.lit(10**12) + F.col("id") % 100).alias("total_events"),
        F.lit(1).cast("long").alias("unique_users"), F.lit(1.0).alias("events_per_user"),
    )
    ranks = {r.feature: r["rank"] for r in ranked_features(rows.repartition(7)).collect()}
    order = sorted(range(n), key=lambda k: (-(k % 100), k))
    assert ranks == {f"f{k:05d}": place for place, k in enumerate(order, 1)}


def test_histogram_values_lie_within_their_bins(spark):
    values = spark.createDataFrame([(0,), (33,), (44,)], "v int")
    bins = equal_width_histogram(values, "v", 20).orderBy("bin").collect()
    assert len(bins) == 20 and sum(r["count"] for r in bins) == 3
    own = next(r for r in bins if r.bin_start <= 33 < r.bin_end)
    assert own["count"] == 1


def test_a_second_funnel_run_adds_nothing(spark, sf0001, tmp_path):
    first = funnels.ordered_funnel(spark, sf0001, f"{tmp_path}/funnel").collect()
    again = funnels.ordered_funnel(spark, sf0001, f"{tmp_path}/funnel").collect()
    assert sorted(map(str, first)) == sorted(map(str, again)) and first


def test_hourly_build_starts_anew_on_a_used_folder(spark, sf0001, tmp_path):
    path = f"{tmp_path}/hours"
    jobs.incremental_hourly_refresh(spark, sf0001, table_dir=path)
    early = (dt.datetime(2024, 1, 10), dt.datetime(2024, 1, 20))
    again = jobs.incremental_hourly_refresh(spark, sf0001, *early, table_dir=path).agg(F.sum("event_count")).first()[0]
    fresh = jobs.incremental_hourly_refresh(spark, sf0001, *early, table_dir=f"{tmp_path}/new").agg(F.sum("event_count")).first()[0]
    assert again == fresh
