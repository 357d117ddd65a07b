"""Equal-width histograms over a numeric column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.session import checkpoint_root


def equal_width_histogram(values: DataFrame, col: str, bins: int = 20, count_name: str = "count") -> DataFrame:
    """Counts per equal-width bin over [min, max], every bin present.

    With lo and hi the extremes and w = (hi - lo) / bins, bin b (1..bins)
    covers [lo + (b-1)w, lo + bw); the maximum goes in the last bin.  When
    lo = hi there is a single bin with equal edges.  The values are worked out once and stored as
    distinct values with their counts, from which both the extremes and the bins follow.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    v = F.col(col).cast("double")
    checkpoint_root(values.sparkSession)
    present = values.where(v.isNotNull()).groupBy(v.alias("v")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    extremes = present.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    lo, hi = extremes["lo"], extremes["hi"]
    spark = values.sparkSession
    schema = f"bin int, bin_start double, bin_end double, {count_name} long"
    if lo is None:
        return spark.createDataFrame([], schema)
    n_bins = 1 if lo == hi else bins
    width = (hi - lo) / n_bins
    # Values are compared with the very edges that are returned, so rounding cannot part them.
    starts = [lo + b * width for b in range(n_bins)]
    reached = F.filter(F.array(*[F.lit(x) for x in starts]), lambda x: x <= F.col("v"))
    binned = present.select(F.greatest(F.size(reached), F.lit(1)).cast("int").alias("bin"), "n")
    counts = binned.groupBy("bin").agg(F.sum("n").alias(count_name))
    edges = spark.createDataFrame(
        [(b + 1, start, end) for b, (start, end) in enumerate(zip(starts, [*starts[1:], hi], strict=True))],
        "bin int, bin_start double, bin_end double",
    )
    return edges.join(counts, "bin", "left").select(
        "bin",
        "bin_start",
        "bin_end",
        F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name),
    )
