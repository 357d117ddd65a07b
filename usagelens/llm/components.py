"""Connected components of a link table, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.storage import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One pass that links nodes to the smallest neighbour: of all neighbours, or of the smaller ones."""
    both = links if not large else links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    # Here ``high`` is the node and ``low`` the neighbour.
    least = both.groupBy(F.col("high").alias("node")).agg(F.least(F.min("low"), F.first("high")).alias("least"))
    near = both.join(least, both.high == least.node)
    if large:
        out = near.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        out = near.select("high", F.col("least").alias("low")).unionByName(
            near.select(F.col("low").alias("high"), F.col("least").alias("low"))
        )
    return out.where("high <> low")


def _settled(links: DataFrame) -> bool:
    """Whether every node has one smaller neighbour or only larger ones, so that nothing is left to shorten."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger"))
    ends = ends.unionByName(links.select(F.col("low").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger")))
    return ends.groupBy("node").agg(F.sum("smaller").alias("n"), F.max("larger").alias("larger")).where("n > 1 or n = 1 and larger = 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for every linked node.

    ``links`` has two columns of node ids.  Alternating star passes shorten every path to its
    smallest node; the number of passes grows with the logarithm of the longest path.  Links of
    a node with itself or with null are ignored; nodes without other links do not appear.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(
        a.isNotNull() & b.isNotNull() & (a != b)
    )
    links = stored(links.distinct(), "links")
    while not _settled(links):
        links = stored(_star(_star(links, large=True), large=False).distinct(), "links")
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
