"""Centroid clustering in which Orchard's search finds each vector's nearest centroid.

Every centroid has a list of the others, nearest first.  A vector starts at some centroid and
walks down its list.  When it meets a closer centroid, it goes on with that one's list.  It stops
at the first entry more than twice as far from the current centroid as the vector is: by the
triangle inequality nothing from there on can be as close.  Centroids seen before are skipped.

All arithmetic is on integers, so results depend neither on the order of rows nor on how they are
spread over tasks.  A round reads the stored vectors once and returns one row of sums per task
and centroid; only the centroids themselves pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.llm.storage import stored

#: Vectors searched at once.
BATCH = 4_096


@dataclass(frozen=True)
class Clustering:
    """``assigned`` has every vector's id, cluster and squared distance; row n of ``centroids`` is centroid n."""

    assigned: DataFrame
    centroids: np.ndarray


def grid(vector: Column, components: int, scale: int = 1024) -> Column:
    """floor(scale * x) of every component; null unless the vector has ``components`` finite ones."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when((F.size(vector) == components) & ~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def neighbour_lists(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every centroid the others from near to far, and their squared distances."""
    apart = np.array([((centroids - c) ** 2).sum(axis=1) for c in centroids])
    np.fill_diagonal(apart, -1)  # each centroid heads its own list, even among equal ones
    order = np.argsort(apart, axis=1, kind="stable")[:, 1:]
    return order, np.take_along_axis(apart, order, axis=1)


def nearest(vectors: np.ndarray, centroids: np.ndarray, order: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector and its squared distance; ties go to the smaller number.

    All vectors take their next step together, each on the list it has reached.
    """
    n = len(vectors)
    at, place = np.zeros(n, np.int64), np.zeros(n, np.int64)
    distance = ((vectors - centroids[0]) ** 2).sum(axis=1)
    seen = np.zeros((n, len(centroids)), bool)
    seen[:, 0] = True
    walking = np.arange(n)
    while True:
        walking = walking[place[walking] < order.shape[1]]
        walking = walking[apart[at[walking], place[walking]] <= 4 * distance[walking]]
        if not len(walking):
            return at, distance
        met = order[at[walking], place[walking]]
        place[walking] += 1
        new = ~seen[walking, met]
        rows, met = walking[new], met[new]
        seen[rows, met] = True
        far = ((vectors[rows] - centroids[met]) ** 2).sum(axis=1)
        closer = (far < distance[rows]) | ((far == distance[rows]) & (met < at[rows]))
        rows = rows[closer]
        at[rows], distance[rows], place[rows] = met[closer], far[closer], 0


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH):
            part = batch[start : start + BATCH]
            yield part, part.column("vector").flatten().to_numpy().reshape(part.num_rows, -1)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the floor of the mean of their vectors; those without vectors stay."""
    lists = neighbour_lists(centroids)

    def add(batches):
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, values in _batches(batches):
            at, _ = nearest(values, centroids, *lists)
            for c in np.unique(at):
                total[c] += values[at == c].sum(axis=0)
                count[c] += (at == c).sum()
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(count[used]), pa.array(total[used].tolist(), pa.list_(pa.int64()))], names=["cluster", "n", "total"])

    parts = vectors.select("vector").mapInArrow(add, "cluster int, n long, total array<long>")
    sums = parts.select("cluster", "n", F.posexplode("total").alias("place", "value")).groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum("value").alias("value"))
    moved = centroids.copy()
    for row in sums.collect():  # centroids x components
        moved[row.cluster, row.place] = row.value // row.n
    return moved


def cluster(vectors: DataFrame, id_col: str, vector_col: str, k: int, rounds: int, start_order: Column) -> Clustering:
    """Cluster integer vectors around k centroids in a fixed number of rounds.

    The k vectors that come first by ``start_order`` are the first centroids; with fewer vectors
    there are fewer centroids.  Each round assigns all vectors and moves the centroids; at the end
    vectors are assigned once more.  Rows with a null vector are left out, repeated rows count
    each time, and an empty table gives no rows.  All vectors have the same number of components.
    Results are exact while squared distances and sums of components fit into 64 bits.
    """
    rows = vectors.where(F.col(f"`{vector_col}`").isNotNull())
    rows = stored(rows.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").cast("array<long>").alias("vector"), start_order.alias("first")), "vectors")
    seeds = rows.orderBy("first", "id", "vector").limit(k).collect()
    rows = rows.select("id", "vector")
    if not seeds:
        return Clustering(rows.selectExpr("id", "0 as cluster", "0L as distance"), np.empty((0, 0), np.int64))
    centroids = np.array([r.vector for r in seeds], np.int64)
    for _ in range(rounds):
        centroids = _moved(rows, centroids)
    lists = neighbour_lists(centroids)

    def assign(batches):
        for part, values in _batches(batches):
            at, distance = nearest(values, centroids, *lists)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(at, pa.int32()), pa.array(distance)], names=["id", "cluster", "distance"])

    id_type = rows.schema["id"].dataType.simpleString()
    return Clustering(stored(rows.mapInArrow(assign, f"id {id_type}, cluster int, distance long"), "clusters"), centroids)


def with_inertia(found: Clustering) -> DataFrame:
    """``assigned`` with the distances summed over each cluster (``cluster_inertia``) and over all (``inertia``)."""
    sums = {r.cluster: r.inertia for r in found.assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    spark = found.assigned.sparkSession
    table = spark.createDataFrame([(c, s, sum(sums.values())) for c, s in sums.items()], "cluster int, cluster_inertia long, inertia long")
    return found.assigned.join(F.broadcast(table), "cluster")  # one row per centroid
