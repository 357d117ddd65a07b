"""Exact top-k inner-product search over a bit-sliced index.

Quantised vectors are stored in blocks of rows.  A block keeps one bitmap per bit of every
attribute: bit r of slice (d, j) is bit j of attribute d in row r.  To score a query, the slices
are added with bitmap arithmetic, weighted by the bits of the query's values, which gives the
bit slices of all scores at once.  The top rows are then selected from the most significant
slice downward; rows that tie at the boundary are resolved by their ids.

Query blocks meet row blocks through a join on the block number.  Every pair of blocks
returns at most k rows per query, so what is ranked at the end is k rows per query and block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 16
QUERY_ROWS = 256


def quantise(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of every component; null for a vector that is null or holds a null or non-finite one."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(vector.isNotNull() & ~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole blocks, from batches sorted by block."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        block = batch.column("block").to_numpy()
        for rows in np.split(np.arange(len(block)), np.flatnonzero(np.diff(block)) + 1):
            if not len(rows):
                continue
            part = batch[int(rows[0]) : int(rows[-1]) + 1]
            if held and held[-1].column("block")[0] != part.column("block")[0]:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
            held.append(part)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def build_index(vectors: DataFrame, id_col: str, vector_col: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Bit slices of quantised vectors, one row per block: block, ids, least value, bits and slices.

    Rows with a null id or vector are left out.  Ids should be unique; of repeated ones the row
    with the smallest vector counts.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"))
    rows = rows.where("id is not null and vector is not null").groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = max(1, math.ceil(rows.count() / block_rows))
    placed = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))

    def build(batches):
        for table in _blocks(batches):
            ids = table["id"].to_numpy()
            values = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            order = np.argsort(ids)
            ids, values = ids[order], values[order]
            least = int(values.min()) if values.size else 0
            bits = max(1, int(values.max() - least).bit_length()) if values.size else 1
            pad = -len(ids) % 64
            slices = [
                np.packbits(np.pad(((values - least) >> j) & 1, ((0, pad), (0, 0))).astype(np.uint8), axis=0, bitorder="little").T.tobytes()
                for j in range(bits)
            ]
            yield pa.RecordBatch.from_arrays(
                [table["block"].combine_chunks()[:1], pa.array([ids.tolist()], pa.list_(pa.int64())), pa.array([least], pa.int64()), pa.array([bits], pa.int32()), pa.array([b"".join(slices)], pa.binary())],
                names=["block", "ids", "least", "bits", "slices"],
            )

    return placed.repartition("block").sortWithinPartitions("block").mapInArrow(
        build, "block int, ids array<long>, least long, bits int, slices binary"
    )


def add_slices(weighted: dict[int, np.ndarray], words: int) -> np.ndarray:
    """The sum of bitmaps of many weights, as bit slices from least to most significant.

    ``weighted`` maps an exponent to the bitmaps that count 2**exponent.  Full adders turn three
    bitmaps of one weight into one of that weight and one of the next.
    """
    out, k = [], 0
    while any(e >= k for e in weighted):
        rows = weighted.pop(k, np.empty((0, words), np.uint64))
        while len(rows) > 1:
            n = len(rows) // 3
            if n:
                a, b, c = rows[:n], rows[n : 2 * n], rows[2 * n : 3 * n]
                half = a ^ b
                carry, total, rest = (a & b) | (half & c), half ^ c, rows[3 * n :]
            else:
                carry, total, rest = rows[:1] & rows[1:], rows[:1] ^ rows[1:], rows[2:]
            rows = np.concatenate([total, rest])
            weighted[k + 1] = np.concatenate([weighted[k + 1], carry]) if k + 1 in weighted else carry
        out.append(rows[0] if len(rows) else np.zeros(words, np.uint64))
        k += 1
    return np.array(out).reshape(len(out), words)


def top_rows(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """The k rows with the highest scores, ties to the first rows; fewer if fewer are allowed."""
    sure, tied = np.zeros_like(allowed), allowed
    for bits in scores[::-1]:
        high = tied & bits
        count = int(np.bitwise_count(sure | high).sum())
        if count > k:
            tied = high
        else:
            sure |= high
            tied = tied & ~bits
            if count == k:
                tied = np.zeros_like(tied)
                break

    def places(bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))

    first = places(sure)
    return np.concatenate([first, places(tied)[: k - len(first)]])


def search_block(ids: np.ndarray, least: int, slices: np.ndarray, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best rows of one block, the query's own row excepted."""
    words = slices.shape[2]
    size = np.abs(query)
    # A negative weight counts the complement of the attribute, which only shifts all scores.
    top = (1 << len(slices)) - 1
    shift = int(least * query.sum() + (query[query < 0] * top).sum())
    weighted: dict[int, np.ndarray] = {}
    for i in range(int(size.max(initial=0)).bit_length()):
        plus, minus = (np.flatnonzero((size >> i) & 1 & sign) for sign in (query > 0, query < 0))
        for j, plane in enumerate(slices):
            both = np.concatenate([plane[plus], ~plane[minus]])
            weighted[i + j] = np.concatenate([weighted[i + j], both]) if i + j in weighted else both
    scores = add_slices(weighted, words)
    allowed = np.full(words, np.uint64(2**64 - 1))
    if len(ids) % 64:
        allowed[-1] = np.uint64((1 << len(ids) % 64) - 1)
    own = np.searchsorted(ids, query_id)
    if own < len(ids) and ids[own] == query_id:
        allowed[own // 64] &= ~np.uint64(1 << int(own) % 64)
    best = top_rows(scores, allowed, k)
    bits = (scores[:, best // 64] >> (best % 64).astype(np.uint64)) & np.uint64(1)
    value = (bits.astype(np.int64) << np.arange(len(scores))[:, None]).sum(axis=0)
    return ids[best], value + shift


def spark_cores(df: DataFrame) -> int:
    """Tasks the session runs side by side."""
    return df.sparkSession.sparkContext.defaultParallelism


def top_k(index: DataFrame, queries: DataFrame, id_col: str, vector_col: str, k: int = 20) -> DataFrame:
    """The k rows of the index with the highest inner product for every query.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller id, and a query
    never finds its own id.  Queries have unique ids and as many components as the index.  An
    empty index or no queries give no rows.
    """
    asked = queries.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"))
    asked = asked.where("id is not null and vector is not null").groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = [r.block for r in index.select("block").collect()]
    count = asked.count()
    parts = max(1, math.ceil(count / QUERY_ROWS), min(count // 16, spark_cores(asked) // max(1, len(blocks))))
    groups = asked.groupBy(F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part")).agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
    # Dealt out after the join, so that all cores search even a single block.
    met = groups.withColumn("block", F.explode(F.lit(blocks).cast("array<int>"))).join(index, "block").repartition(max(1, len(blocks) * parts), "part", "block")

    def search(batches):
        for batch in batches:
            for n in range(batch.num_rows):
                row = batch[n : n + 1]
                ids = row.column("ids").flatten().to_numpy()
                bits, least = row.column("bits")[0].as_py(), row.column("least")[0].as_py()
                asked = row.column("queries").flatten()
                vectors = asked.field("vector").flatten().to_numpy().reshape(len(asked), -1)
                words = -(-len(ids) // 64)
                slices = np.frombuffer(row.column("slices")[0].as_buffer(), np.uint64).reshape(bits, -1, words)
                found = [(q, *search_block(ids, least, slices, q, v, k)) for q, v in zip(asked.field("id").to_numpy(), vectors, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]), pa.int64()),
                        pa.array(np.concatenate([i for _, i, _ in found]), pa.int64()),
                        pa.array(np.concatenate([s for _, _, s in found]), pa.int64()),
                    ],
                    names=["query_id", "vec_id", "score"],
                )

    found = met.select("ids", "least", "bits", "slices", "queries").mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
