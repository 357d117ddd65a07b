"""Removal of long byte strings that occur more than once in a corpus.

A suffix array would show repeated strings as neighbours that share a long prefix.  Only
strings of ``length`` bytes matter here, so suffixes are sorted no deeper than that, by a
difference cover:

1. Positions whose remainder modulo 133 lies in a perfect difference set of 12 values are
   sampled.  Any two positions have a common shift below 133 that takes both to sampled
   ones, so two equal strings of 200 bytes always share a sampled 68-byte prefix.
2. The sampled prefixes are named by hashes and sorted over the cluster.  A name that occurs
   once cannot lie in a repeated string, which settles most of the text.
3. The remaining suffixes, those that reach a repeated name, are sorted by their first
   ``length`` bytes, and equal neighbours are repeats.

The text is stored once in packs of a few megabytes, bucketed by ``lot`` so that it is never
shuffled.  Only sorted name arrays travel: each pack sends every name once, however often it
occurs, and receives one bit per name, so a passage that fills a third of the corpus weighs
no more than any other.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.byte_text import prefix_hashes, slices, span_hashes, text_bytes
from usagelens.llm.storage import stored
from usagelens.session import work_dir

#: A perfect difference set: every non-zero remainder modulo 133 is a difference of two values.
COVER_MODULUS = 133
COVER = (1, 10, 11, 13, 27, 31, 68, 75, 83, 110, 115, 121)

PACK_BYTES = 2 << 20
#: Text whose names are sorted by one task.
TEXT_PER_BUCKET = 32 << 20

_REPLY = "array<struct<pack:long,bucket:int,bits:binary>>"


def small_batches(spark: SparkSession) -> SparkSession:
    """A session with the same settings that hands Python a few rows at a time: packs are large."""
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and own.conf.isModifiable(key):
            own.conf.set(key, value)
    own.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "8")
    return own


class Names:
    """Sorted distinct names of a pack and, for each asked position, its place among them."""

    def __init__(self, keys: np.ndarray, bits: int, wide: bool):
        if not wide:
            keys = keys >> np.uint64(32 - bits)
        self.keys, self.place, count = np.unique(keys, return_inverse=True, return_counts=True)
        self.twice = count > 1
        shift = np.uint64(64 - bits if wide else 32)
        bucket = self.keys >> shift if bits else np.zeros(len(self.keys), np.uint64)
        self.edges = np.searchsorted(bucket, np.arange((1 << bits) + 1, dtype=np.uint64))
        self.wide = wide

    def questions(self, lot: int, pack: int) -> pa.RecordBatch:
        """A row for each bucket that has names of this pack."""
        rows = [(k, a, b) for k, (a, b) in enumerate(zip(self.edges[:-1], self.edges[1:], strict=True)) if b > a]
        kind = np.uint64 if self.wide else np.uint32
        columns = [
            pa.array([k for k, _, _ in rows], pa.int32()),
            pa.array([lot] * len(rows), pa.int64()),
            pa.array([pack] * len(rows), pa.int64()),
            pa.array([self.keys[a:b].astype(kind).tobytes() for _, a, b in rows], pa.binary()),
            pa.array([np.packbits(self.twice[a:b]).tobytes() for _, a, b in rows], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["bucket", "lot", "pack", "names", "twice"])

    def answers(self, reply: list[dict]) -> np.ndarray:
        """For each asked position, whether its name occurs more than once in the corpus."""
        repeated = np.zeros(len(self.keys), bool)
        for x in reply:
            a, b = self.edges[x["bucket"]], self.edges[x["bucket"] + 1]
            repeated[a:b] = np.unpackbits(np.frombuffer(x["bits"], np.uint8), count=b - a)
        return repeated[self.place]


def _repeated_names(wide: bool):
    """For the names that all packs sent to one bucket: a bit for each, set if it occurs more than once."""
    kind = np.uint64 if wide else np.uint32

    def mark(table: pa.Table) -> pa.Table:
        names = [np.frombuffer(x, kind) for x in table["names"].to_pylist()]
        twice = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(n)) for x, n in zip(table["twice"].to_pylist(), names, strict=True)]
        every = np.concatenate(names)
        order = np.argsort(every)
        ranked = every[order]
        equal = ranked[1:] == ranked[:-1]
        same = np.zeros(len(every), bool)
        same[order[1:][equal]] = True
        same[order[:-1][equal]] = True
        same |= np.concatenate(twice).astype(bool)
        ends = np.cumsum([len(n) for n in names])
        bits = [np.packbits(x).tobytes() for x in np.split(same, ends[:-1])]
        return pa.table({"lot": table["lot"], "pack": table["pack"], "bucket": table["bucket"], "bits": pa.array(bits, pa.binary())})

    return mark


def _ranges(first: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """Mask of all places from first to last (exclusive) of any range."""
    delta = np.zeros(size + 1, np.int32)
    np.add.at(delta, first, 1)
    np.add.at(delta, last, -1)
    return np.cumsum(delta[:-1]) > 0


def _samples(ends: np.ndarray, length: int) -> np.ndarray:
    """Sampled positions of a pack whose named prefix lies within their document."""
    start = np.repeat(ends[:-1], np.diff(ends))
    place = np.arange(ends[-1]) - start
    chosen = np.zeros(COVER_MODULUS, bool)
    chosen[list(COVER)] = True
    last = np.repeat(ends[1:], np.diff(ends))
    return np.flatnonzero(chosen[place % COVER_MODULUS] & (np.arange(ends[-1]) + length - COVER_MODULUS + 1 <= last))


class Pack:
    """The documents of one pack and the names of their suffixes."""

    def __init__(self, texts: bytes, ends: list[int], length: int, bits: int):
        self.data = np.frombuffer(texts, np.uint8)
        self.ends = np.array([0, *ends], np.int64)
        self.length, self.bits = length, bits
        self.prefix = prefix_hashes(self.data)

    def sampled(self) -> Names:
        self.at = _samples(self.ends, self.length)
        return Names(span_hashes(self.prefix, self.at, self.at + self.length - COVER_MODULUS + 1), self.bits, wide=False)

    def remaining(self, reply: list[dict]) -> Names:
        """Names of the whole strings that reach a repeated sampled name."""
        names = self.sampled()
        near = self.at[names.answers(reply)]
        wanted = _ranges(np.maximum(near - COVER_MODULUS + 1, 0), near + 1, len(self.data))
        last = np.repeat(self.ends[1:], np.diff(self.ends))
        self.starts = np.flatnonzero(wanted & (np.arange(len(self.data)) + self.length <= last))
        return Names(span_hashes(self.prefix, self.starts, self.starts + self.length), self.bits, wide=True)

    def repeated(self, first: list[dict], second: list[dict]) -> np.ndarray:
        """Mask of the bytes covered by repeated strings."""
        names = self.remaining(first)
        starts = self.starts[names.answers(second)]
        return _ranges(starts, starts + self.length, len(self.data))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """One row per document row, without the bytes that lie in repeated strings of ``length`` bytes.

    Returns ``id_col``, ``n_bytes``, ``spans`` (maximal removed runs: start, end) and ``kept`` (the
    remaining bytes; binary, as a cut may split a character).  A string counts as repeated if it
    starts at any other place of the corpus, the same document included; strings never cross
    documents.  Null texts are empty.  ``length`` must be over 133.
    """
    if length <= COVER_MODULUS:
        raise ValueError(f"length must be over {COVER_MODULUS}")
    spark = small_batches(docs.sparkSession)
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))

    def pack(batches):
        lot, n = TaskContext.get().partitionId(), 0
        for batch in batches:
            raw, ends = text_bytes(batch.column(1))
            for a, b in slices(ends, PACK_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lot], pa.int64()),
                        pa.array([n], pa.int64()),
                        pa.array([batch.column(0)[a:b].to_pylist()], pa.list_(pa.int64())),
                        pa.array([(ends[a + 1 : b + 1] - ends[a]).tolist()], pa.list_(pa.int64())),
                        pa.array([raw[ends[a] : ends[b]].tobytes()], pa.binary()),
                    ],
                    names=["lot", "pack", "ids", "ends", "texts"],
                )
                n += 1

    packed = texts.mapInArrow(pack, "lot long, pack long, ids array<long>, ends array<long>, texts binary")
    table, path = f"packs_{uuid.uuid4().hex}", work_dir(spark, "packs")
    lots = max(1, texts.rdd.getNumPartitions())
    packed.write.bucketBy(lots, "lot").option("path", path).option("compression", "zstd").saveAsTable(table)
    packs = spark.table(table)
    # The plan knows the files and their buckets by now; the name is needed no more.
    spark.sql(f"DROP TABLE {table}")
    size = packs.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    bits = max(0, int(np.ceil(np.log2(max(1, size / TEXT_PER_BUCKET)))))

    def asked(packs: DataFrame, wide: bool) -> DataFrame:
        def ask(batches):
            for batch in batches:
                for row in batch.to_pylist():
                    own = Pack(row["texts"], row["ends"], length, bits)
                    names = own.sampled() if not wide else own.remaining(row["first"] or [])
                    yield names.questions(row["lot"], row["pack"])

        questions = packs.mapInArrow(ask, "bucket int, lot long, pack long, names binary, twice binary")
        marked = questions.groupBy("bucket").applyInArrow(_repeated_names(wide), "lot long, pack long, bucket int, bits binary")
        return stored(marked.groupBy("lot").agg(F.collect_list(F.struct("pack", "bucket", "bits")).alias("replies")), "names")

    def told(packs: DataFrame, replies: DataFrame, name: str) -> DataFrame:
        own = F.filter("replies", lambda x: x.pack == F.col("pack")).cast(_REPLY)
        return packs.join(replies, "lot", "left").withColumn(name, own).drop("replies")

    with_first = told(packs, asked(packs, wide=False), "first")
    with_both = told(with_first, asked(with_first, wide=True), "second")

    def cut(batches):
        for batch in batches:
            for row in batch.to_pylist():
                own = Pack(row["texts"], row["ends"], length, bits)
                gone = own.repeated(row["first"] or [], row["second"] or [])
                spans, kept = [], []
                for a, b in zip(own.ends[:-1], own.ends[1:], strict=True):
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[a:b], [False]]).astype(np.int8)))
                    spans.append([{"start": int(x), "end": int(y)} for x, y in edges.reshape(-1, 2)])
                    kept.append(own.data[a:b][~gone[a:b]].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["ids"], pa.int64()),
                        pa.array(np.diff(own.ends), pa.int64()),
                        pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                        pa.array(kept, pa.binary()),
                    ],
                    names=["id", "n_bytes", "spans", "kept"],
                )

    out = with_both.mapInArrow(cut, "id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
    return out.withColumnRenamed("id", id_col)
