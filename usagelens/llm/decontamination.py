"""Benchmark decontamination: find and remove passages of test items in documents.

The normalised word windows of all benchmark items form a hash set that is broadcast
to the tasks.  Each task slides the same window over the whole text of its documents,
looks the hashes up, and compares the words of every hit, so a hash collision never
marks a document.  The documents themselves are not shuffled.

Benchmarks are read in parts of bounded size, one narrow pass per part, so the
broadcast never exceeds ``part_bytes`` of item text however many items there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.llm.byte_text import LOWER, prefix_hashes, run_hashes, slices, span_hashes, text_bytes, words

#: Digits, ASCII letters and every byte of a non-ASCII character belong to words.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[48:58] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True

WINDOW = 10
PART_BYTES = 64 << 20

_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


class WindowSet:
    """The word windows of benchmark items, as sorted hashes with the items that hold them."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        texts = pa.array([text for _, text in items], pa.string())
        raw, ends = text_bytes(texts)
        self.ids = [name for name, _ in items]
        self.data = LOWER[raw]
        starts, stops, item = words(self.data, ends, WORD_BYTES)
        self.starts, self.stops = starts, stops
        hashes = span_hashes(prefix_hashes(self.data), starts, stops)
        count = np.bincount(item, minlength=len(items)) if len(items) else np.zeros(0, int)
        self.tables: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for length in sorted({min(window, int(n)) for n in count if n}):
            first = np.arange(max(0, len(starts) - length + 1))
            whole = item[first] == item[first + length - 1]
            whole &= count[item[first]] >= window if length == window else count[item[first]] == length
            first = first[whole]
            keys = run_hashes(hashes, length)[first]
            order = np.argsort(keys, kind="stable")
            self.tables[length] = (keys[order], first[order], item[first][order])

    def same(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray, at: int, own: int, length: int) -> bool:
        """Whether ``length`` words from ``at`` equal the item's words from ``own``."""
        return all(
            data[starts[at + k] : stops[at + k]].tobytes()
            == self.data[self.starts[own + k] : self.stops[own + k]].tobytes()
            for k in range(length)
        )

    def find(self, raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[list], list[set]]:
        """Per document: number of words, hit word ranges (start, end exclusive) and items found."""
        n = len(ends) - 1
        data = LOWER[raw]
        starts, stops, doc = words(data, ends, WORD_BYTES)
        count = np.bincount(doc, minlength=n)
        first_word = np.concatenate([[0], np.cumsum(count)])
        spans: list[list] = [[] for _ in range(n)]
        found: list[set] = [set() for _ in range(n)]
        hashes = span_hashes(prefix_hashes(data), starts, stops)
        delta = np.zeros(len(starts) + 1, np.int64)
        for length, (keys, own, item) in self.tables.items():
            runs = run_hashes(hashes, length)
            if not len(runs):
                continue
            place = np.searchsorted(keys, runs)
            place[place == len(keys)] = 0
            for at in np.flatnonzero((keys[place] == runs) & (doc[: len(runs)] == doc[length - 1 :])):
                k, sure = place[at], False
                while k < len(keys) and keys[k] == runs[at]:
                    if item[k] in found[doc[at]] and sure:
                        k += 1
                        continue
                    if self.same(data, starts, stops, at, own[k], length):
                        found[doc[at]].add(int(item[k]))
                        sure = True
                    k += 1
                if sure:
                    delta[at] += 1
                    delta[at + length] -= 1
        hit = np.cumsum(delta[:-1]) > 0
        # Runs of hit words, cut where a document ends.
        new = hit.copy()
        new[1:] &= ~(hit[:-1] & (doc[1:] == doc[:-1]))
        last = hit.copy()
        last[:-1] &= ~(hit[1:] & (doc[1:] == doc[:-1]))
        for a, b in zip(np.flatnonzero(new), np.flatnonzero(last), strict=True):
            d = doc[a]
            spans[d].append((int(a - first_word[d]), int(b + 1 - first_word[d]), int(starts[a] - ends[d]), int(stops[b] - ends[d])))
        return count, spans, found


def merge_spans(spans: list[dict]) -> list[dict]:
    """Sorted spans without overlaps; touching spans become one."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda x: x["start"]):
        if out and out[-1]["end"] >= span["start"]:
            out[-1]["end"] = max(out[-1]["end"], span["end"])
        else:
            out.append(dict(span))
    return out


def _parts(benchmark: DataFrame, item_col: str, text_col: str, part_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark in parts of about ``part_bytes`` of text."""
    rows = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text")).where("text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / part_bytes))
    for k in range(parts):
        own = rows if parts == 1 else rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == k)
        yield [(r.item or "", r.text) for r in own.collect()]


def mark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    benchmark_text_col: str = "text",
    window: int = WINDOW,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Every document row with the benchmark passages it holds.

    Adds ``n_words`` (0 for null or wordless text), ``hits`` (byte ranges of the text
    covered by benchmark windows), ``n_hit`` (words in them) and ``items`` (sorted ids of
    the items found).  Input columns of these names are replaced; all others are kept.
    Repeated rows are marked alike.  An item of fewer than ``window`` words is one window;
    an item without words or text is never found.
    """
    spark = docs.sparkSession
    names = [c for c in docs.columns if c not in ("n_words", "hits", "hit_words", "items", "n_hit")]
    out = docs.select(*[F.col(f"`{c}`") for c in names])
    for k, items in enumerate(_parts(benchmark, item_col, benchmark_text_col, part_bytes)):
        known = spark.sparkContext.broadcast(WindowSet(items, window))
        fields = [*out.schema.fields[: len(names)]]
        fields += [T.StructField("n_words", T.LongType()), T.StructField("hits", _SPANS), T.StructField("hit_words", _SPANS), T.StructField("items", T.ArrayType(T.StringType())), T.StructField("n_hit", T.LongType())]

        def scan(batches, known=known, k=k):
            for batch in batches:
                raw, ends = text_bytes(batch.column(text_col))
                n, hits, ranges, items = [], [], [], []
                for a, b in slices(ends):
                    count, spans, found = known.value.find(raw[ends[a] : ends[b]], ends[a : b + 1] - ends[a])
                    n += count.tolist()
                    hits += [[{"start": s[2], "end": s[3]} for s in x] for x in spans]
                    ranges += [[{"start": s[0], "end": s[1]} for s in x] for x in spans]
                    items += [sorted({known.value.ids[i] for i in x}) for x in found]
                new = {"n_words": n, "hits": hits, "hit_words": ranges, "items": items}
                if k:  # add what earlier parts of the benchmark found
                    for c, join in (("hits", merge_spans), ("hit_words", merge_spans), ("items", lambda x: sorted({*x}))):
                        new[c] = [join(x + y) for x, y in zip(batch.column(c).to_pylist(), new[c], strict=True)]
                new["n_hit"] = [sum(s["end"] - s["start"] for s in x) for x in new["hit_words"]]
                pair = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                kinds = {"n_words": pa.int64(), "hits": pair, "hit_words": pair, "items": pa.list_(pa.string()), "n_hit": pa.int64()}
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[: len(names)], *(pa.array(new[c], kinds[c]) for c in kinds)], names=[*names, *kinds]
                )

        out = out.mapInArrow(scan, T.StructType(fields))
    return out.select(*[F.col(f"`{c}`") for c in names], "n_words", "hits", "n_hit", "items")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark passage, with their own columns."""
    marked = mark_overlaps(docs, benchmark, **options)
    return marked.where("n_hit = 0").select(*[F.col(f"`{c}`") for c in marked.columns if c in docs.columns])


def remove_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """All documents, with every benchmark passage cut out of the text."""
    marked = mark_overlaps(docs, benchmark, text_col=text_col, **options)
    raw = f"cast(`{text_col}` as binary)"
    kept = f"""aggregate(hits, named_struct('at', 0, 'kept', cast('' as binary)),
        (a, x) -> named_struct('at', x.end, 'kept', concat(a.kept, substring({raw}, a.at + 1, x.start - a.at))),
        a -> cast(concat(a.kept, substring({raw}, a.at + 1)) as string))"""
    cut = F.when(F.size("hits") == 0, F.col(f"`{text_col}`")).otherwise(F.expr(kept))
    return marked.withColumn(text_col, cut).select(*[F.col(f"`{c}`") for c in marked.columns if c in docs.columns])
