"""Alignment of the tokens that two tokenizers make of the same text.

Both tokenizers cut the same bytes.  Each token of one side starts inside exactly one token of
the other, which pandas.merge_asof finds for a whole batch, keyed by document.  Doing so from
both sides gives every pair of tokens that share a byte; where tokens of both sides end at the
same byte, a group of tokens ends that can be exchanged as a whole.

``align`` works on each document alone.  ``weigh_links`` then counts in how many documents two
token ids are linked.  It never sends a document's links through the shuffle one by one:
documents travel in lots, and each lot receives the counts of its own distinct id pairs.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.llm.byte_text import slices, text_bytes
from usagelens.llm.storage import stored

#: Bytes of text aligned at once; a longer document forms a lot of its own.
LOT_BYTES = 1 << 20
#: Bytes of text handed to a tokenizer at once.
CALL_BYTES = 256 << 10

#: How byte-level BPE splits texts into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_BLANK = re.compile(r"\s{1000}")

_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_LINKS = ("link_a", "link_b", "link_times")


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others as U+0100 onwards."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(other)}


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer from the text of its JSON file; a space is put before each text.

    Where ids follow the order of merges and words are split by the usual pattern, tiktoken gives
    the same ids in a fraction of the time.  It can't take very long runs of blanks, so texts that
    have one, and all texts under other definitions, go through the tokenizers library.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.definition = definition
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        spec = json.loads(definition)
        special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        ids = spec["model"]["vocab"] | special
        symbols = _byte_of_symbol()
        known = {i: x.encode() if x in special else bytes(symbols[c] for c in x) for x, i in ids.items()}
        self.token_bytes = pa.array([known.get(i, b"") for i in range(max(known) + 1)], pa.large_binary())
        merges = [x.split(" ") if isinstance(x, str) else x for x in spec["model"]["merges"]]
        usual = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        in_order = [ids[a + b] for a, b in merges] == list(range(256, 256 + len(merges)))
        self.fast = None
        if in_order and spec["normalizer"] is None and usual.items() <= (spec["pre_tokenizer"] or {}).items():
            from tiktoken import Encoding

            ranks = {known[i]: i for x, i in ids.items() if x not in special}
            self.fast = Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def __reduce__(self):
        return ByteLevelTokenizer, (self.definition,)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encode(" " + x) for x in texts]

    def _encode(self, text: str) -> list[int]:
        if self.fast and (len(text) < 1_000 or not LONG_BLANK.search(text)):
            return self.fast.encode_ordinary(text)
        return self.tokenizer.encode(text, add_special_tokens=False).ids


class PieceTokenizer:
    """A SentencePiece tokenizer from the bytes of its model file, which puts a space before each text itself."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = model
        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = [(self.processor.id_to_piece(i), self.processor.is_byte(i)) for i in range(self.processor.get_piece_size())]
        self.token_bytes = pa.array([bytes([int(p[3:5], 16)]) if single else p.replace("▁", " ").encode() for p, single in pieces], pa.large_binary())

    def __reduce__(self):
        return PieceTokenizer, (self.model,)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


def _encoded(tokenizer, texts: pa.Array, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, one after the other, and how many each text has."""
    ids, sizes = [], []
    for first, last in slices(ends, CALL_BYTES):
        for found in tokenizer.encode(texts[first:last].to_pylist()):
            ids.append(np.array(found, np.int64))
            sizes.append(len(found))
    return np.concatenate([np.empty(0, np.int64), *ids]), np.array(sizes, np.int64)


def _joined(table: pa.Array, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The table's entries for all ids as one run of bytes, and the offsets between them."""
    return text_bytes(pc.take(table, pa.array(ids)).cast(pa.large_binary()).view(pa.large_string()))


def _same_bytes(side: tuple[np.ndarray, np.ndarray], stops: np.ndarray, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which documents' tokens join to a space and their text; ``stops`` has each one's first and last token."""
    joined, token_ends = side
    cuts = token_ends[stops]
    fits = np.diff(cuts) == np.diff(ends) + 1
    for n in np.flatnonzero(fits):
        a, b = cuts[n], cuts[n + 1]
        fits[n] = joined[a] == 32 and np.array_equal(joined[a + 1 : b], data[ends[n] : ends[n + 1]])
    return fits


class _Side:
    """One tokenizer's tokens of the documents that both sides cover, placed on one axis of bytes."""

    def __init__(self, tokenizer, ids: np.ndarray, sizes: np.ndarray, keep: np.ndarray):
        self.doc = np.repeat(np.arange(len(sizes)), sizes)
        self.ids, self.doc = ids[keep[self.doc]], self.doc[keep[self.doc]]
        length = pc.binary_length(tokenizer.token_bytes).to_numpy()[self.ids]
        self.end = np.cumsum(length)
        self.start = self.end - length

    def frame(self, name: str) -> pd.DataFrame:
        return pd.DataFrame({"start": self.start, "doc": self.doc, name: np.arange(len(self.ids))})


def overlaps(a: _Side, b: _Side) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of tokens that share a byte."""
    left, right = a.frame("a"), b.frame("b")
    from_a = pd.merge_asof(left, right, on="start", by="doc")
    from_b = pd.merge_asof(right, left, on="start", by="doc")
    # Tokens that start together were found from both sides.
    once = from_b["start"].to_numpy() != a.start[from_b["a"].to_numpy()]
    return np.concatenate([from_a["a"], from_b["a"][once]]), np.concatenate([from_a["b"], from_b["b"][once]])


@lru_cache(1)
def _number_texts(n: int) -> pa.Array:
    """The numbers below n as text, four times: before a comma, a bar, a semicolon and nothing."""
    return pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(n)], pa.large_string()).view(pa.large_binary())


def _group_texts(a: _Side, b: _Side, cuts: np.ndarray, n_docs: int, n_ids: int) -> pa.Array:
    """Every document's groups as ``a1,a2|b1;a3|b2,b3``."""
    key = np.concatenate([2 * np.searchsorted(cuts, a.end), 2 * np.searchsorted(cuts, b.end) + 1])
    order = np.argsort(key, kind="stable")
    key, ids, doc = key[order], np.concatenate([a.ids, b.ids])[order], np.concatenate([a.doc, b.doc])[order]
    follows = np.append(np.diff(key), 1)
    after = np.where(follows == 0, 0, np.where(key % 2 == 0, 1, 2))
    after[np.append(np.diff(doc), 1)[: len(doc)] != 0] = 3
    data, ends = _joined(_number_texts(n_ids), after * n_ids + ids)
    stops = ends[np.searchsorted(doc, np.arange(n_docs + 1))]
    return pa.LargeStringArray.from_buffers(n_docs, pa.py_buffer(stops.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))


def _lists(values: np.ndarray, stops: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(values, pa.int32()))


def align_texts(texts: pa.Array, first, second) -> dict[str, pa.Array]:
    """The columns that ``align`` adds, for one lot of texts."""
    texts = texts.fill_null("")
    data, ends = text_bytes(texts)
    n = len(texts)
    coded = [_encoded(t, texts, ends) for t in (first, second)]
    keep = np.diff(ends) > 0
    for tokenizer, (ids, sizes) in zip((first, second), coded, strict=True):
        keep &= _same_bytes(_joined(tokenizer.token_bytes, ids), np.concatenate([[0], np.cumsum(sizes)]), data, ends)
    a, b = (_Side(t, *found, keep) for t, found in zip((first, second), coded, strict=True))
    cuts = np.intersect1d(a.end, b.end, assume_unique=True)
    from_a, from_b = overlaps(a, b)
    wide = len(second.token_bytes)
    span = len(first.token_bytes) * wide
    links, times = np.unique(a.doc[from_a] * span + a.ids[from_a] * wide + b.ids[from_b], return_counts=True)
    stops = np.searchsorted(links, np.arange(n + 1) * span)
    counts = [np.bincount(x, minlength=n) for x in (a.doc, b.doc, a.doc[np.searchsorted(a.end, cuts)], a.doc[from_a])]
    return {
        **{name: pa.array(x, pa.int64()) for name, x in zip(_COUNTS, counts, strict=True)},
        "groups": _group_texts(a, b, cuts, n, max(len(first.token_bytes), wide)).cast(pa.string()),
        **{name: _lists(x, stops) for name, x in zip(_LINKS, (links % span // wide, links % wide, times), strict=True)},
    }


def align(docs: DataFrame, first, second, text_col: str = "text") -> DataFrame:
    """Every row, its text replaced by the alignment of the tokens that two tokenizers make of it.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens of each side, groups and pairs of
    tokens that share a byte.  ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``.  ``link_a``,
    ``link_b`` and ``link_times`` hold the distinct pairs of linked ids and how often each
    occurs.  ``lot`` numbers the documents that were aligned together.

    Null and empty texts have no tokens, nor have texts whose tokens on either side do not join
    to the text again: all counts are 0 and the lists are empty.  Repeated rows are separate
    documents.  Columns that have one of these names are replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast((first, second))
    added = T._parse_datatype_string(f"lot long, {', '.join(f'{c} long' for c in _COUNTS)}, groups string, {', '.join(f'{c} array<int>' for c in _LINKS)}")
    kept = [f for f in docs.schema.fields if f.name != text_col and f.name not in added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lot = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column(text_col)
            for start, stop in slices(text_bytes(texts)[1], LOT_BYTES):
                found = align_texts(texts[start:stop], *known.value)
                columns = [batch.column(f.name)[start:stop] for f in kept]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.full(stop - start, lot)), *found.values()], names=[*(f.name for f in kept), "lot", *found])
                lot += 1

    needed = [F.col(f"`{c}`") for c in dict.fromkeys([*(f.name for f in kept), text_col])]
    return docs.select(*needed).mapInArrow(run, T.StructType([*kept, *added.fields]))


def weigh_links(aligned: DataFrame) -> DataFrame:
    """The rows of ``align`` with the weight of their links in the whole corpus.

    A link's count is the number of documents that hold its pair of ids linked.  ``count_sum``
    adds the counts of all links of a document; ``n_best`` is the number of links whose count is
    the highest of their first id, ties included.  The columns of links are left out.
    """
    aligned = stored(aligned, "alignments")
    pairs = aligned.select("lot", F.explode(F.arrays_zip("link_a", "link_b")).alias("pair"))
    held = pairs.groupBy("lot", F.col("pair.link_a").alias("a"), F.col("pair.link_b").alias("b")).agg(F.count("*").alias("n"))
    held = stored(held, "lot-links")
    counts = held.groupBy("a", "b").agg(F.sum("n").alias("documents"))
    # One id has at most as many partners as the other vocabulary has entries.
    counts = counts.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))
    needed = held.select("lot", "a", "b").join(counts, ["a", "b"])

    kept = [f for f in aligned.schema.fields if f.name not in (*_LINKS, "n_best", "count_sum")]
    schema = T.StructType([*kept, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])

    def weigh(docs: pa.Table, known: pa.Table) -> pa.Table:
        a, b, times = (docs[c].combine_chunks() for c in _LINKS)
        stops = np.concatenate([[0], np.cumsum(pc.list_value_length(a).to_numpy(zero_copy_only=False))]).astype(np.int64)
        place = known["a"].to_numpy().astype(np.int64) << 32 | known["b"].to_numpy()
        order = np.argsort(place)
        found = order[np.searchsorted(place[order], a.flatten().to_numpy().astype(np.int64) << 32 | b.flatten().to_numpy())]
        times = times.flatten().to_numpy().astype(np.int64)

        def total(weights: np.ndarray) -> pa.Array:
            return pa.array(np.diff(np.concatenate([[0], np.cumsum(weights * times)])[stops]), pa.int64())

        best, documents = known["best"].to_numpy(), known["documents"].to_numpy()
        return pa.table([*(docs[f.name] for f in kept), total(best[found].astype(np.int64)), total(documents[found])], names=schema.names)

    return aligned.groupBy("lot").cogroup(needed.groupBy("lot")).applyInArrow(weigh, schema)
