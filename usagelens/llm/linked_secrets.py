"""Secrets in texts, among them credentials whose parts stand apart.

Some strings give themselves away: an assignment to ``password``, an access key, a long
hexadecimal number.  Others are weak candidates: a random-looking string, an account name or a
server address means little alone, but together they open a door.  Each candidate therefore
covers an interval, its surroundings within the paragraph, and an interval join looks for the
other parts of a credential there.  Weak candidates without such parts are not reported.

A scope never crosses documents, so the join runs where the texts are and nothing is shuffled.
It counts starts and ends in sorted arrays, which takes no longer when a text holds nothing but
candidates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters around a candidate in which other parts of its credential may stand.
REACH = 300
#: Rows handled at once.
ROWS = 500

PARTS = ("identifier", "secret", "endpoint")


@dataclass(frozen=True)
class Kind:
    """One kind of secret: what matches, the part of a credential it is, and the parts it needs nearby.

    ``fits`` decides on a match; one that fails is dropped, and the search goes on behind it.
    Texts without any of the lower-case ``hints`` hold no match.
    """

    name: str
    pattern: re.Pattern
    part: str
    needs: tuple[str, ...] = ()
    hints: tuple[str, ...] = ("",)
    fits: object = None


def _mixed(match: re.Match) -> bool:
    """Whether a string has upper-case and lower-case letters and at least two digits, as random keys do."""
    found = match[0]
    return found.lower() != found != found.upper() and sum(c.isdigit() for c in found) >= 2


#: In the order in which spans with the same start are listed.
KINDS = (
    Kind(
        "assign",
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE),
        "secret",
        hints=("passw", "secret", "token", "api"),
        fits=lambda m: len(m[2]) >= 6,
    ),
    Kind("access", re.compile(r"AKIA[A-Z0-9]{16,}"), "identifier"),
    Kind("hex", re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}+"), "secret"),
    Kind(
        "account",
        re.compile(r"""(?<![A-Za-z])(?:client_?id|access_?key_?id|user_?name|user|login|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@+-]{3,}+""", re.ASCII | re.IGNORECASE),
        "identifier",
        needs=("secret",),
        hints=("client", "access", "user", "login", "account"),
    ),
    Kind("key", re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}"), "secret", needs=("identifier",), fits=_mixed),
    Kind("endpoint", re.compile(r"""(?<![a-z])[a-z][a-z0-9+.-]{1,15}+://[^\s"'<>]+"""), "endpoint", needs=("identifier", "secret"), hints=("://",)),
)
_BLANK_LINE = re.compile(r"\n[\x20\t\r]*\n")
_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,parts:int>>"


def candidates(text: str) -> list[tuple[int, int, int]]:
    """Start, end and rank of every candidate in a text; those of one kind don't overlap."""
    lower = text.lower()
    found, parts = [], set()
    for rank, kind in enumerate(KINDS):
        # Later kinds need an identifier, which only earlier kinds can be.
        if kind.name == "key" and "identifier" not in parts:
            break
        if any(hint in lower for hint in kind.hints):
            spans = [(m.start(), m.end(), rank) for m in kind.pattern.finditer(text) if kind.fits is None or kind.fits(m)]
            found += spans
            parts |= {kind.part} if spans else set()
    return found


def _count(starts: np.ndarray, ends: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """How many of the intervals from ``starts`` to ``ends`` meet each interval from ``low`` to ``high``."""
    return np.searchsorted(np.sort(starts), high) - np.searchsorted(np.sort(ends), low, side="right")


def link(start: np.ndarray, end: np.ndarray, rank: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which candidates are reported, and how many parts of a credential stand in the scope of each.

    All positions lie on one axis; scopes don't cross the sorted ``borders``.
    """
    strong = np.array([not kind.needs for kind in KINDS])[rank]
    # A weak candidate inside a strong one is the same string.
    new = strong | (_count(start[strong], end[strong], start, end) == 0)
    scope = np.searchsorted(borders, start, side="right")
    low = np.maximum(start - REACH, borders[scope - 1])
    high = np.minimum(end + REACH, np.append(borders, np.iinfo(np.int64).max)[scope])
    near = {}
    for part in PARTS:
        those = new & np.array([kind.part == part for kind in KINDS])[rank]
        near[part] = _count(start[those], end[those], low, high) > 0
    complete = np.ones(len(start), bool)
    for n, kind in enumerate(KINDS):
        for part in kind.needs:
            complete &= (rank != n) | near[part]
    return new & complete, sum(near[part].astype(np.int64) for part in PARTS)


def _found(texts: list[str | None]) -> pa.Array:
    """The spans of every text."""
    spans, borders, offset, offsets = [], [0], 0, []
    for n, text in enumerate(texts):
        offsets.append(offset)
        found = candidates(text) if text else []
        if found:
            spans += [(offset + a, offset + b, rank, n) for a, b, rank in found]
            borders += [offset, *(offset + m.start() + 1 for m in _BLANK_LINE.finditer(text))]
            offset += len(text) + 1
            borders.append(offset)
    start, end, rank, row = np.array(spans, np.int64).reshape(-1, 4).T
    keep, parts = link(start, end, rank, np.unique(borders))
    order = np.flatnonzero(keep)
    order = order[np.lexsort((rank[order], start[order]))]
    shift = np.array(offsets, np.int64)[row[order]]
    names = pa.array([kind.name for kind in KINDS])
    columns = {
        "start": pa.array(start[order] - shift, pa.int32()),
        "rank": pa.array(rank[order], pa.int32()),
        "end": pa.array(end[order] - shift, pa.int32()),
        "kind": names.take(pa.array(rank[order])),
        "parts": pa.array(parts[order], pa.int32()),
    }
    stops = np.searchsorted(row[order], np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.StructArray.from_arrays(list(columns.values()), names=list(columns)))


def find_secrets(docs: DataFrame, text_col: str = "text", into: str = "secrets") -> DataFrame:
    """Every row with a column ``into``: an array of (start, rank, end, kind, parts).

    Positions count characters, ends are exclusive, and spans are sorted by start, then in the
    order of ``KINDS``.  ``parts`` tells how many of identifier, secret and endpoint stand in the
    span's scope, itself included: 3 for a complete credential.  Null and empty texts have no
    spans.  A column that has the name ``into`` is replaced.
    """
    names = [c for c in docs.columns if c != into]
    schema = T.StructType([*(f for f in docs.schema.fields if f.name != into), T.StructField(into, T._parse_datatype_string(_SPANS))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch[first : first + ROWS]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), _found(part.column(text_col).to_pylist())], names=[*names, into])

    return docs.select(*[F.col(f"`{c}`") for c in dict.fromkeys([*names, text_col])]).mapInArrow(run, schema)
