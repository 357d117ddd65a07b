"""SentencePiece encoding and decoding of whole texts with a bounded window.

Encoding is a Viterbi search over piece boundaries.  A position only needs the positions that
lie at most one piece back, so the search keeps a short window, and ids are committed as soon
as the back-pointers of all open positions meet at one boundary.  Memory does not grow with
the text.

Two kinds of models are supported.  In a unigram model the path with the highest sum of scores
wins.  In a BPE model a path may only join two pieces that the model's merges would leave apart;
exactly one path to each position meets that, and its ids equal those of step-by-step merging.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"
#: Stands between segments that are searched together.
BREAK = "\0"
#: Characters after which the search looks for a boundary to commit.
WINDOW = 4_096
#: Segments remembered by a task; the rest is encoded again when it comes up.
REMEMBERED = 300_000


class PieceModel:
    """Pieces, scores and ids of a SentencePiece model file, given as bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece import sentencepiece_model_pb2 as proto

        spec = proto.ModelProto()
        spec.ParseFromString(model)
        if spec.normalizer_spec.precompiled_charsmap or spec.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that leave texts as they are can be decoded exactly")
        names = SentencePieceProcessor(model_proto=model)
        kinds = proto.ModelProto.SentencePiece
        self._set(
            {p.piece: (i, p.score) for i, p in enumerate(spec.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)},
            {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE},
            merges=spec.trainer_spec.model_type == proto.TrainerSpec.BPE,
            unknown=names.unk_id(),
            prefix=spec.normalizer_spec.add_dummy_prefix,
        )

    @classmethod
    def of(cls, pieces: dict[str, tuple[int, float]], bytes_: dict[int, int], merges: bool, unknown: int = 0, prefix: bool = True) -> PieceModel:
        """A model from its parts: piece to (id, score), and byte value to id."""
        model = cls.__new__(cls)
        model._set(pieces, bytes_, merges, unknown, prefix)
        return model

    def _set(self, pieces, bytes_, merges, unknown, prefix) -> None:
        self.pieces, self.bytes, self.merges, self.unknown, self.prefix = pieces, bytes_, merges, unknown, prefix
        self.longest = max(map(len, pieces), default=1)
        # Where no piece crosses from text to a space, every path has a boundary there.
        crossing = any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.joined = not crossing and not any(BREAK in p for p in pieces)
        # A character that no longer piece holds stands alone, so it is a segment of its own.
        shared = re.escape("".join(sorted({c for p in pieces if len(p) > 1 for c in p} - {SPACE})))
        run = f"[{shared}]" if shared else "(?!)"
        self.segments = re.compile("(?s).+" if crossing else f"(?s){SPACE}+{run}*|{run}+|.")
        self.matcher = Automaton()
        for piece, (i, score) in pieces.items():
            self.matcher.add_word(piece, (i, len(piece), score))
        self.matcher.make_automaton()
        self.names = {i: p for p, (i, _) in pieces.items()}
        raw = {i: p.replace(SPACE, " ").encode() for i, p in self.names.items()} | {i: bytes([b]) for b, i in bytes_.items()}
        size = max(raw, default=0) + 2
        length = np.array([len(raw.get(i, b"")) for i in range(size)])
        self.flat = np.frombuffer(b"".join(raw.get(i, b"") for i in range(size)), np.uint8)
        self.length, self.first = length, np.cumsum(length) - length
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.apart: dict[int, bool] = {}
        self.spelled: dict[str, list[int]] = {}

    def __reduce__(self):
        return PieceModel.of, (self.pieces, self.bytes, self.merges, self.unknown, self.prefix)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the characters of both pieces, best score first, ends in these two pieces."""
        parts = [*self.names[left], *self.names[right]]
        never = (None, float("-inf"))
        scores = [self.pieces.get(a + b, never)[1] for a, b in zip(parts, parts[1:], strict=False)]
        while scores:
            best = max(scores)
            if best == never[1]:
                break
            k = scores.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del scores[k]
            for n in (k - 1, k):
                if 0 <= n < len(scores):
                    scores[n] = self.pieces.get(parts[n] + parts[n + 1], never)[1]
        return parts == [self.names[left], self.names[right]]

    def search(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of a text whose spaces are already marked, and the position at which each id's piece ends."""
        return self._search_merges(text) if self.merges else self._search_scores(text)

    def _search_merges(self, text: str) -> tuple[list[int], list[int]]:
        ids: list[int] = []
        ends: list[int] = []
        base, window = 0, max(WINDOW, 4 * self.longest)
        # For each open position from ``base`` on: the piece that ends there and its length.  Until
        # a piece fits, a character stands alone (-1).
        back, size = [-1] * window, [0] + [1] * (window - 1)
        room, apart, known = window, self.apart, self.apart.get
        for at, (piece, length, _) in self.matcher.iter(text):
            end = at + 1 - base
            if end >= room:
                shift = self._commit(text, back, size, [], base, ids, ends)
                base += shift
                end -= shift
                more = max(window, end + 1 - len(back))
                back += [-1] * more
                size += [1] * more
                room = len(back)
            if back[end] >= 0:
                continue
            before = back[end - length]
            if before >= 0:
                pair = before << 32 | piece
                fits = known(pair)
                if fits is None:
                    if len(apart) >= 5 * REMEMBERED:
                        apart.clear()
                    fits = apart[pair] = self._stay_apart(before, piece)
                if not fits:
                    continue
            back[end], size[end] = piece, length
        left = len(text) - base
        more = left + 1 - len(back)
        self._write(text, back + [-1] * more, size + [1] * more, base, left, ids, ends)
        return ids, ends

    def _search_scores(self, text: str) -> tuple[list[int], list[int]]:
        ids: list[int] = []
        ends: list[int] = []
        base, last = 0, 0
        # For each open position from ``base`` on: the piece that ends there (-1: an unknown
        # character), its length, and the score of the path.
        back, size, total = [-1], [0], [0.0]
        for at, (piece, length, score) in self.matcher.iter(text):
            end = at + 1 - base
            if end > last:
                if end > WINDOW and end > 4 * self.longest:
                    shift = self._commit(text, back, size, total, base, ids, ends)
                    base += shift
                    last -= shift
                    end -= shift
                while last < end:  # until a piece fits, a character stands alone
                    back.append(-1)
                    size.append(1)
                    total.append(total[last] - 1e4)
                    last += 1
            start = end - length
            if total[start] + score > total[end]:
                back[end], size[end], total[end] = piece, length, total[start] + score
        for _ in range(base + last, len(text)):
            back.append(-1)
            size.append(1)
            total.append(total[-1] - 1e4)
        self._write(text, back, size, base, len(back) - 1, ids, ends)
        return ids, ends

    def _commit(self, text: str, back: list, size: list, total: list, base: int, ids: list, ends: list) -> int:
        """Write ids up to the boundary at which the paths of all open positions meet; returns how far that is."""
        live = set(range(len(back) - self.longest, len(back)))
        while len(live) > 1:
            latest = max(live)
            live.remove(latest)
            live.add(latest - size[latest])
        meet = live.pop()
        if meet > 0:
            self._write(text, back, size, base, meet, ids, ends)
            del back[:meet], size[:meet], total[:meet]
            size[0] = 0
        return meet

    def _spelled(self, char: str) -> list[int]:
        """Ids of a character without a piece."""
        found = self.spelled.get(char)
        if found is None:
            found = [self.bytes.get(b, self.unknown) for b in char.encode()] if self.bytes else [self.unknown]
            self.spelled[char] = found
        return found

    def _write(self, text: str, back: list, size: list, base: int, at: int, ids: list, ends: list) -> None:
        path = []
        while at > 0:
            path.append(at)
            at -= size[at]
        for at in reversed(path):
            if back[at] >= 0:
                ids.append(back[at])
                ends.append(base + at)
            else:
                found = self._spelled(text[base + at - 1])
                ids += found
                ends += [base + at] * len(found)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the offsets between texts."""
        if len(self.known) > REMEMBERED:  # segments in use move on, the others are forgotten
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        mark = SPACE if self.prefix else ""
        split = [self.segments.findall(mark + x.replace(" ", SPACE)) if x else [] for x in texts]
        new = {x for segments in split for x in segments if x not in known}
        known.update({x: older[x] for x in new if x in older})
        new = [x for x in new if x not in known]
        # All paths meet where a segment ends, so that many segments can be searched as one text.
        if self.joined:
            ids, ends = self.search("".join([x + BREAK for x in new]))
            found = np.array(ids, np.int32)
            stops = np.cumsum([len(x) + 1 for x in new]) if new else []
            first = np.searchsorted(ends, [0, *stops], side="right").tolist()
            last = np.searchsorted(ends, stops, side="left").tolist()
            known.update({x: found[a:b].tobytes() for x, a, b in zip(new, first, last, strict=False)})
        else:
            known.update({x: np.array(self.search(x)[0], np.int32).tobytes() for x in new})
        parts = [b"".join([known[x] for x in segments]) for segments in split]
        return np.frombuffer(b"".join(parts), np.int32), np.cumsum([0, *(len(x) // 4 for x in parts)])

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts of ids that lie between ``ends``.

        Control ids are empty, and bytes that form no character become U+FFFD.
        """
        ids = np.where((ids >= 0) & (ids < len(self.length)), ids, len(self.length) - 1)
        size = self.length[ids]
        stop = np.concatenate([[0], np.cumsum(size)])
        raw = self.flat[np.arange(stop[-1]) + np.repeat(self.first[ids] - stop[:-1], size)].tobytes()
        cuts = stop[ends]
        texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return [x[1:] if self.prefix and x[:1] == " " else x for x in texts]


def encode(docs: DataFrame, model: PieceModel, text_col: str = "text", into: str = "piece_ids") -> DataFrame:
    """Every row with ``into``: the ids of its whole text; null for null, empty for empty texts."""
    return _mapped(docs, model, text_col, into, "array<int>", _encode_column)


def decode(docs: DataFrame, model: PieceModel, ids_col: str = "piece_ids", into: str = "decoded") -> DataFrame:
    """Every row with ``into``: the text of its ids; null for null.

    Decoding an encoded text gives the same text, except that U+2581, which marks spaces inside
    pieces, comes back as a space.
    """
    return _mapped(docs, model, ids_col, into, "string", _decode_column)


def _encode_column(model: PieceModel, column: pa.Array) -> pa.Array:
    ids, ends = model.encode(column.to_pylist())
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids), mask=column.is_null())


def _decode_column(model: PieceModel, column: pa.Array) -> pa.Array:
    sizes = np.array([len(x) if x.is_valid else 0 for x in column], np.int64)
    texts = model.decode(column.flatten().fill_null(-1).to_numpy(), np.concatenate([[0], np.cumsum(sizes)]))
    return pa.array([x if y.is_valid else None for x, y in zip(texts, column, strict=True)], pa.string())


def _mapped(docs: DataFrame, model: PieceModel, source: str, into: str, kind: str, convert) -> DataFrame:
    known = docs.sparkSession.sparkContext.broadcast(model)
    names = [c for c in docs.columns if c != into]
    schema = T.StructType([*(f for f in docs.schema.fields if f.name != into), T.StructField(into, T._parse_datatype_string(kind))])

    def run(batches):
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch[a : a + 500]
                columns = [part.column(c) for c in names]
                yield pa.RecordBatch.from_arrays([*columns, convert(known.value, part.column(source))], names=[*names, into])

    return docs.select(*[F.col(f"`{c}`") for c in dict.fromkeys([*names, source])]).mapInArrow(run, schema)
