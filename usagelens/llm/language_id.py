"""Language identification with interpolated Kneser-Ney character models.

One 4-gram model per language is counted over all labelled text.  All models share sorted
hash arrays: for each order, the hashes of the character runs seen in any language and, beside
them, one log probability and one back-off weight per language.  A text gets the language
with the lowest cross-entropy per character.  It is rejected if that lies far above what
labelled texts of similar length reach.

Arrays of bounded size are broadcast.  If a corpus has more runs, they are split by the two
characters before the last one, which hold all that the probability of a character depends on.
Texts are then scored part by part, and the sums of the parts are those of the whole model.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.llm.byte_text import mix, slices, text_bytes
from usagelens.llm.storage import stored

ORDER = 4
SPACE = 32
#: Log probabilities of the highest order that one part holds; a model has as many parts as it needs.
MODEL_CELLS = 16_000_000
#: Cross-entropies are counted in steps of this size to find each language's median.
STEP = 0.001
#: Texts this many standard deviations above the usual cross-entropy are rejected.
REJECT_AT = 20.0
UNKNOWN = "und"
#: Column for the sums of the parts scored so far.
SUMS = "__sums"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Code point to model character: lower-cased letter, 1 for letters beyond 16 bits, else a space."""
    table = np.full(0x110000, SPACE, np.uint16)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = ord(char.lower()[0])
            table[code] = low if low < 0x10000 else 1
    return table


def characters(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """4-character runs ending at each character of the texts, their text number, and letters per text.

    Everything between letters counts as one space, and every text starts after spaces.
    """
    codes = letters()[np.frombuffer(raw.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)]
    first = (raw & 0xC0) != 0x80
    owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[first][: len(codes)]
    count = np.bincount(owner[codes != SPACE], minlength=len(ends) - 1)
    keep = codes != SPACE
    keep[1:] |= codes[:-1] != SPACE
    codes, owner = codes[keep], owner[keep]
    edges = np.searchsorted(owner, np.arange(len(ends) - 1))
    pad = np.repeat(edges, ORDER - 1)
    wide = np.insert(codes, pad, SPACE).astype(np.uint64)
    real = np.insert(np.ones(len(codes), bool), pad, False)
    runs = wide.copy()
    for k in range(1, ORDER):
        runs[k:] |= wide[:-k] << np.uint64(16 * k)
    return runs[real], owner, count


def count_runs(texts: DataFrame) -> DataFrame:
    """Occurrences of every 4-character run per language, over whole texts (columns lang, text)."""

    def merge(parts: list[pd.DataFrame]) -> pd.DataFrame:
        return pd.concat(parts).groupby(["lang", "run"], as_index=False).sum()

    def count(batches):
        held: list[pd.DataFrame] = []
        for batch in batches:
            raw, ends = text_bytes(batch.column(1))
            names, codes = np.unique(batch.column(0).to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            for a, b in slices(ends):
                runs, owner, _ = characters(raw[ends[a] : ends[b]], ends[a : b + 1] - ends[a])
                lang = codes[a:b][owner]
                for k in np.unique(lang):
                    seen, n = np.unique(runs[lang == k], return_counts=True)
                    held.append(pd.DataFrame({"lang": names[k], "run": seen.view(np.int64), "n": n}))
                if sum(map(len, held)) > 2_000_000:
                    held = [merge(held)]
        if held:
            yield pa.RecordBatch.from_pandas(merge(held), preserve_index=False)

    counted = texts.select("lang", "text").mapInArrow(count, "lang string, run long, n long")
    return counted.groupBy("lang", "run").agg(F.sum("n").alias("n"))


class _Counts:
    """Counts of one order of one language, with what is needed to discount and interpolate."""

    def __init__(self, runs: np.ndarray, n: np.ndarray, discount: float):
        order = np.argsort(runs)
        self.runs, self.n, self.discount = runs[order], n[order].astype(float), discount
        self.heads, place, kinds = np.unique(self.runs >> np.uint64(16), return_inverse=True, return_counts=True)
        self.total = np.bincount(place, self.n)
        self.rest = self.discount * kinds / self.total

    def at(self, keys: np.ndarray, wanted: np.ndarray, values: np.ndarray, missing: float) -> np.ndarray:
        if not len(keys):
            return np.full(len(wanted), missing)
        place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[place] == wanted, values[place], missing)


def contexts(runs: np.ndarray) -> np.ndarray:
    """The two characters before the last one of each run, the nearer one first."""
    low = np.uint64(0xFFFF)
    return (runs >> np.uint64(16) & low) << np.uint64(16) | runs >> np.uint64(32) & low


class Part:
    """Log probabilities of all languages after some contexts, in sorted hash arrays, one set per order.

    ``counts`` has a table (columns lang, run, n) for every order from 1 up, and ``discounts`` the
    discount of each (order, language).  The part answers for contexts from ``first`` to before ``stop``.
    """

    def __init__(self, languages: list[str], counts: list[pd.DataFrame], discounts: dict[tuple[int, str], float], first: int, stop: int):
        self.languages, self.first, self.stop = languages, first, stop
        levels: list[list[_Counts]] = []
        for lang in self.languages:
            own = [table[table["lang"] == lang] for table in counts]
            levels.append([_Counts(x["run"].to_numpy().view(np.uint64), x["n"].to_numpy(), discounts[k, lang]) for k, x in enumerate(own, 1)])
        self.floor = np.log([x[0].rest[0] / (len(x[0].runs) + 1) for x in levels]).astype(np.float32) if levels else np.empty(0, np.float32)
        self.tables = []
        for k in range(ORDER):
            every = np.unique(np.concatenate([x[k].runs for x in levels])) if levels else np.empty(0, np.uint64)
            heads = np.unique(np.concatenate([x[k + 1].heads for x in levels])) if levels and k + 1 < ORDER else every[:0]
            every = np.union1d(every, heads)
            prob = np.stack([np.log(self._prob(x, k, every)) for x in levels], 1) if levels else np.empty((0, 0))
            rest = np.zeros_like(prob)
            if k + 1 < ORDER and levels:
                rest = np.stack([np.log(x[k + 1].at(x[k + 1].heads, every, x[k + 1].rest, 1.0)) for x in levels], 1)
            hashes = mix(every)
            order = np.argsort(hashes)
            bits = max(1, int(np.ceil(np.log2(len(every) + 2))))
            starts = np.searchsorted(hashes[order], np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
            self.tables.append((np.append(hashes[order], np.uint64(2**64 - 1)), starts, bits, prob[order].astype(np.float32), rest[order].astype(np.float32)))

    def _prob(self, orders: list[_Counts], k: int, runs: np.ndarray) -> np.ndarray:
        own = orders[k]
        lower = self._prob(orders, k - 1, runs & np.uint64((1 << 16 * k) - 1)) if k else 1 / (len(orders[0].runs) + 1)
        total = own.at(own.heads, runs >> np.uint64(16), own.total, np.inf)
        rest = own.at(own.heads, runs >> np.uint64(16), own.rest, 1.0)
        return np.maximum(own.at(own.runs, runs, own.n, 0) - own.discount, 0) / total + rest * lower

    def _find(self, k: int, runs: np.ndarray) -> np.ndarray:
        """Row of each run in the arrays of order k + 1; -1 if no language has it."""
        keys, starts, bits, _, _ = self.tables[k]
        hashes = mix(runs)
        place = starts[hashes >> np.uint64(64 - bits)]
        going = np.flatnonzero(keys[place] < hashes)
        while len(going):
            place[going] += 1
            going = going[keys[place[going]] < hashes[going]]
        return np.where((keys[place] == hashes) & (place < len(keys) - 1), place, -1)

    def log_probs(self, runs: np.ndarray, k: int = ORDER - 1) -> np.ndarray:
        """Log probability, per language, of the last character of each run after the others."""
        place = self._find(k, runs)
        out = self.tables[k][3][place]
        missing = np.flatnonzero(place < 0)
        if len(missing):
            if k == 0:
                out[missing] = self.floor
            else:
                out[missing] = self.log_probs(runs[missing] & np.uint64((1 << 16 * k) - 1), k - 1)
                head = self._find(k - 1, runs[missing] >> np.uint64(16))
                known = head >= 0
                out[missing[known]] += self.tables[k - 1][4][head[known]]
        return out

    def sums(self, raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Negative log probability of each text's characters after this part's contexts, all its characters, and its letters."""
        runs, owner, count = characters(raw, ends)
        length = np.bincount(owner, minlength=len(ends) - 1)
        if (self.first, self.stop) != (0, 1 << 32):
            after = contexts(runs)
            mine = (after >= self.first) & (after < self.stop)
            runs, owner = runs[mine], owner[mine]
        total = np.zeros((len(ends) - 1, len(self.languages)))
        step = max(1, (1 << 20) // max(1, len(self.languages)))
        for a in range(0, len(runs) if self.languages else 0, step):
            who = owner[a : a + step]
            first = np.flatnonzero(np.append(True, who[1:] != who[:-1]))
            total[who[first]] -= np.add.reduceat(self.log_probs(runs[a : a + step]), first, axis=0)
        return total, length, count


class Models:
    """The broadcast parts of all languages' models, and the limits of what is usual in each language."""

    def __init__(self, languages: list[str], parts: list[Broadcast]):
        self.languages, self.parts = languages, parts
        #: Usual cross-entropy of each language and its spread; nothing is rejected before they are learned.
        self.mean, self.spread = np.full(len(languages), np.inf), np.zeros(len(languages))

    def log_probs(self, runs: np.ndarray) -> np.ndarray:
        """Log probability, per language, of the last character of each run after the others."""
        out, after = np.zeros((len(runs), len(self.languages)), np.float32), contexts(runs)
        for part in self.parts:
            mine = (after >= part.value.first) & (after < part.value.stop)
            out[mine] = part.value.log_probs(runs[mine])
        return out

    def apply(self, texts: DataFrame, text_col: str, finish: Callable, schema: T.StructType | str) -> DataFrame:
        """What ``finish`` makes of rows, their cross-entropies per character and language, their characters and letters.

        There is one pass per part.  Sums are stored between passes, so a task holds one part at a time.
        """
        names, width = texts.columns, len(self.languages)
        between = T.StructType([*texts.schema.fields]).add(SUMS, "binary")
        for k, part in enumerate(self.parts, 1):

            def scan(batches, k=k, part=part, last=k == len(self.parts)):
                for batch in batches:
                    raw, ends = text_bytes(batch.column(text_col))
                    for a, b in slices(ends):
                        total, length, count = part.value.sums(raw[ends[a] : ends[b]], ends[a : b + 1] - ends[a])
                        rows = [c[a:b] for c in batch.columns[: len(names)]]
                        if k > 1:
                            total += np.frombuffer(b"".join(batch.column(SUMS)[a:b].to_pylist())).reshape(-1, width)
                        if last:
                            yield finish(rows, total / np.maximum(length, 1)[:, None], length, count)
                        else:
                            yield pa.RecordBatch.from_arrays([*rows, pa.array([x.tobytes() for x in total], pa.binary())], names=[*names, SUMS])

            if k == len(self.parts):
                return texts.mapInArrow(scan, schema)
            texts = stored(texts.mapInArrow(scan, between), "language-sums")
        raise ValueError("a model has at least one part")


def calibrate(models: Models, texts: DataFrame) -> None:
    """Learn the usual cross-entropy of each language, and how it spreads with text length, from all texts (columns lang, text)."""
    place = {lang: k for k, lang in enumerate(models.languages)}

    def measure(rows, entropy, length, count):
        lang = np.array([place.get(x, -1) for x in rows[0].to_pylist()], np.int64)
        use = np.flatnonzero((count > 0) & (lang >= 0))
        values = (lang[use], entropy[use, lang[use]], 1 / (1 + 100 / length[use]))
        return pa.RecordBatch.from_arrays([pa.array(v) for v in values], names=["lang", "value", "weight"])

    measured = models.apply(texts.select("lang", "text"), "text", measure, "lang long, value double, weight double")
    steps = measured.groupBy("lang", F.floor(F.col("value") / STEP).alias("step")).agg(
        F.count("*").alias("n"), F.sum("weight").alias("w"), F.sum(F.col("weight") * F.col("value")).alias("wx"), F.sum(F.col("weight") * F.col("value") ** 2).alias("wxx")
    )
    for k, own in steps.toPandas().sort_values("step").groupby("lang"):
        seen = own["n"].cumsum().to_numpy()
        middle = (own["step"].to_numpy()[np.searchsorted(seen, seen[-1] / 2)] + 0.5) * STEP
        square = (own["wxx"].sum() - 2 * middle * own["wx"].sum() + middle**2 * own["w"].sum()) / seen[-1]
        models.mean[k], models.spread[k] = middle, max(0.05, np.sqrt(max(0.0, square)))


def train(texts: DataFrame, lang_col: str = "lang", text_col: str = "text", cells: int = MODEL_CELLS) -> Models:
    """Models of all languages named in ``lang_col``, counted over every whole text that has one.

    Every run counts, however rare; ``cells`` only sets how many log probabilities one part holds.
    """
    rows = texts.select(F.col(f"`{lang_col}`").cast("string").alias("lang"), F.col(f"`{text_col}`").alias("text")).where("lang is not null and text is not null")
    levels = [stored(count_runs(rows), "runs")]
    for k in range(ORDER - 1, 0, -1):  # lower orders count the different characters before a run
        shorter = F.col("run").bitwiseAND(F.lit((1 << 16 * k) - 1)).alias("run")
        levels.insert(0, stored(levels[0].groupBy("lang", shorter).agg(F.count("*").alias("n")), "runs"))
    rare = [x.groupBy(F.lit(k).alias("k"), "lang").agg(F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")) for k, x in enumerate(levels, 1)]
    discounts = {(r.k, r.lang): r.once / (r.once + 2 * r.twice) if r.once and r.twice else 0.5 for r in reduce(DataFrame.union, rare).collect()}
    languages = sorted({lang for _, lang in discounts})

    near, far = (F.shiftright("run", bits).bitwiseAND(F.lit(0xFFFF)) for bits in (16, 32))
    after = near * (1 << 16) + far
    runs = levels[-1].select("run").distinct()
    number = math.ceil(runs.count() * len(languages) / cells)
    cuts = {0, 1 << 32}
    if number > 1:
        cuts.update(runs.agg(F.percentile_approx(after, [k / number for k in range(1, number)], max(10_000, 100 * number))).first()[0])
    parts = []
    for first, stop in pairwise(sorted(cuts)):
        # Pairs of characters have only the nearer one of the context.
        own = [levels[0], levels[1].where(near.between(first >> 16, stop - 1 >> 16)), *(x.where((after >= first) & (after < stop)) for x in levels[2:])]
        part = Part(languages, [x.toArrow().to_pandas(strings_to_categorical=True) for x in own], discounts, first, stop)
        parts.append(texts.sparkSession.sparkContext.broadcast(part))
    models = Models(languages, parts)
    if models.languages:
        calibrate(models, rows)
    return models


def identify(docs: DataFrame, models: Models, text_col: str = "text") -> DataFrame:
    """Every row with ``lang_pred``, ``score`` (0 to 1), ``cross_entropy`` and ``rejected``.

    ``lang_pred`` is ``und``, with score 0 and rejected, for texts that are null or have no
    letter, and for all texts if no language was learned.  Ties go to the first language by
    name.  Rejected texts keep their best language.  Input columns of these names are replaced.
    """
    new = {"lang_pred": pa.string(), "score": pa.float64(), "cross_entropy": pa.float64(), "rejected": pa.bool_()}
    names = [c for c in docs.columns if c not in new]
    out = docs.select(*[F.col(f"`{c}`") for c in names])
    languages, mean, spread = models.languages, models.mean, models.spread

    def predict(rows, entropy, length, count):
        if languages:
            best = entropy.argmin(axis=1)
            least = entropy[np.arange(len(best)), best]
            weight = np.exp(np.maximum(-50, (least[:, None] - entropy) * np.minimum(length, 40)[:, None]))
            score = np.where(count > 0, 1 / weight.sum(axis=1), 0.0)
            limit = mean[best] + REJECT_AT * spread[best] * np.sqrt(1 + 100 / np.maximum(length, 1))
            lang = np.where(count > 0, np.array(languages, object)[best], UNKNOWN)
            rejected = (count == 0) | (least > limit)
        else:
            n = len(count)
            lang, score, least, rejected = [UNKNOWN] * n, np.zeros(n), np.zeros(n), np.ones(n, bool)
        values = (lang, score, least, rejected)
        return pa.RecordBatch.from_arrays([*rows, *(pa.array(v, t) for v, t in zip(values, new.values(), strict=True))], names=[*names, *new])

    schema = T.StructType([*out.schema.fields]).add("lang_pred", "string").add("score", "double").add("cross_entropy", "double").add("rejected", "boolean")
    return models.apply(out, text_col, predict, schema)


def held_out(id_col: Column) -> Column:
    """A fifth of all ids, by checksum, that take no part in training."""
    return F.crc32(id_col.cast("string")) % 5 == 0
