"""Text quality from a byte-level convolutional network in numpy.

Learned filters read overlapping windows at every third position of the whole document.  Their responses are
max-pooled over chunks of 504 bytes that overlap by half, a small layer judges each chunk,
and the average judgement of all chunks gives one probability.  Filters see local patterns
(symbols, tables, capitals); a chunk in which few filters respond repeats itself.

The network is trained on the driver, on a bounded sample of labelled texts.  Scoring runs in
the tasks that read the documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.llm.byte_text import slices, text_bytes

FILTERS, WIDTH, STRIDE, HIDDEN = 32, 6, 3, 16
#: Half a chunk.
BLOCK = 252
#: Labelled texts used for training.
TRAINING_TEXTS = 2_000
EPOCHS = 10
#: Blocks convolved at once, so that their responses stay in the processor's cache.
STEP = 64


class QualityNetwork:
    """Weights of the network, with forward and backward passes."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.weights = {
            "bytes": rng.normal(0, 0.3, (WIDTH, 256, FILTERS)),
            "bias": np.zeros(FILTERS),
            "hidden": rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN)),
            "hidden_bias": np.zeros(HIDDEN),
            "out": rng.normal(0, HIDDEN**-0.5, HIDDEN),
            "out_bias": np.zeros(1),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    @staticmethod
    def blocks(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The texts padded to whole blocks, so that no filter sees two texts, and each text's first block."""
        size = np.diff(ends)
        first = np.concatenate([[0], np.cumsum(-(-(size + WIDTH) // BLOCK))])
        out = np.zeros(first[-1] * BLOCK + WIDTH, np.uint8)
        out[np.arange(len(raw)) + np.repeat(first[:-1] * BLOCK - ends[:-1], size)] = raw
        return out, first

    def convolve(self, data: np.ndarray, places: bool) -> tuple[np.ndarray, np.ndarray | None]:
        """Strongest response of each filter in each block and, if asked for, where it is."""
        n = len(data) // BLOCK
        best = np.empty((n, FILTERS), np.float32)
        where = np.empty((n, FILTERS), np.int64) if places else None
        for a in range(0, n, STEP):
            b = min(n, a + STEP)
            total = self.weights["bytes"][0][data[a * BLOCK : b * BLOCK : STRIDE]]
            for k in range(1, WIDTH):
                total += self.weights["bytes"][k][data[a * BLOCK + k : b * BLOCK + k : STRIDE]]
            total = total.reshape(b - a, BLOCK // STRIDE, FILTERS)
            if places:
                where[a:b] = total.argmax(axis=1) * STRIDE + np.arange(a, b)[:, None] * BLOCK
            best[a:b] = total.max(axis=1)
        return best + self.weights["bias"], where

    def forward(self, raw: np.ndarray, ends: np.ndarray, places: bool = False) -> tuple[np.ndarray, dict]:
        """Logit of each text, and the intermediate values."""
        w = self.weights
        data, first = self.blocks(raw, ends)
        best, where = self.convolve(data, places)
        after = np.minimum(np.arange(1, len(best) + 1), len(best) - 1)
        after[first[1:] - 1] = first[1:] - 1  # a text's last chunk is its last block
        later = best[after] > best
        pooled = np.maximum(np.where(later, best[after], best), 0)
        hidden = np.maximum(pooled @ w["hidden"] + w["hidden_bias"], 0)
        mean = np.add.reduceat(hidden, first[:-1], axis=0) / np.diff(first)[:, None]
        if places:
            where = np.where(later, where[after], where)
        return mean @ w["out"] + w["out_bias"], {"data": data, "first": first, "where": where, "pooled": pooled, "hidden": hidden, "mean": mean}

    def gradients(self, state: dict, error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the loss, given its derivative by each text's logit."""
        w, size = self.weights, np.diff(state["first"])
        hidden = np.repeat(np.outer(error, w["out"]) / size[:, None], size, axis=0) * (state["hidden"] > 0)
        pooled = (hidden @ w["hidden"].T) * (state["pooled"] > 0)
        filters = np.zeros_like(w["bytes"])
        column = np.broadcast_to(np.arange(FILTERS), pooled.shape)
        for k in range(WIDTH):
            np.add.at(filters[k], (state["data"][state["where"] + k], column), pooled)
        return {
            "bytes": filters,
            "bias": pooled.sum(axis=0),
            "hidden": state["pooled"].T @ hidden,
            "hidden_bias": hidden.sum(axis=0),
            "out": error @ state["mean"],
            "out_bias": error.sum(keepdims=True),
        }

    def fit(self, texts: list[str], labels: list[int], epochs: int = EPOCHS, batch: int = 32, rate: float = 0.006) -> None:
        """Adam on the log loss, with both labels weighing the same."""
        rng = np.random.default_rng(1)
        raw, ends = text_bytes(pa.array(texts, pa.string()))
        truth = np.array(labels, np.float32)
        share = truth.mean() if len(truth) else 0.5
        if share in (0, 1) or not len(truth):  # one label only: its share is all there is to learn
            self.weights["out"][:] = 0
            self.weights["out_bias"][:] = np.clip(np.log((share + 1e-3) / (1 - share + 1e-3)), -5, 5)
            return
        weight = np.where(truth > 0, 0.5 / share, 0.5 / (1 - share))
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        t = 0
        for epoch in range(epochs):
            order = rng.permutation(len(truth))
            for a in range(0, len(order), batch):
                rows = order[a : a + batch]
                own = np.concatenate([raw[ends[i] : ends[i + 1]] for i in rows])
                logit, state = self.forward(own, np.concatenate([[0], np.cumsum(ends[rows + 1] - ends[rows])]), places=True)
                error = weight[rows] * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - truth[rows]) / len(rows)
                t += 1
                now = rate * (1 - epoch / epochs) * (1 - 0.999**t) ** 0.5 / (1 - 0.9**t)
                for k, g in self.gradients(state, error.astype(np.float32)).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    self.weights[k] -= now * mean[k] / (np.sqrt(square[k]) + 1e-8)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most: int = TRAINING_TEXTS) -> QualityNetwork:
    """A network fitted to the texts of at most ``most`` labelled rows, chosen by a hash of their ids."""
    known = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("label"))
    known = known.where("id is not null and label in (0, 1)").orderBy(F.xxhash64("id"), "label").limit(most)
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(known), "id").orderBy(F.xxhash64("id"), "label", "text").limit(most).collect()
    network = QualityNetwork()
    network.fit([r.text for r in rows], [r.label for r in rows])
    return network


def score_quality(docs: DataFrame, network: QualityNetwork, text_col: str = "text", into: str = "quality_score") -> DataFrame:
    """Every row with ``into``: the probability (0 to 1) that its whole text is of good quality.

    Null texts are scored as empty ones.  A column that has the name ``into`` is replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(network)
    names = [c for c in docs.columns if c != into]
    rows = docs.select(*[F.col(f"`{c}`") for c in names])

    def score(batches):
        for batch in batches:
            raw, ends = text_bytes(batch.column(text_col))
            for a, b in slices(ends):
                logit, _ = known.value.forward(raw[ends[a] : ends[b]], ends[a : b + 1] - ends[a])
                value = 1 / (1 + np.exp(-np.clip(logit.astype(float), -30, 30)))
                yield pa.RecordBatch.from_arrays([*(c[a:b] for c in batch.columns), pa.array(value)], names=[*names, into])

    return rows.mapInArrow(score, T.StructType([*rows.schema.fields, T.StructField(into, T.DoubleType())]))
