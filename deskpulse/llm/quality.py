"""Text quality scores by a factorisation machine over hashed words and text statistics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.labelled import held_out, labelled_sample, sigmoid
from deskpulse.llm.text_hashing import shingle_set, word_hashes

WORD_BUCKETS = 4096
BINS = 12
_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!", b"$%&*#", b"|", b".", b",", b"\n", b"<>{}[]=\\/_", b"@:",
            bytes(range(128, 256)))


def statistics(text: bytes) -> list[float]:
    """Numbers from 0 to 1 on a text's length, characters, words and repetition."""
    size, words, lines = max(1, len(text)), word_hashes(text), [x for x in text.split(b"\n") if x.strip()]
    n = max(1, len(words))
    return [min(1.0, np.log1p(size) / 14), min(1.0, np.log1p(n) / 12), min(1.0, size / n / 16),
            *[((size - len(text.translate(None, chars))) / size) ** 0.5 for chars in _CLASSES],
            len(np.unique(words)) / n, len(shingle_set(text, 3)) / n if len(words) else 0.0,
            len(set(lines)) / max(1, len(lines)), min(1.0, np.log1p(size / max(1, len(lines))) / 12),
            float(text[-1:] in (b".", b"!", b"?"))]


N_STATISTICS = len(statistics(b""))
N_FEATURES = WORD_BUCKETS + N_STATISTICS * (BINS + 1)


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values: hashed words of unit length together, and each statistic as its bin."""
    counts = np.bincount((word_hashes(text) % np.uint64(WORD_BUCKETS)).astype(np.int64), minlength=WORD_BUCKETS)
    words = np.flatnonzero(counts)
    values = np.log1p(counts[words])
    values /= np.sqrt((values**2).sum()) or 1.0
    bins = (np.array(statistics(text)) * BINS).astype(np.int64) + np.arange(N_STATISTICS) * (BINS + 1) + WORD_BUCKETS
    return np.concatenate([words, bins]), np.concatenate([values, np.full(N_STATISTICS, 0.5)])


@dataclass
class FactorisationMachine:
    """Bias, a weight per feature, and a short vector per feature whose products weigh the pairs."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, index: np.ndarray, value: np.ndarray) -> float:
        """Linear in the features: the pairs' sum is half of (square of sums - sum of squares)."""
        parts = self.factors[index] * value[:, None]
        pairs = 0.5 * (parts.sum(axis=0) ** 2 - (parts**2).sum(axis=0)).sum()
        return float(sigmoid(self.bias + self.weights[index] @ value + pairs))

    @classmethod
    def fitted(cls, rows: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, rank: int = 4, rounds: int = 12,
               batch: int = 128, rate: float = 0.05, decay: float = 2e-4) -> FactorisationMachine:
        """Adaptive gradient descent on the logistic loss, in an order that is the same each time."""
        rng = np.random.default_rng(0)
        share = np.clip(target.mean(), 0.01, 0.99)
        table = np.hstack([np.zeros((N_FEATURES, 1)), rng.normal(0, 0.02, (N_FEATURES, rank))])
        seen, bias = np.full_like(table, 1e-4), float(np.log(share / (1 - share)))
        for _ in range(rounds):
            order = rng.permutation(len(rows))
            for k in range(0, len(order), batch):
                own = order[k:k + batch]
                sizes = [len(rows[r][0]) for r in own]
                index, value = (np.concatenate([rows[r][part] for r in own]) for part in (0, 1))
                row, starts = np.repeat(np.arange(len(own)), sizes), np.cumsum([0, *sizes[:-1]])
                parts = table[index] * value[:, None]
                sums = np.add.reduceat(parts, starts)
                pairs = 0.5 * (sums[:, 1:] ** 2 - np.add.reduceat(parts[:, 1:] ** 2, starts)).sum(axis=1)
                off = (sigmoid(bias + sums[:, 0] + pairs) - target[own]) / len(own)
                slope = np.hstack([np.ones((len(index), 1)), sums[row, 1:] - parts[:, 1:]]) * (off[row] * value)[:, None]
                touched, where = np.unique(index, return_inverse=True)
                total = np.stack([np.bincount(where, slope[:, c]) for c in range(rank + 1)], axis=1) + decay * table[touched]
                seen[touched] += total**2
                table[touched] -= rate * total / np.sqrt(seen[touched])
                bias -= rate * off.sum()
        return cls(bias, table[:, 0].copy(), table[:, 1:].copy())


def _utf8(column: pa.Array) -> Iterator[bytes]:
    return (t.as_buffer().to_pybytes() if t.is_valid else b"" for t in column)


def fit_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = 8_000) -> FactorisationMachine:
    """Learn from at most ``sample_rows`` labelled documents outside the held-out fold.

    Without labels every text scores one half.
    """

    def prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t) for t in _utf8(batch["text"])]
            yield pa.RecordBatch.from_arrays([
                pa.array([i.astype(np.int32) for i, _ in found], pa.list_(pa.int32())),
                pa.array([v for _, v in found], pa.list_(pa.float64())), batch["label"]], ["index", "value", "label"])

    sample = labelled_sample(documents, labels, "quality", sample_rows)
    taught = (sample.mapInArrow(prepared, "index array<int>, value array<double>, label int")
              .orderBy(F.xxhash64("index", "value"), "label").toArrow())
    rows = [(i.values.to_numpy(), v.values.to_numpy()) for i, v in zip(taught["index"], taught["value"], strict=True)]
    if not rows:
        return FactorisationMachine(0.0, np.zeros(N_FEATURES), np.zeros((N_FEATURES, 1)))
    return FactorisationMachine.fitted(rows, taught["label"].to_numpy().astype(float))


def quality_score(model: FactorisationMachine) -> Callable[[str], Column]:
    """A column function that scores whole texts from 0 to 1; null texts count as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(*features(t)) for t in _utf8(texts)], pa.float64())

    return score


def classify_quality(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document, repeated rows included.

    Takes ``doc_id`` and ``text``, and ``doc_id`` and ``quality`` of ``labels``; other columns are ignored.
    """
    score = quality_score(fit_quality(documents, labels))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
