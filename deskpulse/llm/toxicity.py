"""Toxicity scores by weak supervision: many voters, a generative label model, a linear classifier."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.labelled import held_out, labelled_sample, sigmoid
from deskpulse.llm.text_hashing import mix, shingle_set, word_hashes

#: English insults of one voter; all other word lists are learned.
INSULTS = ("clown", "disgusting", "dumb", "freak", "idiot", "imbecile", "loser", "moron", "pathetic", "pig", "scum",
           "stupid", "trash", "ugly", "vermin", "worthless")
LEXICON_VOTERS = 8
#: Shingle hashes by which copies among the labelled texts are known.
MARKS = 16
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def terms(text: bytes, stem: int = 5) -> np.ndarray:
    """Distinct hashes of a text's words and of their first ``stem`` bytes; only letters count."""
    letters = text.translate(_LETTERS)
    return np.unique(np.concatenate([word_hashes(letters), mix(word_hashes(letters, stem) + np.uint64(stem))]))


def distinct_rows(marks: list[list[int]]) -> np.ndarray:
    """Rows of which no earlier kept one has half of their marks, so that near copies count once.

    The marks of a text are its smallest shingle hashes, so two texts share about as large a part of them
    as of all their shingles. A line that different texts have in common doesn't make them copies.
    """
    holders: dict[int, list[int]] = defaultdict(list)
    keep = []
    for row, own in enumerate(marks):
        shared = Counter(chain.from_iterable(holders[mark] for mark in own if mark in holders))
        if shared and 2 * max(shared.values()) >= len(own):
            continue
        keep.append(row)
        for mark in own:
            holders[mark].append(row)
    return np.array(keep, dtype=np.int64)


def telling_terms(documents: list[np.ndarray], weight: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` terms that set toxic documents apart, strongest first.

    ``weight`` is each document's probability to be toxic. A term's strength is the
    log-likelihood ratio of its toxic and other documents against their shares in the
    whole; chance alone gives no term more than the logarithm of the number of terms.
    """
    if not sum(map(len, documents)):
        return np.zeros(0, dtype=np.uint64)
    found, which = np.unique(np.concatenate(documents), return_inverse=True)
    toxic, total = np.bincount(which, np.repeat(weight, [len(d) for d in documents])), np.bincount(which)
    share, clean = np.clip(weight.mean(), 1e-6, 1 - 1e-6), np.maximum(total - toxic, 1e-9)
    strength = toxic * np.log(np.maximum(toxic, 1e-9) / total / share) + clean * np.log(clean / total / (1 - share))
    use = np.flatnonzero((strength > np.log(len(found))) & (toxic > share * total))
    return found[use[np.argsort(-strength[use], kind="stable")][:most]]


def pattern_votes(text: bytes) -> tuple[int, int]:
    """1 for shouting and for strewn symbols, else 0."""
    sample = max(1, len(text))
    upper = len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    marks = len(text) - len(text.translate(None, b"!$%&*#"))
    return int(2 * upper > sample), int(10 * marks > sample)


@dataclass
class Voters:
    """Word lists dealt to voters, and the patterns that others look for."""

    lexicon: np.ndarray
    insults: np.ndarray

    @classmethod
    def learned(cls, documents: list[np.ndarray], labels: np.ndarray, most: int = 400) -> Voters:
        return cls(np.sort(telling_terms(documents, labels, most)), np.sort(word_hashes(" ".join(INSULTS).encode())))

    def votes(self, patterns: tuple[int, int], found: np.ndarray) -> tuple[int, ...]:
        """1 for toxic, -1 for clean, 0 for no opinion, from each voter.

        The lexicon voters each know a part of the learned terms. The others look at how many
        of these occur and at the fixed insults; ``patterns`` are the votes on the text's looks.
        """
        hits = found[np.isin(found, self.lexicon, assume_unique=True)]
        own = np.bincount((hits % np.uint64(LEXICON_VOTERS)).astype(np.int64), minlength=LEXICON_VOTERS)
        return (*np.minimum(own, 1).tolist(), 1 if len(hits) >= 3 else -1 if not len(hits) else 0,
                -1 if own[::2].sum() == 0 else 0, -1 if own[1::2].sum() == 0 else 0,
                int(np.isin(self.insults, found).any()), *patterns)


@dataclass
class LabelModel:
    """Vote probabilities per class, from which the votes of a document give its posterior."""

    prior: float
    table: np.ndarray  # class, voter, vote + 1
    trust: np.ndarray  # per voter: below 1 where others vote alike within a class

    @classmethod
    def fitted(cls, votes: np.ndarray, counts: np.ndarray, start_votes: np.ndarray, start_labels: np.ndarray,
               rounds: int = 25) -> LabelModel:
        """Expectation maximisation over the distinct vote patterns of a corpus.

        It starts from the voters' accuracies on labelled documents. After each round the
        voters' correlations within the classes are estimated; a group of voters that
        repeat each other is trusted like fewer.
        """
        model = cls._counted(start_votes, start_labels.astype(float), np.ones(len(start_votes)), start_labels.mean())
        for _ in range(rounds):
            model = cls._counted(votes, model.posterior(votes), counts)
        return model

    @classmethod
    def _counted(cls, votes, toxic, counts, prior=None) -> LabelModel:
        table, repeat = np.zeros((2, votes.shape[1], 3)), np.zeros(votes.shape[1])
        for label, weight in enumerate(((1 - toxic) * counts, toxic * counts)):
            total = max(weight.sum(), 1e-9)
            for vote in (-1, 0, 1):
                table[label, :, vote + 1] = ((votes == vote) * weight[:, None]).sum(axis=0) + 0.1
            table[label] /= table[label].sum(axis=1, keepdims=True)
            centred = votes - (votes * weight[:, None]).sum(axis=0) / total
            spread = (centred * weight[:, None]).T @ centred / total
            scale = np.sqrt(np.diag(spread)) + 1e-6
            alike = np.clip(spread / scale[:, None] / scale, 0, 1)
            np.fill_diagonal(alike, 0)
            repeat += alike.sum(axis=1) / 2
        return cls(float(np.clip(prior if prior is not None else (toxic * counts).sum() / counts.sum(), 1e-4, 0.5)),
                   table, 1 / (1 + repeat))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        odds = np.log(self.table[1]) - np.log(self.table[0])
        said = odds[np.arange(votes.shape[1]), votes + 1]
        return sigmoid(np.log(self.prior / (1 - self.prior)) + (said * self.trust).sum(axis=1))


@dataclass
class LinearClassifier:
    """Logistic regression on which of the chosen terms a text holds."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fitted(cls, documents: list[np.ndarray], target: np.ndarray, most: int = 2000, rounds: int = 400) -> LinearClassifier:
        chosen = np.sort(telling_terms(documents, target, most))
        held = [np.flatnonzero(np.isin(chosen, d, assume_unique=True)) for d in documents]
        rows, cols = np.repeat(np.arange(len(held)), [len(h) for h in held]), np.concatenate([*held, np.zeros(0, np.int64)]).astype(np.int64)
        weights, bias, seen, seen_bias = np.zeros(len(chosen)), -2.0, np.full(len(chosen), 1e-6), 1e-6
        for _ in range(rounds):
            off = sigmoid(bias + np.bincount(rows, weights[cols], len(held))) - target
            slope = np.bincount(cols, off[rows], len(chosen)) + 0.05 * weights
            seen, seen_bias = seen + slope**2, seen_bias + off.sum() ** 2
            weights, bias = weights - 0.3 * slope / np.sqrt(seen), bias - 0.3 * off.sum() / np.sqrt(seen_bias)
        return cls(chosen, weights, float(bias))

    def score(self, found: np.ndarray) -> float:
        return float(sigmoid(self.bias + self.weights[np.isin(self.terms, found, assume_unique=True)].sum()))


def _utf8(column: pa.Array) -> Iterator[bytes]:
    return (t.as_buffer().to_pybytes() if t.is_valid else b"" for t in column)


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = 8_000) -> LinearClassifier:
    """Learn the classifier; without any toxic label it finds every text clean.

    At most ``sample_rows`` labelled documents outside the held-out fold teach the voters their
    words; of near copies among them, one counts. The label model is fitted to the votes on all documents, counted by pattern. The
    classifier learns the posteriors of the sample, not its labels.
    """
    sample = labelled_sample(documents, labels, "toxic", sample_rows)

    def prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(_utf8(batch["text"]))
            marks = [shingle_set(t, 5)[:MARKS].astype(np.int64).tolist() for t in texts]
            yield pa.RecordBatch.from_arrays([pa.array([terms(t).tobytes() for t in texts], pa.binary()),
                                              pa.array(marks, pa.list_(pa.int64())), pa.array(map(pattern_votes, texts), pa.list_(pa.int64())),
                                              batch["label"]], ["terms", "marks", "patterns", "label"])

    taught = sample.mapInArrow(prepared, "terms binary, marks array<long>, patterns array<long>, label int").orderBy(F.xxhash64("terms")).toArrow()
    found = [np.frombuffer(t.as_buffer(), dtype=np.uint64) for t in taught["terms"]]
    target = taught["label"].to_numpy().astype(float)
    single = distinct_rows(taught["marks"].to_pylist())
    patterns = [taught["patterns"][int(k)].as_py() for k in single]
    found, target = [found[k] for k in single], target[single] if len(single) else np.zeros(0)
    if not target.sum():
        return LinearClassifier(np.zeros(0, dtype=np.uint64), np.zeros(0), -5.0)
    voters = Voters.learned(found, target)

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = np.array([voters.votes(pattern_votes(t), terms(t)) for t in _utf8(batch["text"])], dtype=np.int64)
            patterns, counts = np.unique(votes, axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(patterns.tolist(), pa.list_(pa.int32())), pa.array(counts)], ["votes", "n"])

    counted = (documents.select("text").mapInArrow(voted, "votes array<int>, n long")
               .groupBy("votes").agg(F.sum("n").alias("n")).orderBy("votes").toPandas())
    own = np.array([voters.votes(p, f) for p, f in zip(patterns, found, strict=True)])
    model = LabelModel.fitted(np.array(counted["votes"].tolist()), counted["n"].to_numpy(float), own, target)
    return LinearClassifier.fitted(found, model.posterior(own))


def toxicity_score(model: LinearClassifier) -> Callable[[str], Column]:
    """A column function that scores whole texts from 0 to 1; null texts count as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(terms(t)) for t in _utf8(texts)], pa.float64())

    return score


def classify_toxicity(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document, repeated rows included.

    Takes ``doc_id`` and ``text``, and ``doc_id`` and ``toxic`` of ``labels``; other columns are ignored.
    """
    score = toxicity_score(fit_toxicity(documents, labels))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
