"""Stretches of a text in which the same words come again and again.

Suffixes of a text that begin alike form classes. Going from long common beginnings to short ones,
classes are united, each with its places in the text kept in order. Two places that
become neighbours in a class, and lie no further apart than their common beginning is long, show
a run whose period is their distance.
"""

from __future__ import annotations

from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RUN_DDL = "struct<start:bigint,length:bigint,period:bigint>"


def _repeats(ids: np.ndarray, length: int) -> bool:
    """Whether any ``length`` words may occur twice: false only if none do."""
    if len(ids) <= length:
        return False
    marks, size = ids.astype(np.uint64) + np.uint64(1), 1
    while size < length:
        step = min(size, length - size)
        marks = marks[:-step] * np.uint64(0x9E3779B97F4A7C15) + (marks[step:] ^ (marks[step:] >> np.uint64(29)))
        size += step
    marks.sort()
    return bool((marks[1:] == marks[:-1]).any())


def common_beginnings(ids: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the order of all suffixes that share ``least`` words or more, longest first.

    Ranks by 1, 2, 4, ... words are kept, so the shared length is put together from powers of two.
    """
    n, ranks, size = len(ids), [], 1
    rank = np.unique(ids, return_inverse=True)[1]
    while True:
        ranks.append(np.append(rank, -1).astype(np.int32))
        if rank.max() == n - 1 or size >= n:
            break
        later = np.zeros(n, dtype=np.int64)
        later[:n - size] = rank[size:] + 1
        rank = np.unique(rank * (n + 1) + later, return_inverse=True)[1]
        size *= 2
    order = np.argsort(rank)
    a, b = order[:-1], order[1:]
    shared = np.zeros(n - 1, dtype=np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        shared += (ranks[k][a + shared] == ranks[k][b + shared]) << k
    chosen = np.flatnonzero(shared >= least)
    chosen = chosen[np.argsort(-shared[chosen], kind="stable")]
    return a[chosen], b[chosen], shared[chosen]


def find_runs(ids: np.ndarray, min_length: int = 24, min_times: int = 3) -> list[tuple[int, int, int]]:
    """``start``, ``length`` and ``period`` of all runs, in order.

    A run can't be made longer and has no smaller period. It is at least ``min_length`` words
    and ``min_times`` periods long.
    """
    # A run of period q shares its words but for the first q with itself, q words on.
    least = min(max(min_length - q, (min_times - 1) * q) for q in range(1, min_length + 1))
    if not _repeats(ids, least):
        return []
    owner: dict[int, list[int]] = {}
    starts: dict[tuple[int, int], int] = {}
    for a, b, shared in zip(*(x.tolist() for x in common_beginnings(ids, least)), strict=True):
        large, small = owner.get(a) or [a], owner.get(b) or [b]
        if len(large) < len(small):
            large, small = small, large
        pairs, before = [], -1
        for k, x in enumerate(small):
            at = bisect(large, x)
            if at and large[at - 1] > before:
                pairs.append((large[at - 1], x))
            if at < len(large) and (k + 1 == len(small) or large[at] < small[k + 1]):
                pairs.append((x, large[at]))
            before = x
        for left, right in pairs:
            if right - left <= shared:
                run = (right - left, right + shared)
                starts[run] = min(starts.get(run, left), left)
        if small[0] > large[-1]:
            large += small
        elif len(small) == 1:
            large.insert(bisect(large, small[0]), small[0])
        else:
            large += small
            large.sort()
        owner[a] = owner[b] = large
        for x in small:
            owner[x] = large
    return sorted((start, end - start, period) for (period, end), start in starts.items()
                  if end - start >= max(min_length, min_times * period))


def periodic_runs(documents: DataFrame, min_length: int = 24, min_times: int = 3) -> DataFrame:
    """Runs of repeated words in each text, and the text with each run cut to its first period.

    Takes ``doc_id`` and ``text``; returns one row per row with ``doc_id``, ``runs`` (``start`` and
    ``length`` in words, ``period``), ``strongest``, the run with most periods (of equals the first, then
    that of the smallest period; null if there is none), and ``collapsed``, the kept words joined
    by spaces. Words are separated by white space of ASCII and compared exactly.

    Null and empty texts have no words and no runs. Repeated rows, and rows without ``doc_id``,
    count by themselves. Other columns are ignored. Texts are handled one by one, so the longest
    text, not their number, sets the memory that a task needs.
    """
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, strongest, texts = [], [], []
            for text in batch["text"]:
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                number = defaultdict(count().__next__)
                runs = find_runs(np.fromiter(map(number.__getitem__, words), dtype=np.int64, count=len(words)), min_length, min_times)
                if runs:
                    kept = np.ones(len(words), dtype=bool)
                    for start, length, period in runs:
                        kept[start + period:start + length] = False
                    words = [words[k] for k in np.flatnonzero(kept).tolist()]
                rows = [dict(zip(("start", "length", "period"), run, strict=True)) for run in runs]
                found.append(rows)
                strongest.append(max(rows, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found, pa.list_(RUN)), pa.array(strongest, RUN), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "strongest", "collapsed"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        scanned, f"doc_id {kind}, runs array<{_RUN_DDL}>, strongest {_RUN_DDL}, collapsed string")


def runs_digest(found: DataFrame) -> DataFrame:
    """The result of ``periodic_runs`` in numbers and digests, without its texts."""
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
                        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
