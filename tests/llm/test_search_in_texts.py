"""Benchmark words, periodic runs and whitening against plain definitions on made-up rows."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest

from deskpulse.llm.decontamination import find_benchmark_words
from deskpulse.llm.periodic_runs import find_runs, periodic_runs, runs_digest
from deskpulse.llm.whitening import whiten

LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return LETTERS.findall((text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)))


def plain_overlap(documents, items, window=10):
    windows = {}
    for item, text in items:
        found = words(text)
        length = min(window, len(found))
        for k in range(len(found) - length + 1 if found else 0):
            windows.setdefault(tuple(found[k:k + length]), set()).add(item)
    out = []
    for doc_id, text in documents:
        found, hit, named = words(text), set(), set()
        for length in range(1, window + 1):
            for k in range(len(found) - length + 1):
                if tuple(found[k:k + length]) in windows:
                    hit |= set(range(k, k + length))
                    named |= windows[tuple(found[k:k + length])]
        out.append((doc_id, len(found), len(hit), sorted(str(i) for i in named if i is not None)))
    return sorted(set(map(repr, out)))


def test_benchmark_words_equal_a_plain_search(spark):
    rng = random.Random(5)
    text = lambda n, letters: " ".join(rng.choice(letters) for _ in range(n))
    items = [(k or None, text(n, ascii_lowercase)) for k, n in enumerate((12, 0, 1, 2, 3, 5, 9, 10, 11, 40))]
    items += [(3, None), (4, "a " * 15), (5, "É b c d e f g h i j"), (5, "z")]
    documents = [(k % 9 or None, f"{text(rng.randint(0, 50), ascii_lowercase[:1 + k % 26])} {(items[k % 14][1] or '').upper()}. x")
                 for k in range(45)]
    documents += [(1, None), (2, ""), (2, ""), (3, "é b c d e f g h i j"), (50, text(30_000, "abc") + " " + items[9][1])]
    found = find_benchmark_words(spark.createDataFrame([(*row, 1, 2) for row in documents], "doc_id long, text string, mark long, n_hit long"),
                                 spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted({repr((r.doc_id, r.n_words, r.n_hit, r["items"])) for r in found}) == plain_overlap(documents, items)


def test_no_benchmark_and_no_documents(spark):
    documents = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert {(r.doc_id, r.n_words, r.n_hit) for r in find_benchmark_words(documents, nothing).collect()} == {(1, 2, 0), (None, 0, 0)}
    assert find_benchmark_words(documents.limit(0), nothing).count() == 0


def plain_runs(ids, min_length, min_times):
    out, n = [], len(ids)
    for period in range(1, n // min_times + 1):
        start = None
        for k in range(n - period + 1):
            same = k < n - period and ids[k] == ids[k + period]
            if same and start is None:
                start = k
            elif not same and start is not None:
                run = ids[start:k + period]
                smaller = any(run[p:] == run[:-p] for p in range(1, period))
                if len(run) >= max(min_length, min_times * period) and not smaller:
                    out.append((start, len(run), period))
                start = None
    return sorted(out)


@pytest.mark.parametrize("min_length, min_times", [(24, 3), (5, 2)])
def test_runs_equal_a_plain_search(min_length, min_times):
    rng = random.Random(7)
    for _ in range(400):
        n = rng.randint(1, 90)
        ids = [rng.randrange(rng.choice([1, 2, 40])) for _ in range(n)]
        for _ in range(rng.randint(0, 3)):
            start, period = rng.randrange(n), rng.randint(1, 15)
            for k in range(start + period, min(n, start + period * rng.randint(3, 8))):
                ids[k] = ids[k - period]
        assert find_runs(np.array(ids), min_length, min_times) == plain_runs(ids, min_length, min_times)


def test_runs_of_odd_texts(spark):
    rows = [(1, "x " + "a b " * 12 + "y"), (1, "A a " * 3), (2, None), (None, ""), (3, "w " * 200_000), (3, "w " * 200_000)]
    found = periodic_runs(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, runs int"))
    got = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()))
    assert got == [(0, [], ""), (1, [], "A a A a A a"), (1, [(1, 24, 2)], "x a b y"), (2, [], ""),
                   (3, [(0, 200_000, 1)], "w"), (3, [(0, 200_000, 1)], "w")]
    numbers = {r.doc_id: r for r in runs_digest(found).collect()}
    assert (numbers[3].exponent_milli, numbers[3].n_runs, numbers[2].start) == (200_000_000, 1, None)
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def whitened(spark, rows):
    return whiten(spark.createDataFrame(rows, "vec_id long, embedding array<long>")).collect()


def test_whitening_equals_an_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    x = np.floor(rng.standard_normal((300, 40)) @ rng.standard_normal((40, 40)) * 20).astype(int) + 1_000_000
    found = whitened(spark, [(k, row.tolist()) for k, row in enumerate(x)] + [(900, None), (901, [None] * 40), (902, [1, 2])])
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1][:32], vectors[:, ::-1][:, :32]
    got = np.zeros((300, 32))
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.deviation == sum((300 * int(v) - int(s))**2 for v, s in zip(x[r.vec_id], x.sum(axis=0))) if r.component == 1 else True
    plain = centred @ vectors / np.sqrt(values)
    assert np.allclose(got * np.sign((got * plain).sum(axis=0)), plain, atol=1e-9)
    assert found[0].identity_error < 1e-9 and found[0].n == 300


def test_directions_of_equal_spread_and_none(spark):
    axes = [(k, [(k == 2 * a) - (k == 2 * a + 1) for a in range(4)] + [7]) for k in range(8)]
    found = whitened(spark, [(k, [int(v) for v in row]) for k, row in axes])
    assert {r.component for r in found} == {1, 2, 3, 4}
    assert all(abs(r.explained - 0.25) < 1e-12 and r.identity_error < 1e-12 for r in found)
    assert whitened(spark, [(1, [5, 6])] * 3) == [] and whitened(spark, []) == [] and whitened(spark, [(1, None)]) == []
