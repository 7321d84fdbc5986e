"""Corpus operators against plain definitions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from deskpulse.llm.chat_format import repair_conversations
from deskpulse.llm.fingerprints import combined, fingerprint_documents
from deskpulse.llm.mixing import mix_sources, mixed_documents
from deskpulse.llm.near_vectors import near_vectors
from deskpulse.llm.ngram_join import ngram_join
from deskpulse.llm.packing import pack_documents, plan_sequences
from deskpulse.llm.quality import classify_quality
from deskpulse.llm.secret_scan import DIGITS, find_secrets, redact, scan_secrets
from deskpulse.llm.text_hashing import shingle_set
from deskpulse.llm.toxicity import MARKS, classify_toxicity, distinct_rows
from deskpulse.llm.url_filter import judge_urls

WORDS = [f"w{k}" for k in range(300)]


def _documents(spark, rows):
    return spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, source string, block string, level int")


def _texts(seed=1, n=60):
    """Unrelated texts, near copies of them, exact copies, and odd ones."""
    rng = np.random.default_rng(seed)
    texts = []
    for _ in range(n):
        words = list(rng.choice(WORDS, rng.integers(5, 120)))
        texts += [" ".join(words), " ".join(words[:-1]), " ".join(["New", *words[1:]])]
    return [*texts, texts[0], texts[0].upper(), None, "", " \n ", "one", "One", "one two", "naïve   text"]


def _components(ids, links):
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_ngram_join_is_exact(spark, words, percent):
    texts = _texts()
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set())
    links = [(a, b) for a, b in combinations(range(len(sets)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = _components(range(len(sets)), links)
    docs = _documents(spark, [(k, t, "s") for k, t in enumerate(texts)] + [(None, "no id", "s"), (0, texts[0], "s")])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join(docs, words, percent, max_block=20).collect()}
    assert got == {k: (len(s), expected[k]) for k, s in enumerate(sets)}


def test_near_vectors_count_every_link(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(6, 16))
    rows = [(k, [float(x) for x in base[k % 6] + rng.normal(size=16) * 0.03], k % 2) for k in range(120)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, rows[0][1], None), (905, [], 1)]
    frame = spark.createDataFrame([*rows, *odd, rows[3]], "vec_id long, embedding array<float>, label int")
    x = np.array([r[1] for r in rows], dtype=np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = [(a, b) for a, b in combinations(range(120), 2) if rows[a][2] == rows[b][2] and x[a] @ x[b] >= 0.93]
    groups = _components(range(120), links)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(frame, max_block=7).collect()}
    assert got == {**{k: (sum(k in p for p in links), groups[k], groups[k] == k) for k in range(120)},
                   **{r[0]: (0, r[0], True) for r in odd}}


def test_mix_meets_its_targets_to_the_word(spark):
    rows = [(k, "word " * (k % 7), ["a", "b", "c", None][k % 4 if k % 3 else 0]) for k in range(200)] + [(300, None, "d")]
    mix = mix_sources(_documents(spark, rows)).toPandas()
    sums = mix.fillna({"source": "~"}).groupby("source").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert len(mix) == len(rows) and (mix.taken <= 3 * mix["size"]).all()
    assert sums.target.sum() == pytest.approx(sums["size"].sum()) and (sums.target <= 3 * sums["size"] + 1e-6).all()
    assert ((sums.taken - sums.target).abs() <= 0.5).all()
    mixed = mixed_documents(_documents(spark, rows)).agg(F.sum(F.regexp_count("text", F.lit(r"\S+")))).first()[0]
    assert mixed == mix.taken.sum()


def test_rows_that_share_or_lack_an_id_are_kept_once_and_mixed_to_the_word(spark):
    # Made-up texts: three repeated rows, two texts under one id, copies and other texts without an id.
    text = [" ".join(f"t{k}w{n}" for n in range(10 + k)) for k in range(8)]
    rows = [(1, text[0])] * 3 + [(2, text[1]), (2, text[2]), (None, text[3]), (None, text[3]), (None, text[4]),
                                 (None, text[1]), (7, text[5]), (4, text[5]), (None, None), (9, text[6])]
    docs = _documents(spark, [(*row, "a") for row in rows])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    found = [(r.doc_id, r.text) for r in kept.collect()]
    assert sorted(found, key=str) == sorted([(1, text[0]), (2, text[1]), (2, text[2]), (None, text[3]), (None, text[4]),
                                             (4, text[5]), (None, None), (9, text[6])], key=str)
    for documents in (docs, kept):
        texts = sorted(r.text for r in documents.collect() if r.text)
        assert sorted(r.text for r in corpus_pipeline.mix(spark, documents, "").collect()) == texts
    half = mixed_documents(docs, share=0.5).agg(F.sum(F.regexp_count("text", F.lit(r"\S+")))).first()[0]
    assert abs(half - sum(len((row[1] or "").split()) for row in rows) / 2) <= 0.5


def test_packing_keeps_every_token_once(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    texts = _texts(3, 20) + ["long " * 300, "It's <|endoftext|> \x01 odd", "<|ENDOFTEXT|> a<|endoftext|>b"]
    tokenizer = Tokenizer.from_file(vocabulary)
    packed = pack_documents(_documents(spark, [(k, t, "s") for k, t in enumerate(texts)]), vocabulary, 128).toPandas()
    for k, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = packed[packed.doc_id == k].sort_values("piece")
        assert own.start.tolist() == list(range(0, len(ids), 128)) and own.length.sum() == len(ids)
        assert own.ids_crc32.tolist() == [crc32(np.array(ids[s:s + 128], dtype="<u4").tobytes()) for s in own.start]
    ordered = packed.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert ordered.length.sum().max() <= 128
    assert (ordered.length.cumsum() - packed.length == packed.offset).all()


def test_two_smaller_pieces_replace_one_that_leaves_a_gap():
    assert plan_sequences({6: 1, 3: 1, 2: 2}, 10) == [(1, [6, 2, 2]), (1, [3])]


def test_url_rules(spark):
    pages = spark.createDataFrame([(1, "http://A.Example.NET/en/x?q"), (2, "https://example.net/de/"), (3, "http://notnet/"), (4, None),
                                   (5, "example.net/en/"), (6, "http://x.net"), (1, "http://A.Example.NET/en/x?q")], "page_id int, url string")
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow")], "host string, path string, verdict string")
    got = sorted((r.page_id, r.host, r.path, r.rule or "", r.verdict) for r in judge_urls(pages, rules).collect())
    assert got == [(1, "a.example.net", "/en/x", "example.net/en/", "allow")] * 2 + [
        (2, "example.net", "/de/", "net/", "block"), (3, "notnet", "/", "", "allow"), (4, "", "", "", "allow"),
        (5, "", "", "", "allow"), (6, "x.net", "", "", "allow")]


def test_secrets_are_found_and_removed(spark):
    # All credentials here are made up for the test.
    body, number, check = "a1B2" * 7 + "zz", crc32(("a1B2" * 7 + "zz").encode()), ""
    for _ in range(6):
        number, digit = divmod(number, 62)
        check = DIGITS[digit] + check
    text = f"é Token = 'abcd1234' token: short AKIA{'Z' * 12} ghp_{body}{check} ghp_{body}000000 {'0f' * 16}"
    spans = find_secrets(text)
    assert [(kind, text[a:b]) for a, b, kind in spans] == [
        ("assign", "Token = 'abcd1234"), ("access", "AKIA" + "Z" * 12), ("token", f"ghp_{body}{check}"), ("hex", "0f" * 16)]
    assert find_secrets(redact(text, spans)) == []
    rows = scan_secrets(_documents(spark, [(1, text, "s"), (2, None, "s"), (3, "", "s")])).collect()
    assert [len(r.secrets) for r in sorted(rows, key=lambda r: r.doc_id)] == [4, 0, 0]


def test_fingerprints(spark):
    texts = _texts(5, 12)
    docs = _documents(spark, [(k, t, "s") for k, t in enumerate(texts)])
    rows = {r.doc_id: r for r in fingerprint_documents(docs).collect()}
    for k, text in enumerate(texts):
        text, after = text or "", texts[(k + 1) % len(texts)] or ""
        half = len(text) // 2
        assert rows[k].edited_sha256 == hashlib.sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest()
    same = {(t or ""): set() for t in texts}
    for k, text in enumerate(texts):
        same[text or ""].add(rows[k].fingerprint)
    assert all(len(marks) == 1 for marks in same.values()) and len(set.union(*same.values())) == len(same)


def test_fingerprints_ignore_the_order_of_paragraphs_and_follow_edits(spark):
    parts = ["one two three four", "five six", "seven"]
    texts = ["\n\n".join(parts), "\n\n".join(parts[::-1]), "\n\n".join(parts[:2]), "\n\nseven", "one two three five"]
    marks = {r.doc_id: r.fingerprint for r in fingerprint_documents(_documents(spark, [(k, t, "s") for k, t in enumerate(texts)])).collect()}
    assert marks[0] == marks[1] != marks[2]
    after = spark.createDataFrame([(marks[2], marks[3], marks[0])], "a string, b string, c string").select(
        combined(F.col("a"), F.col("b")), combined(F.col("c"), F.col("b"), -1)).first()
    assert tuple(after) == (marks[0], marks[2])


def test_stages_keep_columns_with_any_name(spark):
    names = ["size", "part", "epochs", "_copy", "_row", "taken", "secrets", "clean_text", "_text", "component_id", "document", "label", "a.b"]
    # The credential is made up for the test.
    texts = ["password=abcd1234 and more", None, "", "w " * 100_000, " ".join(f"u{k}" for k in range(30)), "short text"]
    docs = spark.createDataFrame([(k, t, "s", len(t or ""), *[f"{n}{k}" for n in names]) for k, t in enumerate(texts)],
                                 ", ".join(["doc_id long, text string, source string, n_chars long", *[f"`{n}` string" for n in names]]))
    labels = f"{tempfile.mkdtemp()}"
    spark.createDataFrame([(k, 0, 0) for k in range(6)], "doc_id long, quality int, toxic int").write.parquet(f"{labels}/labels.parquet")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_near_duplicates, corpus_pipeline.remove_secrets, corpus_pipeline.mix):
        out = stage(spark, docs, labels)
        assert out.columns == docs.columns
        rows = out.collect()
        # The mix takes nothing of texts without words.
        assert {r.doc_id for r in rows} == ({0, 3, 4, 5} if stage is corpus_pipeline.mix else set(range(6)))
        assert all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)
        assert all(len(r.text or "") == r.n_chars for r in rows)
        assert ("abcd1234" in [r.text for r in rows if r.doc_id == 0][0]) == (stage is not corpus_pipeline.remove_secrets)


def test_conversations_become_legal(spark):
    # Made-up turns: a reply first, two user turns in a row, an unknown role, and none at the end.
    turns = [(1, 0, "assistant", "a"), (1, 1, "user", "b"), (1, 2, "user", "c"), (1, 3, "assistant", None),
             (2, 0, "system", "s"), (2, 1, None, "x"), (2, 2000, "assistant", "y"), (None, 0, "user", "z"), (3, None, "user", "q")]
    rows = repair_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).toPandas()
    assert len(rows) == 8
    for _, text in rows.sort_values(["conv_id", "position"]).groupby("conv_id").rendered.sum().items():
        roles = re.findall(r"<\|(system|user|assistant)\|>", text)
        assert re.fullmatch("s?(ua)+", "".join(r[0] for r in roles)) and text.count("<|end|>") == len(roles)


def test_equal_vectors_are_compared_once_and_all_counted(spark):
    base, near, far = [1.0, 2.0, 3.0, 4.0], [1.0, 2.0, 3.0, 4.1], [4.0, -3.0, 2.0, -1.0]
    rows = ([(k, base, 1) for k in range(3000)] + [(k, near, 1) for k in range(3000, 3003)]
            + [(k, base, 2) for k in range(4000, 4005)] + [(5000, far, 1)])
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), max_block=100)
    groups = found.groupBy("component_id", "n_links").count().collect()
    assert sorted(map(tuple, groups)) == [(0, 3002, 3003), (4000, 4, 5), (5000, 0, 1)]


def test_long_conversations_keep_all_turns_in_order(spark):
    # Made-up turns: 5,000 legal ones, and 300 without a number behind them.
    turns = [(1, k, ("user", "assistant")[k % 2], f"t{k}") for k in range(5000)] + [(1, None, "user", f"u{k}") for k in range(300)]
    rows = repair_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).toPandas().sort_values("position")
    assert rows.position.tolist() == list(range(1, 5301))
    assert rows.turn[:5000].tolist() == list(range(5000)) and set(rows.action[:5000]) == {"keep"}
    # Cheapest: 298 merges and one user turn made the closing reply.
    assert rows.action.map({"keep": 0, "merge": 1, "relabel": 2, "merge and relabel": 3}).sum() + 3 * rows.inserted.sum() == 300


def test_classifiers_on_held_out_documents(spark, sf_dir):
    tables = [spark.read.parquet(os.path.join(os.path.dirname(sf_dir), "sf0.1", f"{name}.parquet")) for name in ("documents", "labels")]
    for classify, label, least in ((classify_toxicity, "toxic", 0.9), (classify_quality, "quality", 0.95)):
        found = classify(*tables).filter("held_out").join(tables[1], "doc_id").toPandas().sort_values("score")
        rank, truth = found.score.rank(), found[label] == 1
        area = (rank[truth].sum() - truth.sum() * (truth.sum() + 1) / 2) / (truth.sum() * (~truth).sum())
        assert area >= least
        assert found.score.between(0, 1).all()


def test_empty_tables(spark):
    none = _documents(spark, [(1, "x", "s")]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for frame in (ngram_join(none), mix_sources(none), fingerprint_documents(none), scan_secrets(none),
                  classify_toxicity(none, labels), classify_quality(none, labels),
                  pack_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))):
        assert frame.count() == 0


def test_near_copies_teach_once_but_texts_with_a_common_line_all_do():
    line = "this page is part of the archive and may be shared with anyone who asks for it"
    texts = [" ".join(f"w{k}x{n}" for n in range(60)) + " " + line for k in range(40)]
    copy = texts[3].replace("w3x7", "changed")
    marks = [shingle_set(t.encode(), 5)[:MARKS].tolist() for t in [*texts, copy, "", ""]]
    assert distinct_rows(marks).tolist() == [*range(40), 41, 42]
    assert distinct_rows([]).tolist() == []
