"""Themes of descriptions: made-up tickets about three topics, with repeats and odd texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from deskpulse.models import text_themes
from deskpulse.operators.text import document_terms, tfidf, word_ngrams

TOPICS = (("disk", "full", "volume", "storage", "quota", "backup"), ("login", "password", "locked", "account", "expired", "user"),
          ("printer", "paper", "toner", "tray", "jam", "driver"))


def test_planted_topics_are_found_by_all_kinds_of_terms(spark):
    pick = random.Random(4)
    rows = [(f"INC{k:03}", " ".join(pick.sample(TOPICS[k % 3], 4))) for k in range(90)]
    odd = [("INC900", rows[0][1].upper()), ("INC901", None), ("INC902", " 12 "), ("INC903", "zyxwv")]
    clean = spark.createDataFrame(rows + odd, "ticket_id string, description string")
    scores, best = text_themes.compare_groupings(clean, text_themes.TERM_KINDS, ks=(3,))
    assert scores.count() == 3 and scores.filter("chosen").count() == 1
    found = {r.ticket_id: r.cluster for r in text_themes.ticket_themes(clean, best).collect()}
    assert set(found) == {r[0] for r in rows} | {"INC900", "INC903"} and found["INC900"] == found["INC000"]
    themes = [{found[ticket] for ticket, _ in rows[topic::3]} for topic in range(3)]
    assert all(len(theme) == 1 for theme in themes) and len(set.union(*themes)) == 3
    summary = text_themes.cluster_themes(best).collect()
    assert sum(r["size"] for r in summary) == 92 and all(r["exemplar_text"] for r in summary)


def test_all_kinds_of_terms_compete_unless_some_are_named(spark):
    pick = random.Random(5)
    rows = [(f"INC{k:03}", " ".join(pick.sample(TOPICS[k % 3], 3))) for k in range(30)]
    scores, best = text_themes.compare_groupings(spark.createDataFrame(rows, "ticket_id string, description string"), ks=(3,))
    assert {r.terms for r in scores.collect()} == set(text_themes.TERM_KINDS)
    assert scores.filter("chosen").first().terms == best.kind


def test_every_term_of_two_tickets_has_a_weight(spark):
    docs = spark.createDataFrame([(k, f"common term{k // 2}") for k in range(80000)], "doc_id long, clean_text string")
    weights, vocabulary = tfidf(docs, ngram=(1, 1))
    assert vocabulary.count() == 40000 and weights.count() == 80000
    assert vocabulary.agg({"term_index": "max"}).first()[0] == 39999


def test_further_tickets_get_the_published_themes(spark):
    pick = random.Random(6)
    rows = [(f"INC{k:03}", " ".join(pick.sample(TOPICS[k % 3], 4))) for k in range(60)]
    _, best = text_themes.compare_groupings(spark.createDataFrame(rows, "ticket_id string, description string"), ks=(3,))
    texts, centres = text_themes.text_labels(best), text_themes.theme_centres(best)
    known = {r.ticket_id: r.cluster for r in text_themes.assign_themes(
        spark.createDataFrame(rows, "ticket_id string, description string"), texts, centres).collect()}
    assert known == {r.ticket_id: r.cluster for r in text_themes.ticket_themes(
        spark.createDataFrame(rows, "ticket_id string, description string"), best).collect()}
    fresh = [("A", "Quota disk nowhere"), ("B", "toner jam jam"), ("C", "expired ACCOUNT user gone"), ("D", " "), ("E", None), ("F", "zyxwv")]
    found = {r.ticket_id: r.cluster for r in text_themes.assign_themes(
        spark.createDataFrame(fresh, "ticket_id string, description string"), texts, centres).collect()}
    assert (found["A"], found["B"], found["C"]) == (known["INC000"], known["INC002"], known["INC001"])
    assert set(found) == {"A", "B", "C", "F"}


def test_ngrams_split_a_text_once(spark):
    grams = word_ngrams(F.split("t", " "), 1, 3)
    assert str(grams).count("split(") == 1
    found = spark.createDataFrame([("a b c",), ("a",)], "t string").select(grams.alias("g")).collect()
    assert [r["g"] for r in found] == [["a", "b", "c", "a b", "b c", "a b c"], ["a"]]


def test_equal_descriptions_are_cleaned_once(spark):
    rows = [("T3", "Disco cheio"), ("T2", "Disco cheio"), ("T1", "DISCO  cheio!"), ("T4", None), ("T5", "de 12"), ("T6", "Fila parada")]
    tickets = spark.createDataFrame(rows, "ticket_id string, description string")
    texts = text_themes.distinct_texts(tickets)
    assert sorted(texts.select("clean_text", "doc_id", "copies").collect()) == [("disco cheio", "T1", 3), ("fila parada", "T6", 1)]
    plan = texts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_join(") == 1
    found = text_themes.with_texts(tickets, texts.select("clean_text", "copies"))
    assert sorted(found.select("ticket_id", "description", "copies").collect()) == [
        ("T1", "DISCO  cheio!", 3), ("T2", "Disco cheio", 3), ("T3", "Disco cheio", 3), ("T6", "Fila parada", 1)]


def test_all_groupings_share_one_set_of_cleaned_texts(spark, monkeypatch):
    pick = random.Random(7)
    rows = [(f"INC{k:03}", " ".join(pick.sample(TOPICS[k % 3], 3))) for k in range(30)]
    cleaned, distinct_texts = [], text_themes.distinct_texts
    monkeypatch.setattr(text_themes, "distinct_texts", lambda clean: cleaned.append(1) or distinct_texts(clean))
    scores, _ = text_themes.compare_groupings(spark.createDataFrame(rows, "ticket_id string, description string"), ks=(2, 3))
    assert len(cleaned) == 1 and scores.count() == 6


def test_repeated_words_count_in_character_terms(spark):
    docs = spark.createDataFrame([("d", 1, "abc abc xabc")], "doc_id string, copies int, clean_text string")
    found = {r["term"]: r["tf"] for r in document_terms(docs, "char", (3, 3)).collect()}
    assert found == {" ab": 2, "abc": 3, "bc ": 3, " xa": 1, "xab": 1}
