"""Text of ticket descriptions: normalisation, tokens, n-grams and TF-IDF weights.

Everything is built-in string, regex and higher-order array functions, so the
text work runs inside the JVM; TF-IDF is computed in long form (one row per
document and term) with joins and aggregates, which scale with the number of
(document, term) pairs rather than with a vocabulary held by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse import config
from deskpulse.functions.labels import fold_accents
from deskpulse.functions.ordering import global_running

URL_RE = r"(https?://\S+|www\.\S+)"
EMAIL_RE = r"\S+@\S+"
# What ids of tickets, items, teams and hosts begin with; a number follows, as in srv-api-pagto-029 or INC 12.
ID_PREFIXES = ("inc", "ic", "team", "vm", "srv", "host", "id")
ID_RE = rf"\b(?:{'|'.join(ID_PREFIXES)})(?:[-_][a-z]+)*[-_ ]?\d[a-z0-9_-]*"


def clean_text(description: str | Column, stop_words=config.STOP_WORDS, min_len: int = 3) -> Column:
    """Lower-case; drop URLs, e-mails and ids; fold accents; keep letters; drop stop words
    and words of two letters or fewer; collapse white space."""
    c = F.col(description) if isinstance(description, str) else description
    text = F.lower(c)
    for pattern in (URL_RE, EMAIL_RE, ID_RE):
        text = F.regexp_replace(text, pattern, " ")
    text = F.regexp_replace(fold_accents(text), r"[^a-z]+", " ")
    words = F.split(F.trim(text), r"\s+")
    kept = F.filter(words, lambda w: (F.length(w) >= min_len) & ~w.isin(list(stop_words)))
    return F.array_join(kept, " ")


def clean_descriptions(clean: DataFrame, stop_words=config.STOP_WORDS) -> DataFrame:
    """One row per ticket whose normalised description is not empty."""
    return (clean.select("ticket_id", clean_text("description", stop_words).alias("clean_text"))
            .filter(F.col("clean_text").isNotNull() & (F.col("clean_text") != "")))


def description_tokens(clean: DataFrame, stop_words=config.STOP_WORDS, min_len: int = 3) -> DataFrame:
    """(ticket_id, token) pairs, each distinct token once per ticket: lower case, split on
    anything not a letter or digit, at least 3 characters, not all digits, no stop words."""
    words = F.split(F.lower(F.col("description")), r"[^\p{L}\p{N}]+")
    kept = F.array_distinct(F.filter(words, lambda w: (F.length(w) >= min_len) & ~w.rlike(r"^\d+$")
                                     & ~w.isin(list(stop_words))))
    return clean.select("ticket_id", F.explode(kept).alias("token"))


def top_terms(clean: DataFrame, n: int = 20, stop_words=config.STOP_WORDS) -> DataFrame:
    """Document frequency of description tokens, the ``n`` most frequent (ties by token)."""
    counts = description_tokens(clean, stop_words).groupBy("token").agg(F.count(F.lit(1)).alias("docs"))
    top = counts.orderBy(F.col("docs").desc(), F.col("token").asc()).limit(n)
    w = Window.orderBy(F.col("docs").desc(), F.col("token").asc())  # n rows
    return top.select("token", F.col("docs").cast("long"), F.row_number().over(w).cast("int").alias("rank"))


def word_ngrams(words: Column, n_min: int = 1, n_max: int = 2) -> Column:
    """All word n-grams of lengths n_min..n_max, joined by spaces."""
    def grams_of(known):
        grams = []
        for n in range(n_min, n_max + 1):
            grams.append(F.when(F.size(known) >= n, F.transform(
                F.sequence(F.lit(0), F.size(known) - n),
                lambda i: F.concat_ws(" ", *[F.get(known, i + k) for k in range(n)]))).otherwise(F.array().cast("array<string>")))
        return F.flatten(F.array(*grams))
    # As a variable, the words are found once; named by their expression, they would be for every n-gram.
    return F.flatten(F.transform(F.array(words), grams_of))


def char_ngrams(words: Column, n_min: int = 3, n_max: int = 5) -> Column:
    """Character n-grams inside each word padded with one space on both sides."""
    def grams_of(w):
        padded = F.concat(F.lit(" "), w, F.lit(" "))
        per_n = [F.when(F.length(padded) >= n, F.transform(
            F.sequence(F.lit(1), F.length(padded) - n + 1), lambda i: F.substring(padded, i, n)))
            .otherwise(F.array().cast("array<string>")) for n in range(n_min, n_max + 1)]
        return F.flatten(F.array(*per_n))
    return F.flatten(F.transform(words, grams_of))


def document_terms(docs: DataFrame, analyzer: str = "word", ngram: tuple[int, int] = (1, 2)) -> DataFrame:
    """(doc_id, copies, term, tf) from (doc_id, copies, clean_text) with word or in-word character n-grams."""
    words = F.split(F.col("clean_text"), " ")
    if analyzer == "word":
        found = docs.select("doc_id", "copies", F.explode(word_ngrams(words, *ngram)).alias("term"), F.lit(1).alias("_n"))
    else:
        # A word that a text repeats is cut into n-grams once.
        counted = (docs.select("doc_id", "copies", F.explode(words).alias("_word"))
                   .groupBy("doc_id", "copies", "_word").agg(F.count(F.lit(1)).alias("_n")))
        found = counted.select("doc_id", "copies", F.explode(char_ngrams(F.array("_word"), *ngram)).alias("term"), "_n")
    return found.groupBy("doc_id", "copies", "term").agg(F.sum("_n").alias("tf"))


def tfidf(docs: DataFrame, analyzer: str = "word", ngram: tuple[int, int] = (1, 2), min_df: int = 2,
          max_df: float = 0.98) -> tuple[DataFrame, DataFrame]:
    """TF-IDF in long form: (doc_id, term, term_index, weight), plus the vocabulary.

    Weight = (1 + ln tf) x (ln((1 + n) / (1 + df)) + 1), then each document is
    scaled to unit length. Terms need min_df documents and at most max_df of all
    documents; they are numbered from the most frequent on, ties by term. A document
    counts as often as its ``copies`` say, or once without that column.
    """
    if "copies" not in docs.columns:
        docs = docs.withColumn("copies", F.lit(1))
    n_docs = docs.agg(F.sum("copies").alias("_n"))
    terms = document_terms(docs, analyzer, ngram)
    eligible = (terms.groupBy("term").agg(F.sum("copies").alias("df")).crossJoin(n_docs)
                .filter((F.col("df") >= min_df) & (F.col("df") <= F.col("_n") * max_df))
                .select("term", "df", (F.log((1.0 + F.col("_n")) / (1.0 + F.col("df"))) + 1.0).alias("idf")))
    vocab = (global_running(eligible, [F.col("df").desc(), F.col("term").asc()])
             .select((F.col("position") - 1).alias("term_index"), "term", "df", "idf"))
    raw = (terms.join(vocab, "term")
           .select("doc_id", "term", "term_index", ((1.0 + F.log("tf")) * F.col("idf")).alias("_w")))
    # A document's terms are gathered with their norm; a join with the norms would find all terms twice.
    whole = raw.groupBy("doc_id").agg(F.collect_list(F.struct("term", "term_index", "_w")).alias("_terms"),
                                      F.sqrt(F.sum(F.col("_w") * F.col("_w"))).alias("_norm"))
    weights = (whole.filter(F.col("doc_id").isNotNull()).select("doc_id", "_norm", F.inline("_terms"))
               .select("doc_id", "term", "term_index", (F.col("_w") / F.col("_norm")).alias("weight")))
    return weights, vocab
