"""Text themes: k-means over TF-IDF description vectors, scored and labelled.

Tickets with the same cleaned description are one text that counts as often as it
occurs, so a text that very many tickets share costs no more than any other. Texts are
unit-length TF-IDF vectors, so Euclidean k-means groups them by cosine similarity.
Quality scores (silhouette, Davies-Bouldin, Calinski-Harabasz) come from all texts.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.models.common import laid_out, side_by_side
from deskpulse.operators.text import clean_descriptions, clean_text, document_terms, tfidf
from deskpulse.session import ensure_checkpoint_dir

CANDIDATE_KS = (4, 8, 10, 12)
#: Kinds of terms: what they are runs of, how long, and how many tickets must and may have them.
TERM_KINDS = {
    "words 1-2": {"analyzer": "word", "ngram": (1, 2), "min_df": 2, "max_df": 0.98},
    "words 1-3": {"analyzer": "word", "ngram": (1, 3), "min_df": 2, "max_df": 0.98},
    "characters 3-5": {"analyzer": "char", "ngram": (3, 5), "min_df": 3, "max_df": 1.0},
}
#: Places in a vector. The most frequent terms have one each; rarer ones share them.
PLACES = 1 << 16


@dataclass
class Grouping:
    """Texts (doc_id, clean_text, copies), the weights of terms, the texts' terms and cluster, and the clusters' centroids."""

    kind: str
    k: int
    docs: DataFrame
    vocabulary: DataFrame
    labels: DataFrame
    centres: DataFrame


def _spread(described: DataFrame) -> DataFrame:
    """Descriptions dealt over all cores: they are few bytes, which Spark would put into few tasks, but slow to clean."""
    return described.repartition(4 * described.sparkSession.sparkContext.defaultParallelism, "description")


def distinct_texts(clean: DataFrame) -> DataFrame:
    """Each cleaned description once, with its smallest ticket as ``doc_id`` and its tickets as ``copies``."""
    # Equal descriptions are found first, as cleaning a text costs far more than comparing it.
    described = clean.groupBy("description").agg(F.min("ticket_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
    cleaned = _spread(described).select("doc_id", "copies", clean_text("description").alias("clean_text"))
    # The filter is on an aggregate, before which Spark can't move it; there it would clean each text again.
    return (cleaned.groupBy("clean_text")
            .agg(F.min("doc_id").alias("doc_id"), F.sum("copies").alias("copies"), F.max(F.length("clean_text")).alias("_length"))
            .filter("_length > 0").drop("_length"))


def with_texts(clean: DataFrame, texts: DataFrame) -> DataFrame:
    """(ticket_id, description) of the tickets whose cleaned description is in ``texts``, with the other columns of ``texts``."""
    described = _spread(clean.select("description").distinct()).select("description", clean_text("description").alias("clean_text"))
    return clean.select("ticket_id", "description").join(described.join(texts, "clean_text").drop("clean_text"), "description")


def document_vectors(docs: DataFrame, weights: DataFrame, size: int) -> DataFrame:
    """(doc_id, copies, has_terms, terms, features): each text's term weights, also as a sparse vector.

    A text without terms that count has a vector without entries. The Python step only packs
    a text's pairs into a vector; Spark has weighted them.
    """
    def pack(indices, values):
        places = defaultdict(float)
        for index, value in zip(indices or [], values or []):
            places[index % size] += value
        return SparseVector(size, dict(places))

    pairs = weights.groupBy("doc_id").agg(F.collect_list(F.struct("term_index", "weight")).alias("terms"))
    return docs.join(pairs, "doc_id", "left").select(
        "doc_id", "copies", F.col("terms").isNotNull().alias("has_terms"), "terms",
        F.udf(pack, VectorUDT())("terms.term_index", "terms.weight").alias("features"))


def fit_themes(vectors: DataFrame, ks: Iterable[int], seed: int = 42, max_iter: int = 50) -> DataFrame:
    """The texts with their cluster from k-means, in a column ``of_k`` for each number of clusters k."""
    found = vectors
    for k in ks:
        means = KMeans(predictionCol=f"of_{k}", weightCol="copies", k=k, seed=seed, maxIter=max_iter)
        found = means.fit(vectors).transform(found)
    return found


def centroids(labels: DataFrame) -> DataFrame:
    """(k, cluster, term_index, value): mean weight of each term over a cluster's tickets."""
    sizes = labels.groupBy("k", "cluster").agg(F.sum("copies").alias("_n"))
    sums = (labels.select("k", "cluster", "copies", F.inline("terms"))
            .groupBy("k", "cluster", "term_index").agg(F.sum(F.col("weight") * F.col("copies")).alias("_s")))
    return sums.join(F.broadcast(sizes), ["k", "cluster"]).select("k", "cluster", "term_index", (F.col("_s") / F.col("_n")).alias("value"))


def _centroid_products(labels: DataFrame, cent: DataFrame) -> DataFrame:
    """(doc_id, copies, k, cluster, xc): the product of each text with the centroid of its cluster."""
    return (labels.select("doc_id", "copies", "k", "cluster", F.inline("terms")).join(cent, ["k", "cluster", "term_index"])
            .groupBy("doc_id", "copies", "k", "cluster").agg(F.sum(F.col("weight") * F.col("value")).alias("xc")))


def cluster_quality(found: DataFrame, ks: Iterable[int]) -> dict[int, tuple[float, float | None, float | None]]:
    """Silhouette (cosine), Davies-Bouldin and Calinski-Harabasz for each number of clusters.

    Distances are computed in Spark, for all numbers of clusters at once; only statistics per cluster and
    per pair of clusters reach the driver to be combined. Texts without terms have no direction and are left out.
    """
    ensure_checkpoint_dir(found.sparkSession)
    found = found.filter("has_terms")
    labels = found.select("doc_id", "copies", "terms", F.inline(F.array(*[
        F.struct(F.lit(k).alias("k"), F.col(f"of_{k}").alias("cluster")) for k in ks])))
    cent = centroids(labels).checkpoint()
    lengths = cent.groupBy("k", "cluster").agg(F.sum(F.col("value") * F.col("value")).alias("cc"))
    squared = F.greatest(F.lit(0.0), 1.0 - 2.0 * F.col("xc") + F.col("cc"))
    per = (_centroid_products(labels, cent).join(F.broadcast(lengths), ["k", "cluster"]).groupBy("k", "cluster", "cc")
           .agg(F.sum("copies").alias("n"), (F.sum(F.col("copies") * F.sqrt(squared)) / F.sum("copies")).alias("s"),
                F.sum(F.col("copies") * squared).alias("w")))
    other = cent.select("k", "term_index", F.col("cluster").alias("j"), F.col("value").alias("_v"))
    cross = (cent.join(other, ["k", "term_index"]).groupBy("k", F.col("cluster").alias("i"), "j")
             .agg(F.sum(F.col("value") * F.col("_v")).alias("dot")))
    stats, products = defaultdict(dict), defaultdict(dict)
    for r in per.collect():  # k rows for each k
        stats[r["k"]][r["cluster"]] = r
    for r in cross.collect():  # at most k x k rows for each k
        products[r["k"]][r["i"], r["j"]] = r["dot"]
    scores = {}
    for k in ks:
        silhouette = ClusteringEvaluator(predictionCol=f"of_{k}", weightCol="copies", distanceMeasure="cosine").evaluate(found)
        scores[k] = (silhouette, *_separation_scores(stats[k], products[k]))
    return scores


def _separation_scores(stats: dict, prod: dict) -> tuple[float | None, float | None]:
    """Davies-Bouldin and Calinski-Harabasz from statistics per cluster and products of centroids."""
    ks = sorted(stats)
    k, n = len(ks), sum(stats[c]["n"] for c in ks)
    if k < 2:
        return None, None

    def dist(i, j):
        return math.sqrt(max(1e-18, stats[i]["cc"] + stats[j]["cc"] - 2 * prod.get((i, j), 0.0)))

    db = sum(max((stats[i]["s"] + stats[j]["s"]) / dist(i, j) for j in ks if j != i) for i in ks) / k
    # Between-cluster dispersion around the overall mean g = sum(n_i c_i) / n.
    gg = sum(stats[i]["n"] * stats[j]["n"] * prod.get((i, j), 0.0) for i in ks for j in ks) / (n * n)
    cg = {i: sum(stats[j]["n"] * prod.get((i, j), 0.0) for j in ks) / n for i in ks}
    between = sum(stats[i]["n"] * (stats[i]["cc"] + gg - 2 * cg[i]) for i in ks)
    within = sum(stats[i]["w"] for i in ks)
    return db, (between / (k - 1)) / (within / (n - k)) if n > k and within > 0 else None


def select_clustering(metrics: DataFrame) -> DataFrame:
    """Rank candidates on the three scores (minimum rank for ties), divide each rank by
    its largest value, and pick the lowest mean; ties by smaller k."""
    # One row per candidate: a handful of rows.
    ranks = metrics.select(
        "*",
        F.rank().over(Window.orderBy(F.col("silhouette").desc())).alias("_rs"),
        F.rank().over(Window.orderBy(F.col("davies_bouldin").asc_nulls_last())).alias("_rd"),
        F.rank().over(Window.orderBy(F.col("calinski_harabasz").desc())).alias("_rc"))
    all_rows = Window.partitionBy(F.lit(1))
    scored = ranks.select(
        *metrics.columns,
        ((F.col("_rs") / F.max("_rs").over(all_rows) + F.col("_rd") / F.max("_rd").over(all_rows)
          + F.col("_rc") / F.max("_rc").over(all_rows)) / 3.0).alias("mean_rank"))
    best = Window.orderBy(F.col("mean_rank").asc(), F.col("k").asc(), F.col("terms").asc())
    return scored.withColumn("chosen", F.row_number().over(best) == 1)


def compare_groupings(clean: DataFrame, kinds: Iterable[str] = tuple(TERM_KINDS), ks: Iterable[int] = CANDIDATE_KS,
                      seed: int = 42) -> tuple[DataFrame, Grouping]:
    """Group the descriptions by each kind of terms and each number of clusters.

    Returns the scores of all groupings, the best marked as ``chosen``, and the best one.
    """
    ks = tuple(ks)
    docs = laid_out(distinct_texts(clean), "doc_id")

    def grouped(kind: str) -> tuple[str, DataFrame, DataFrame, dict]:
        weights, vocabulary = tfidf(docs, **TERM_KINDS[kind])
        vocabulary = vocabulary.cache()
        vectors = laid_out(document_vectors(docs, weights, max(1, min(vocabulary.count(), PLACES))), "doc_id")
        found = fit_themes(vectors, ks, seed)
        return kind, vocabulary, found, cluster_quality(found, ks)

    tried = {kind: rest for kind, *rest in side_by_side(grouped, kinds)}
    scores = [(kind, k, *quality[k]) for kind, (_, _, quality) in tried.items() for k in ks]
    ranked = select_clustering(clean.sparkSession.createDataFrame(
        scores, "terms string, k int, silhouette double, davies_bouldin double, calinski_harabasz double"))
    chosen = ranked.filter("chosen").first()  # one row
    kind, k = chosen["terms"], chosen["k"]
    vocabulary, found, _ = tried.pop(kind)
    for other, *_ in tried.values():
        other.unpersist()
    labels = found.select("doc_id", "copies", "terms", F.lit(k).alias("k"), F.col(f"of_{k}").alias("cluster")).checkpoint()
    return ranked, Grouping(kind, k, docs, vocabulary, labels, centroids(labels).checkpoint())


def theme_terms(best: Grouping, top: int = 15) -> DataFrame:
    """(theme, rank, term, weight): the terms with the highest mean weight in each theme."""
    order = Window.partitionBy("cluster").orderBy(F.col("value").desc(), F.col("term").asc())
    return (best.centres.join(best.vocabulary, "term_index").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select(F.col("cluster").alias("theme"), "rank", "term", F.col("value").alias("weight")))


def theme_keywords(best: Grouping, top: int = 15, label_terms: int = 5) -> DataFrame:
    """Per theme: its top terms, a label from the first five, size and share of the tickets."""
    words = theme_terms(best, top).groupBy("theme").agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("_terms"))
    sizes = best.labels.groupBy(F.col("cluster").alias("theme")).agg(F.sum("copies").alias("size"))
    terms = F.transform("_terms", lambda s: s["term"])
    return sizes.join(words, "theme", "left").crossJoin(sizes.agg(F.sum("size").alias("_all"))).select(
        "theme", "size", (F.col("size") * 100.0 / F.col("_all")).alias("share_pct"),
        F.array_join(F.slice(terms, 1, label_terms), " / ").alias("label"), F.array_join(terms, ", ").alias("keywords"))


def theme_exemplars(best: Grouping) -> DataFrame:
    """Per theme, the description with the highest cosine similarity to its centroid."""
    cent = best.centres
    lengths = cent.groupBy("cluster").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("_cn"))
    cosines = _centroid_products(best.labels, cent).join(F.broadcast(lengths), "cluster").select(
        "cluster", "doc_id", (F.col("xc") / F.col("_cn")).alias("cosine"))
    nearest = cosines.groupBy("cluster").agg(F.max_by(F.struct("doc_id", "cosine"), F.struct("cosine", "doc_id")).alias("_b"))
    return (nearest.select(F.col("cluster").alias("theme"), "_b.*").join(best.docs, "doc_id")
            .select("theme", F.col("doc_id").alias("ticket_id"), "cosine", "clean_text"))


def cluster_themes(best: Grouping) -> DataFrame:
    """Each theme's size, share, label, keywords and an exemplar."""
    exemplars = theme_exemplars(best).select("theme", F.col("ticket_id").alias("exemplar_ticket"),
                                             F.col("clean_text").alias("exemplar_text"))
    return theme_keywords(best).join(exemplars, "theme", "left").select(F.lit(best.k).alias("k"), "*")


def text_labels(best: Grouping) -> DataFrame:
    """(clean_text, cluster) of every distinct text."""
    return best.docs.join(best.labels.select("doc_id", "cluster"), "doc_id").select("clean_text", F.col("cluster").cast("long"))


def theme_centres(best: Grouping) -> DataFrame:
    """(terms, cluster, term, idf, value): all that is needed to place further texts."""
    return best.centres.join(best.vocabulary.select("term_index", "term", "idf"), "term_index").select(
        F.lit(best.kind).alias("terms"), F.col("cluster").cast("long").alias("cluster"), "term", "idf", "value")


def assign_themes(tickets: DataFrame, texts: DataFrame, centres: DataFrame) -> DataFrame:
    """(ticket_id, cluster) of further tickets by the themes that ``text_labels`` and ``theme_centres`` hold.

    A text that has a theme keeps it; any other takes the theme with the nearest centre. Tickets
    whose cleaned description is empty are absent. Nothing is fitted.
    """
    docs = distinct_texts(tickets)
    kind = TERM_KINDS[centres.select("terms").first()[0]]
    fresh = docs.join(texts, "clean_text", "left_anti")
    idf = centres.select("term", "idf").distinct()
    raw = (document_terms(fresh, kind["analyzer"], kind["ngram"]).join(idf, "term")
           .select("doc_id", "term", ((1.0 + F.log("tf")) * F.col("idf")).alias("_w")))
    norms = raw.groupBy("doc_id").agg(F.sqrt(F.sum(F.col("_w") * F.col("_w"))).alias("_norm"))
    products = (raw.join(centres.select("term", "cluster", "value"), "term").groupBy("doc_id", "cluster")
                .agg(F.sum(F.col("_w") * F.col("value")).alias("_xc")).join(norms, "doc_id"))
    # One row per theme. The nearest centre c has the largest xc - cc / 2.
    lengths = centres.groupBy("cluster").agg(F.sum(F.col("value") * F.col("value")).alias("_cc"))
    near = F.coalesce(F.col("_xc") / F.col("_norm"), F.lit(0.0)) - F.col("_cc") / 2
    nearest = (fresh.select("doc_id", "clean_text").crossJoin(F.broadcast(lengths)).join(products, ["doc_id", "cluster"], "left")
               .groupBy("clean_text").agg(F.max_by("cluster", F.struct(near, -F.col("cluster"))).alias("cluster")))
    return (clean_descriptions(tickets).join(texts.unionByName(nearest), "clean_text").select("ticket_id", "cluster"))


def ticket_themes(clean: DataFrame, best: Grouping) -> DataFrame:
    """(ticket_id, description, cluster) of every ticket whose cleaned description is not empty."""
    return with_texts(clean, text_labels(best)).select("ticket_id", "description", "cluster")
