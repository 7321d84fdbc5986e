"""Operating regimes: k-means over ticket attributes, named by their profile.

Categorical attributes are one-hot encoded and numeric ones standardised;
k-means runs from several seeds and keeps the lowest within-cluster cost.
Names come from the cluster profile (largest = noise; of the others, the one
with the higher share of priority 2 = critical tail), never from cluster ids.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.models.common import encoder_pipeline, fill_categories, laid_out, opened_from

REGIME_CATEGORICAL = ["priority", "product", "category", "team", "opened_by", "status", "close_code"]
REGIME_NUMERIC = ["hour", "weekday", "log_duration", "has_parent", "eligible"]


def regime_frame(clean: DataFrame, start=None) -> DataFrame:
    base = opened_from(clean, start).select(
        "ticket_id", *REGIME_CATEGORICAL,
        F.hour("opened_at").cast("double").alias("hour"),
        F.weekday("opened_at").cast("double").alias("weekday"),
        F.coalesce(F.when(F.col("duration_s") >= 0, F.log1p(F.col("duration_s").cast("double"))),
                   F.lit(0.0)).alias("log_duration"),
        F.col("has_parent").cast("double").alias("has_parent"),
        F.coalesce(F.col("sla_eligible") == "SIM", F.lit(False)).cast("double").alias("eligible"))
    return fill_categories(base, REGIME_CATEGORICAL)


def feature_pipeline() -> Pipeline:
    """One-hot categories plus standardised numeric attributes, as ``features``."""
    numeric = VectorAssembler(inputCols=REGIME_NUMERIC, outputCol="_num", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_num", outputCol="_num_scaled", withMean=True, withStd=True)
    encoded = encoder_pipeline(REGIME_CATEGORICAL, [], output="_cat")
    assemble = VectorAssembler(inputCols=["_cat", "_num_scaled"], outputCol="features")
    return Pipeline(stages=[numeric, scaler, encoded, assemble])


def stored_features(clean: DataFrame, start=None) -> tuple[PipelineModel, DataFrame]:
    """The fitted feature pipeline, and (ticket_id, priority, features) of all tickets, stored for many passes.

    Each stage of the pipeline passes over the tickets to be fitted, so their attributes are kept until
    the features are stored; otherwise every pass would clean the raw incidents anew.
    """
    frame = regime_frame(clean, start).cache()
    prep = feature_pipeline().fit(frame)
    features = laid_out(prep.transform(frame).select("ticket_id", "priority", "features")).cache()
    frame.unpersist()
    return prep, features


def best_kmeans(features: DataFrame, k: int, seeds=range(10), max_iter: int = 50):
    """Fit k-means from several seeds and keep the lowest within-cluster cost."""
    best, features = None, features.select("features")
    for seed in seeds:
        model = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed,
                       maxIter=max_iter).fit(features)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, model)
    return best[1]


def _distance_to_centre(model) -> F.Column:
    centres = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in model.clusterCenters()])
    own = F.element_at(centres, F.col("cluster") + 1)
    diff = F.zip_with(vector_to_array("features"), own, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x))


def name_regimes(labelled: DataFrame, priority: str = "2 - Alta") -> DataFrame:
    """cluster -> name from the cluster profile (one row per cluster, so tiny)."""
    prof = labelled.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("_n"), F.avg((F.col("priority") == priority).cast("double")).alias("_p2"))
    by_size = Window.orderBy(F.col("_n").desc(), F.col("cluster").asc())
    ranked = prof.withColumn("_size_rank", F.row_number().over(by_size))
    by_p2 = Window.orderBy(F.col("_p2").desc(), F.col("cluster").asc())
    rest = (ranked.filter(F.col("_size_rank") > 1)
            .withColumn("_p2_rank", F.row_number().over(by_p2)).select("cluster", "_p2_rank"))
    return (ranked.join(rest, "cluster", "left").select(
        "cluster",
        F.when(F.col("_size_rank") == 1, F.lit("noise"))
        .when(F.col("_p2_rank") == 1, F.lit("critical_tail")).otherwise(F.lit("general")).alias("regime")))


def cluster_regimes(clean: DataFrame, k: int = 3, starts: int = 10, start=None,
                    model_dir: str | None = None) -> DataFrame:
    """One row per ticket: cluster number, regime name and distance to its centre."""
    prep, features = stored_features(clean, start)
    model = best_kmeans(features, k, seeds=range(starts))
    if model_dir:
        prep.write().overwrite().save(f"{model_dir}/regime_features")
        model.write().overwrite().save(f"{model_dir}/regime_kmeans")
    assigned = model.transform(features)
    names = name_regimes(assigned)
    return (assigned.join(F.broadcast(names), "cluster")
            .select("ticket_id", F.col("cluster").cast("int").alias("cluster"), "regime",
                    _distance_to_centre(model).alias("distance")))


def choose_k(clean: DataFrame, ks=range(2, 11), start=None, seed: int = 0) -> DataFrame:
    """Within-cluster cost and silhouette for each k, over all tickets.

    Spark's silhouette for squared Euclidean distance uses per-cluster
    aggregates, so it runs over every row in linear time; no sample is needed.
    """
    _, features = stored_features(clean, start)
    evaluator = ClusteringEvaluator(featuresCol="features", predictionCol="cluster",
                                    distanceMeasure="squaredEuclidean")
    rows = []
    for k in ks:
        model = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=50).fit(features.select("features"))
        rows.append((int(k), float(model.summary.trainingCost),
                     float(evaluator.evaluate(model.transform(features)))))
    return clean.sparkSession.createDataFrame(rows, "k int, cost double, silhouette double")


def pca_variance(clean: DataFrame, target: float = 0.90, start=None) -> DataFrame:
    """Explained variance per principal component of the scaled one-hot ticket features,
    and the number of components needed for 90%.

    The covariance matrix is features x features (a bounded size); the rows are
    only aggregated, never collected. They stay sparse: the means are taken off the covariance.
    """
    frame = regime_frame(clean, start)
    feats = feature_pipeline().fit(frame).transform(frame).select("features")
    scaled = StandardScaler(inputCol="features", outputCol="scaled", withMean=False,
                            withStd=True).fit(feats).transform(feats)
    dims = len(scaled.select("scaled").first()["scaled"])
    model = PCA(k=dims, inputCol="scaled", outputCol="pcs").fit(scaled)
    explained = [float(x) for x in model.explainedVariance.toArray()]
    rows, cum = [], 0.0
    needed = None
    for i, v in enumerate(explained, start=1):
        cum += v
        if needed is None and cum >= target - 1e-12:
            needed = i
    cum = 0.0
    for i, v in enumerate(explained, start=1):
        cum += v
        rows.append((i, v, cum, needed, dims))
    return clean.sparkSession.createDataFrame(
        rows, "component int, explained double, cumulative double, components_for_target int, features int")
