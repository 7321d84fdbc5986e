"""Model jobs: fit on the clean table, save the fitted model, replace the output table.

Each job returns its output as read back from the written table, so what the
caller sees is exactly what consumers will read. Jobs of the daily run take the clean
table as ``clean`` if it is stored already; otherwise they derive it from the raw incidents.
"""

from __future__ import annotations

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse import config
from deskpulse.models import aging, duration, forecasting, regimes, risk, serving, text_themes, training_set, volume
from deskpulse.operators import predictions, text, themes
from deskpulse.plans.pipelines import output_root, publish_outputs, replace_table, run_steps
from deskpulse.plans.ticket_jobs import clean_table
from deskpulse.session import ensure_checkpoint_dir, is_written
from deskpulse.sources.tables import read_table


def _paths(spark: SparkSession, tables: str, name: str) -> tuple[str, str]:
    root = output_root(spark, tables)
    return f"{root}/models", f"{root}/model_outputs/{name}"


def _write_back(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    replace_table(df, path)
    return spark.read.parquet(path)


def forecast_daily_volume(spark: SparkSession, tables: str, clean: DataFrame | None = None) -> DataFrame:
    models, out = _paths(spark, tables, "volume_forecasts")
    return _write_back(spark, volume.forecast_daily_volume(clean or clean_table(spark, tables), model_dir=models), out)


def forecast_shift_volume(spark: SparkSession, tables: str, clean: DataFrame | None = None) -> DataFrame:
    models, out = _paths(spark, tables, "shift_forecasts")
    preds, errors = volume.forecast_shift_volume(clean or clean_table(spark, tables), model_dir=models)
    result = _write_back(spark, preds, out)
    replace_table(errors, f"{out}_errors")
    return result


def score_breach_risk(spark: SparkSession, tables: str, clean: DataFrame | None = None) -> DataFrame:
    models, out = _paths(spark, tables, "breach_scores")
    return _write_back(spark, risk.score_breach_risk(clean or clean_table(spark, tables), model_dir=models), out)


def breach_training_set(spark: SparkSession, tables: str) -> DataFrame:
    _, out = _paths(spark, tables, "breach_training_set")
    return _write_back(spark, training_set.breach_training_set(clean_table(spark, tables)), out)


def rescore_open_tickets(spark: SparkSession, tables: str, ref=config.DEFAULT_REF) -> DataFrame:
    """Hourly risk of the open tickets of a day, kept by day: a rerun replaces that day alone."""
    _, out = _paths(spark, tables, "open_ticket_risk")
    scores = aging.rescore_open_tickets(clean_table(spark, tables), ref)
    (scores.withColumns({"scored_at": F.current_timestamp(), "day": F.to_date("as_of")}).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(out))
    return spark.read.schema(scores.schema.add("day", "date")).parquet(out).filter(F.col("day") == F.lit(ref).cast("date")).drop("day")


def predict_resolution_time(spark: SparkSession, tables: str, clean: DataFrame | None = None) -> DataFrame:
    models, out = _paths(spark, tables, "duration_predictions")
    preds = _write_back(spark, duration.predict_resolution_time(clean or clean_table(spark, tables),
                                                                model_dir=models), out)
    replace_table(duration.duration_test_report(preds), f"{out}_report")
    return preds


def cluster_regimes(spark: SparkSession, tables: str, clean: DataFrame | None = None) -> DataFrame:
    models, out = _paths(spark, tables, "regimes")
    return _write_back(spark, regimes.cluster_regimes(clean or clean_table(spark, tables), start=config.SERIES_START,
                                                      model_dir=models), out)


def compare_models(spark: SparkSession, tables: str) -> DataFrame:
    clean = clean_table(spark, tables)
    breach = risk.compare_models(clean)
    dur = duration.compare_duration_models(clean)
    return breach.unionByName(dur, allowMissingColumns=True)


def choose_k(spark: SparkSession, tables: str) -> DataFrame:
    return regimes.choose_k(clean_table(spark, tables), start=config.SERIES_START)


def pca_variance(spark: SparkSession, tables: str) -> DataFrame:
    return regimes.pca_variance(clean_table(spark, tables))


# ---------------------------------------------------------------- text

def clean_descriptions(spark: SparkSession, tables: str) -> DataFrame:
    return text.clean_descriptions(clean_table(spark, tables))


def top_terms(spark: SparkSession, tables: str) -> DataFrame:
    return text.top_terms(clean_table(spark, tables))


def tfidf_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Term weights of every ticket's description; tickets with the same cleaned text share its weights."""
    ensure_checkpoint_dir(spark)
    clean = clean_table(spark, tables)
    # Stored once: otherwise Spark cleans the descriptions anew for each use of their words.
    texts = text_themes.distinct_texts(clean).checkpoint()
    weights, _ = text.tfidf(texts)
    terms = weights.groupBy("doc_id").agg(F.collect_list(F.struct("term", "term_index", "weight")).alias("terms"))
    known = texts.select("doc_id", "clean_text").join(terms, "doc_id").drop("doc_id")
    return text_themes.with_texts(clean, known).select("ticket_id", F.inline("terms"))


def publish_ticket_themes(spark: SparkSession, tables: str, clean: DataFrame | None = None) -> DataFrame:
    """Choose the best of twelve groupings of the descriptions and publish each ticket's theme.

    Beside it stand the scores of all groupings, a summary of the themes, their top terms and typical
    texts, and what is needed to give further tickets a theme.
    """
    _, out = _paths(spark, tables, "ticket_themes")
    # Kept, as the texts are grouped first and the tickets labelled last, in several passes.
    clean = (clean or clean_table(spark, tables)).select("ticket_id", "description").cache()
    scores, best = text_themes.compare_groupings(clean)
    parts = {"scores": scores, "summary": text_themes.cluster_themes(best), "terms": text_themes.theme_terms(best),
             "exemplars": text_themes.theme_exemplars(best), "texts": text_themes.text_labels(best),
             "centres": text_themes.theme_centres(best)}
    for part, rows in parts.items():
        replace_table(rows, f"{out}_{part}")
    labelled = _write_back(spark, text_themes.ticket_themes(clean, best), out)
    clean.unpersist()
    return labelled


def _published_themes(spark: SparkSession, tables: str, part: str) -> DataFrame:
    """A table that ``publish_ticket_themes`` wrote; themes are published first if there are none yet."""
    _, out = _paths(spark, tables, "ticket_themes")
    # The labels are written last.
    if not is_written(spark, out):
        publish_ticket_themes(spark, tables)
    return spark.read.parquet(f"{out}_{part}")


def cluster_quality(spark: SparkSession, tables: str) -> DataFrame:
    return _published_themes(spark, tables, "scores").drop("mean_rank", "chosen")


def select_clustering(spark: SparkSession, tables: str) -> DataFrame:
    return _published_themes(spark, tables, "scores")


def cluster_themes(spark: SparkSession, tables: str) -> DataFrame:
    _, out = _paths(spark, tables, "themes")
    return _write_back(spark, _published_themes(spark, tables, "summary"), out)


def refresh_themes(spark: SparkSession, tables: str, clean: DataFrame | None = None) -> DataFrame:
    """Group the descriptions anew, then return the summary of the themes."""
    publish_ticket_themes(spark, tables, clean)
    return cluster_themes(spark, tables)


def theme_keywords(spark: SparkSession, tables: str) -> DataFrame:
    return _published_themes(spark, tables, "summary").select("theme", "size", "share_pct", "label", "keywords")


def theme_exemplars(spark: SparkSession, tables: str) -> DataFrame:
    return _published_themes(spark, tables, "exemplars")


def distinctive_themes(spark: SparkSession, tables: str) -> DataFrame:
    clean = clean_table(spark, tables)
    labels = predictions.attach_labels(clean, read_table(spark, tables, "ticket_clusters"))
    labelled = labels.join(clean.select("ticket_id", "opened_at"), "ticket_id")
    return themes.distinctive_themes(text.description_tokens(clean), labelled)


# ---------------------------------------------------------------- series forecasting

def _regime_tickets(spark: SparkSession, tables: str, clean: DataFrame | None = None) -> DataFrame:
    clean = clean or clean_table(spark, tables)
    labels = predictions.attach_labels(clean, read_table(spark, tables, "ticket_clusters"))
    return clean.join(labels.select("ticket_id", "regime_name"), "ticket_id")


def rolling_origin_backtest(spark: SparkSession, tables: str) -> DataFrame:
    validation = forecasting.rolling_origin_backtest(_regime_tickets(spark, tables), ["regime_name"])
    return forecasting.backtest_scores(validation)


def select_champion(spark: SparkSession, tables: str) -> DataFrame:
    validation = forecasting.rolling_origin_backtest(_regime_tickets(spark, tables), ["regime_name"])
    return forecasting.select_champion(validation)


def forecast_regime_demand(spark: SparkSession, tables: str, clean: DataFrame | None = None) -> DataFrame:
    tickets = _regime_tickets(spark, tables, clean)
    validation = forecasting.rolling_origin_backtest(tickets, ["regime_name"]).cache()
    champions = forecasting.select_champion(validation)
    projection = forecasting.project_demand(tickets, ["regime_name"], champions)
    human = (tickets.groupBy(F.col("regime_name").alias("series"))
             .agg(F.avg((~F.col("status").isin("Sem Intervenção", "Encerrado Automaticamente")).cast("double"))
                  .alias("human_share")))
    _, out = _paths(spark, tables, "regime_demand")
    return _write_back(spark, forecasting.with_shares(projection, human), out)


def bottom_up_comparison(spark: SparkSession, tables: str) -> DataFrame:
    tickets = _regime_tickets(spark, tables)
    segments = tickets.select("ticket_id", F.col("regime_name").alias("segment"))
    return forecasting.bottom_up_comparison(clean_table(spark, tables), segments)


def forecast_by_priority(spark: SparkSession, tables: str) -> DataFrame:
    return forecasting.forecast_by_priority(clean_table(spark, tables))


def feature_selection(spark: SparkSession, tables: str) -> DataFrame:
    return forecasting.feature_selection(clean_table(spark, tables))


# ---------------------------------------------------------------- serving and the daily model run

def score_and_log(spark: SparkSession, tables: str) -> DataFrame:
    """Load the saved D+1 volume model (fitting it first if none is saved), score the
    complete feature rows, append the scores to the log and return the latest 20 entries."""
    clean = clean_table(spark, tables)
    models, out = _paths(spark, tables, "volume_score_log")
    path = f"{models}/volume_D1"
    if not is_written(spark, f"{path}/metadata"):
        volume.forecast_daily_volume(clean, model_dir=models).count()
    model = GBTRegressionModel.load(path)
    return serving.score_and_log(model, volume.daily_feature_table(clean), out)


MODEL_STEPS = ("forecast_daily_volume", "score_breach_risk", "forecast_shift_volume",
               "predict_resolution_time", "cluster_regimes", "refresh_themes", "forecast_regime_demand")


def model_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Clean, run the seven model jobs, then publish tickets and model tables; nothing begins after
    a failure. Every step replaces its outputs, so a rerun gives the same tables.

    The model jobs all read the stored clean table and need nothing of each other, so they run side by side.
    """
    root = output_root(spark, tables)
    jobs = globals()

    def clean_step() -> int:
        return replace_table(clean_table(spark, tables), f"{root}/model_run/tickets")

    def model_step(name):
        return lambda: jobs[name](spark, tables, spark.read.parquet(f"{root}/model_run/tickets")).count()

    def publish() -> int:
        names = ["volume_forecasts", "breach_scores", "shift_forecasts", "duration_predictions",
                 "regimes", "themes", "regime_demand"]
        sources = {"tickets": spark.read.parquet(f"{root}/model_run/tickets")}
        sources.update({n: spark.read.parquet(f"{root}/model_outputs/{n}") for n in names})
        return sum(r["rows"] for r in publish_outputs(spark, sources, f"{root}/model_run/published").collect())

    steps = [("clean", clean_step)] + [(n, model_step(n)) for n in MODEL_STEPS] + [("publish", publish)]
    return run_steps(spark, steps, together=MODEL_STEPS)
