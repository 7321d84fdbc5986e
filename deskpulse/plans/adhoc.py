"""Read-only SQL questions over tickets and predictions.

Tables are exposed as temporary views; relative dates are written against the
one-row view ``anchor`` (the newest opening day), so "the last 30 days" means
the 30 days ending at the newest ticket, not the wall clock.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The stock questions of the ad hoc screen, each returning (label, value).
STOCK_QUESTIONS = {
    "top_config_items_30d": """
        SELECT config_item AS label, CAST(count(*) AS DOUBLE) AS value
        FROM tickets, anchor
        WHERE config_item <> 'SEM_IC' AND opened_at >= anchor.today - INTERVAL 29 DAYS
        GROUP BY config_item ORDER BY value DESC, label LIMIT 10""",
    "top_breached_products": """
        SELECT product AS label, CAST(sum(sla_breached) AS DOUBLE) AS value
        FROM tickets GROUP BY product HAVING sum(sla_breached) > 0
        ORDER BY value DESC, label LIMIT 10""",
    "status_counts": """
        SELECT status AS label, CAST(count(*) AS DOUBLE) AS value
        FROM tickets GROUP BY status ORDER BY value DESC, label""",
    "d7_forecast_vs_actual": """
        SELECT CAST(forecast_date AS STRING) AS label, CAST(predicted - actual AS DOUBLE) AS value
        FROM volume_forecasts, anchor
        WHERE horizon = 'D+7' AND actual IS NOT NULL
          AND forecast_date > anchor.today - INTERVAL 14 DAYS
        ORDER BY forecast_date""",
    "risk_by_product": """
        SELECT t.product AS label, avg(r.probability) * 100 AS value
        FROM breach_risk r JOIN tickets t ON t.ticket_id = r.ticket_id
        GROUP BY t.product ORDER BY value DESC, label LIMIT 10""",
    "forecast_by_shift": """
        SELECT shift AS label, CAST(sum(predicted) AS DOUBLE) AS value
        FROM shift_forecasts, anchor
        WHERE forecast_date = (SELECT max(forecast_date) FROM shift_forecasts)
        GROUP BY shift ORDER BY label""",
}

_READ_ONLY_START = ("select", "with")


def register_views(spark: SparkSession, views: dict[str, DataFrame], anchor_table: str = "tickets",
                   anchor_column: str = "opened_at") -> None:
    """Expose frames as temporary views plus ``anchor`` (today = newest day)."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    views[anchor_table].agg(F.to_date(F.max(anchor_column)).alias("today")).createOrReplaceTempView("anchor")


def ask(spark: SparkSession, sql: str) -> DataFrame:
    """Run one read-only question (a single SELECT or WITH statement)."""
    text = sql.strip().rstrip(";")
    if not text.lower().startswith(_READ_ONLY_START) or ";" in text:
        raise ValueError("only a single SELECT or WITH statement is allowed")
    return spark.sql(text)


def stock_answers(spark: SparkSession, questions: dict[str, str] = STOCK_QUESTIONS) -> DataFrame:
    """All stock questions stacked as (question, rank, label, value)."""
    frames = []
    for name, sql in questions.items():
        frames.append(ask(spark, sql).select(
            F.lit(name).alias("question"),
            F.row_number().over(_order_in_question()).cast("int").alias("rank"),
            F.col("label").cast("string"), F.col("value").cast("double")))
    return reduce(DataFrame.unionByName, frames)


def _order_in_question():
    # Each answer is at most a few rows (LIMIT 10 or a handful of groups).
    return Window.orderBy(F.monotonically_increasing_id())
