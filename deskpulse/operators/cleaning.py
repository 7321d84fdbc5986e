"""Raw ticket rows to the clean ticket table.

The cleaning is one lazy plan: a keyed dedup (one shuffle on ticket_id) followed
by column expressions that run inside the same code-generated stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse import config
from deskpulse.functions.labels import sla_limit_hours
from deskpulse.session import run_user
from deskpulse.sources.tables import RAW_TICKET_COLUMNS

CLEAN_COLUMNS = RAW_TICKET_COLUMNS + (
    "has_resolution", "has_parent", "has_product", "has_category", "has_subcategory",
    "has_config_item", "has_close_code", "sla_breached", "sla_not_applicable",
    "loaded_at", "loaded_by", "open_year", "open_month",
)

FLAG_COLUMNS = (
    "has_resolution", "has_parent", "has_product", "has_category", "has_subcategory",
    "has_config_item", "has_close_code", "sla_breached", "sla_not_applicable",
)


def latest_rows(df: DataFrame, keys: list[str] | tuple[str, ...], order: list[Column]) -> DataFrame:
    """Keep one row per key: the first by ``order`` (give it descending for "latest").

    ``row_number() = 1`` lets Spark insert a partial WindowGroupLimit before the
    shuffle, so repeated rows are thinned map-side instead of crossing the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1)
              .drop("_rn"))


def latest_ticket_rows(raw: DataFrame) -> DataFrame:
    """One row per ticket: its row with the latest loaded_at (ties are exact copies)."""
    return latest_rows(raw, ["ticket_id"], [F.col("loaded_at").desc()])


def presence_flags(df: DataFrame) -> DataFrame:
    """0/1 flags on the source values, taken before any filling."""
    return df.select(
        "*",
        F.col("resolved_at").isNotNull().cast("int").alias("has_resolution"),
        F.col("parent_id").isNotNull().cast("int").alias("has_parent"),
        F.col("product").isNotNull().cast("int").alias("has_product"),
        F.col("category").isNotNull().cast("int").alias("has_category"),
        F.col("subcategory").isNotNull().cast("int").alias("has_subcategory"),
        F.col("config_item").isNotNull().cast("int").alias("has_config_item"),
        (F.col("close_code").isNotNull() & (F.col("close_code") != "Outro")).cast("int")
        .alias("has_close_code"),
    )


def impute_dimensions(df: DataFrame) -> DataFrame:
    """Fill resolution time, product, category, subcategory and configuration item, in order."""
    product = F.coalesce(
        F.col("product"),
        F.when(F.col("opened_by") == config.OPENED_BY_MONITORING, F.lit("MONITORING_AUTO"))
        .otherwise(F.lit("MANUAL_NAO_CLASSIFICADO")),
    )
    category = F.coalesce(
        F.col("category"),
        F.when(product.contains("MONITORING"), F.lit("INFRA_Monitoramento"))
        .otherwise(F.lit("NAO_CLASSIFICADO_OUTROS")),
    )
    subcategory = F.coalesce(F.col("subcategory"), F.concat(category, F.lit("_Geral")))
    return df.withColumns({
        "resolved_at": F.coalesce(F.col("resolved_at"), F.col("closed_at")),
        "product": product,
        "category": category,
        "subcategory": subcategory,
        "config_item": F.coalesce(F.col("config_item"), F.lit(config.NO_CONFIG_ITEM)),
    })


def impute_closure(df: DataFrame) -> DataFrame:
    """Fill missing close codes and solutions; runs after ``impute_dimensions``."""
    missing_code = F.col("close_code").isNull() | (F.upper(F.trim(F.col("close_code"))) == "OUTRO")
    close_code = (
        F.when(~missing_code, F.col("close_code"))
        .when(F.col("status") == config.STATUS_NO_INTERVENTION, F.lit("AUTO_SEM_INTERVENCAO"))
        .when(F.col("status") == config.STATUS_AUTO_CLOSED, F.lit("AUTO_ENCERRADO"))
        .otherwise(F.lit("NAO_DOCUMENTADO"))
    )
    solution = F.coalesce(
        F.col("solution"),
        F.when((F.col("status") == config.STATUS_NO_INTERVENTION) | F.col("resolved_at").isNull(),
               F.lit("SEM_SOLUCAO")).otherwise(F.lit("NAO_DOCUMENTADA")),
    )
    return df.withColumns({"close_code": close_code, "solution": solution})


def sla_breach(df: DataFrame, limits: dict[str, float] | None = None) -> DataFrame:
    """Three-state SLA outcome and its two flags.

    Not eligible gives NAO_APLICAVEL; a given state is kept; otherwise the stored
    duration is compared with the limit of the exact priority text (unknown
    priority or missing duration give NAO).
    """
    limit_s = sla_limit_hours("priority", limits) * F.lit(3600.0)
    computed = F.when(
        F.col("duration_s").isNotNull() & limit_s.isNotNull() & (F.col("duration_s") > limit_s),
        F.lit("SIM"),
    ).otherwise(F.lit("NAO"))
    state = (F.when(F.col("sla_eligible") == "NAO", F.lit("NAO_APLICAVEL"))
             .when(F.col("sla_state").isNotNull(), F.col("sla_state"))
             .otherwise(computed))
    return df.withColumns({
        "sla_state": state,
        "sla_breached": (state == "SIM").cast("int"),
        "sla_not_applicable": (state == "NAO_APLICAVEL").cast("int"),
    })


def clean_tickets(raw: DataFrame, run_ts: dt.datetime | None = None,
                  run_by: str | None = None,
                  limits: dict[str, float] | None = None) -> DataFrame:
    """The clean ticket table: one row per ticket with flags, filled values and SLA state.

    ``run_ts`` and ``run_by`` fill the audit columns; by default the current time
    and user. Partition columns open_year and open_month come from opened_at.
    """
    loaded_at = (F.lit(run_ts).cast("timestamp_ntz") if run_ts is not None
                 else F.localtimestamp())
    df = latest_ticket_rows(raw.select(*RAW_TICKET_COLUMNS, "loaded_at"))
    df = presence_flags(df)
    df = impute_dimensions(df)
    df = impute_closure(df)
    df = sla_breach(df, limits)
    df = df.withColumns({
        "loaded_at": loaded_at,
        "loaded_by": F.lit(run_by or run_user()),
        "open_year": F.year("opened_at"),
        "open_month": F.month("opened_at"),
    })
    return df.select(*CLEAN_COLUMNS)


def write_clean_tickets(clean: DataFrame, path: str, rows_per_file: int = 5_000_000) -> int:
    """Replace the clean table at ``path``, partitioned by opening year and month.

    Each month is spread over ceil(rows per month / ``rows_per_file``) files by a
    hash of ticket_id, so a busy month is written by many tasks and a quiet one
    by one, instead of one task per month or many tiny files. Returns the row
    count read back from the written files.
    """
    spark = clean.sparkSession
    sizes = clean.agg(F.count(F.lit(1)).alias("rows"),
                      F.count_distinct("open_year", "open_month").alias("months")).first()
    per_month = sizes["rows"] / max(1, sizes["months"])
    buckets = max(1, -(-int(per_month) // rows_per_file))
    salt = F.pmod(F.xxhash64("ticket_id"), F.lit(buckets))
    (clean.repartition("open_year", "open_month", salt)
          .write.mode("overwrite")
          .partitionBy("open_year", "open_month")
          .parquet(path))
    return spark.read.parquet(path).count()


# Reference SQL (DuckDB dialect) for the clean ticket table over a view named
# ``incidents``; other reference queries start from it as a common table expression.
CLEAN_TICKETS_CTE = """
clean_latest AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY loaded_at DESC) AS _rn
    FROM incidents) WHERE _rn = 1
),
clean_flags AS (
  SELECT *,
    CAST(resolved_at IS NOT NULL AS INTEGER) AS has_resolution,
    CAST(parent_id IS NOT NULL AS INTEGER) AS has_parent,
    CAST(product IS NOT NULL AS INTEGER) AS has_product,
    CAST(category IS NOT NULL AS INTEGER) AS has_category,
    CAST(subcategory IS NOT NULL AS INTEGER) AS has_subcategory,
    CAST(config_item IS NOT NULL AS INTEGER) AS has_config_item,
    CAST(close_code IS NOT NULL AND close_code <> 'Outro' AS INTEGER) AS has_close_code,
    resolved_at AS source_resolved_at
  FROM clean_latest
),
clean_product AS (
  SELECT * REPLACE (
    coalesce(resolved_at, closed_at) AS resolved_at,
    coalesce(product, CASE WHEN opened_by = 'Monitoramento' THEN 'MONITORING_AUTO'
                           ELSE 'MANUAL_NAO_CLASSIFICADO' END) AS product)
  FROM clean_flags
),
clean_category AS (
  SELECT * REPLACE (
    coalesce(category, CASE WHEN contains(product, 'MONITORING') THEN 'INFRA_Monitoramento'
                            ELSE 'NAO_CLASSIFICADO_OUTROS' END) AS category)
  FROM clean_product
),
clean_filled AS (
  SELECT * REPLACE (
    coalesce(subcategory, category || '_Geral') AS subcategory,
    coalesce(config_item, 'SEM_IC') AS config_item,
    CASE WHEN close_code IS NOT NULL AND upper(trim(close_code)) <> 'OUTRO' THEN close_code
         WHEN status = 'Sem Intervenção' THEN 'AUTO_SEM_INTERVENCAO'
         WHEN status = 'Encerrado Automaticamente' THEN 'AUTO_ENCERRADO'
         ELSE 'NAO_DOCUMENTADO' END AS close_code,
    coalesce(solution, CASE WHEN status = 'Sem Intervenção' OR resolved_at IS NULL
                            THEN 'SEM_SOLUCAO' ELSE 'NAO_DOCUMENTADA' END) AS solution,
    CASE WHEN sla_eligible = 'NAO' THEN 'NAO_APLICAVEL'
         WHEN sla_state IS NOT NULL THEN sla_state
         WHEN duration_s IS NOT NULL AND duration_s > 3600.0 * (CASE priority
              WHEN '1 - Crítica' THEN 4 WHEN '2 - Alta' THEN 4 WHEN '3 - Média' THEN 12
              WHEN '4 - Baixa' THEN 24 WHEN '5 - Muito Baixa' THEN 96 END) THEN 'SIM'
         ELSE 'NAO' END AS sla_state)
  FROM clean_category
),
clean AS (
  SELECT *, CAST(sla_state = 'SIM' AS INTEGER) AS sla_breached,
         CAST(sla_state = 'NAO_APLICAVEL' AS INTEGER) AS sla_not_applicable,
         CAST(year(opened_at) AS INTEGER) AS open_year,
         CAST(month(opened_at) AS INTEGER) AS open_month
  FROM clean_filled
)"""

# Reference SQL for the clean table itself, without the run-dependent audit columns.
CLEAN_TICKETS_SQL = "WITH " + CLEAN_TICKETS_CTE + """
SELECT ticket_id, priority, product, category, subcategory, team, config_item, opened_at,
       resolved_at, closed_at, duration_s, close_code, description, solution, opened_by,
       parent_id, status, sla_eligible, sla_state, has_resolution, has_parent, has_product,
       has_category, has_subcategory, has_config_item, has_close_code, sla_breached,
       sla_not_applicable, open_year, open_month
FROM clean"""
