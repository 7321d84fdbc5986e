"""Published tables: read from a primary or fallback source and conform to a fixed schema.

Consumers of model outputs get tables from different writers: column names may
carry accents, spaces, capitals or a '%' sign, and a column may be missing. One
``select`` of aliases and casts maps any such table onto the declared schema.
"""

from __future__ import annotations

import logging
import re
import unicodedata

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.operators.predictions import published_risk
from deskpulse.sources.tables import SCHEMAS


def column_key(name: str) -> str:
    """Comparable form of a column name: no accents, lower case, '%' as 'pct', only
    letters and digits joined by single underscores."""
    text = unicodedata.normalize("NFKD", name)
    text = "".join(ch for ch in text if not unicodedata.combining(ch))
    text = text.replace("%", " pct ").lower()
    return re.sub(r"[^a-z0-9]+", "_", text).strip("_")


def conform_columns(df: DataFrame, schema: T.StructType, aliases: dict[str, str] | None = None,
                    yes_no: tuple[str, ...] = ()) -> tuple[DataFrame, list[str]]:
    """Select ``df`` into ``schema``: match names by ``column_key`` (or an alias map from
    source key to target name), cast to the declared types, add missing columns as null.

    Where several columns match one name, as when files with other headings were merged, the first
    value that is there counts. In the columns ``yes_no``, 1 and 0 become 'SIM' and 'NAO'.

    Returns the conformed frame and the target columns that had no source.
    """
    aliases = {column_key(k): v for k, v in (aliases or {}).items()}
    by_key: dict[str, list[str]] = {}
    for source in df.columns:
        key = column_key(source)
        target_key = column_key(aliases.get(key, key))
        by_key.setdefault(target_key, []).append(source)
    cols, missing = [], []
    for field in schema.fields:
        sources = by_key.get(column_key(field.name), [])
        if not sources:
            missing.append(field.name)
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            value = F.coalesce(*[F.col(f"`{source}`").try_cast(field.dataType) for source in sources])
            if field.name in yes_no:
                value = F.when(value.isin("1", "1.0", "true"), "SIM").when(value.isin("0", "0.0", "false"), "NAO").otherwise(value)
            cols.append(value.alias(field.name))
    return df.select(*cols), missing


def read_with_fallback(spark: SparkSession, primary: str, fallback: str,
                       fmt: str = "parquet") -> tuple[DataFrame, str]:
    """Read ``primary``; if it cannot be resolved, read ``fallback``. Returns the frame
    and which source served it."""
    try:
        df = spark.read.format(fmt).load(primary)
        df.schema  # resolve now so a missing path falls back here, not at the first action
        return df, "primary"
    except AnalysisException:
        return spark.read.format(fmt).load(fallback), "fallback"


def read_catalog_or_files(spark: SparkSession, table: str, files: str) -> tuple[DataFrame, str]:
    """Read a catalog table, or the Parquet ``files`` if it is missing or can't be read;
    returns the frame and which served it: 'catalog' or 'files'."""
    try:
        df = spark.read.table(table)
        df.head(1)  # a table whose data is gone fails here
        return df, "catalog"
    except PySparkException as error:
        logging.getLogger(__name__).warning("table %s can't be read, reading files: %s", table, error)
        return spark.read.parquet(files), "files"


def load_published_risk(spark: SparkSession, table: str, files: str) -> DataFrame:
    """Published breach risk with text percents as numbers, and the ``source`` that served it.

    Columns are matched whatever their case, accents or punctuation; repeated rows are kept.
    """
    published, source = read_catalog_or_files(spark, table, files)
    as_text = T.StructType([T.StructField(f.name, T.StringType() if f.name == "risk_pct" else f.dataType)
                            for f in SCHEMAS["breach_scores"].fields])
    rows, _ = conform_columns(published, as_text)
    return published_risk(rows).withColumn("source", F.lit(source))


def conform_published(spark: SparkSession, tables: dict[str, tuple[str, str]],
                      schemas: dict[str, T.StructType], out: str) -> DataFrame:
    """Write each published table below ``out`` in its fixed schema, replacing what was there.

    Returns a row per table: where it came from, how many rows were written, the columns that had to
    be added, and the values that didn't fit their type and became null.
    """
    summary = []
    for name, (primary, fallback) in tables.items():
        raw, source = read_with_fallback(spark, primary, fallback)
        conformed, missing = conform_columns(raw, schemas[name])
        conformed.write.mode("overwrite").parquet(f"{out}/{name}")
        filled = lambda df: df.agg(F.count(F.lit(1)), *[F.count(f"`{c}`") for c in df.columns]).first()
        given, (rows, *kept) = filled(raw)[1:], filled(spark.read.parquet(f"{out}/{name}"))
        summary.append((name, source, rows, ", ".join(missing), max(0, sum(given) - sum(kept)) if len(given) == len(kept) else None))
    return spark.createDataFrame(summary, "table_name string, source string, rows long, missing_columns string, lost_values long")
