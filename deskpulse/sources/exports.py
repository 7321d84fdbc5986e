"""Ticket export files: semicolon-separated lines to typed raw ticket rows.

Parsing is column expressions over (file_name, line_no, line) rows, so every
line is handled in parallel; lines with a wrong field count are not dropped
silently but routed to a quarantine table with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.sources.tables import RAW_TICKET_FIELDS

# A field after its ';': quotes are counted from the left, and one left open reaches to the end.
_QUOTED_FIELD = ';((?:[^";]++|"[^"]*+(?:"|$))*+)'
_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_WHOLE_NUMBER = r"^-?\d+$"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

EXPORT_ROW_COLUMNS = ("file_name", "line_no") + tuple(n for n, _ in RAW_TICKET_FIELDS)
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("line", T.StringType()),
])


def parse_timestamp(text: Column) -> Column:
    """A 'yyyy-MM-dd HH:mm:ss' wall-clock time; null for any other text or an impossible date."""
    parsed = F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT)).cast("timestamp_ntz")
    return F.when(text.rlike(_TIMESTAMP_TEXT), parsed)


def parse_whole_number(text: Column) -> Column:
    return F.when(text.rlike(_WHOLE_NUMBER), text.try_cast("long"))


def _fields(lines: DataFrame) -> DataFrame:
    body = F.regexp_replace(F.col("line"), r"\r$", "")
    parts = F.when(body.contains('"'), F.regexp_extract_all(F.concat(F.lit(";"), body), F.lit(_QUOTED_FIELD), F.lit(1))) \
        .otherwise(F.split(body, ";", -1))
    return (lines.filter(F.col("line_no") > 1)  # line 1 of every file is its header
            .select("file_name", "line_no", "line", parts.alias("_f")))


def parse_export_lines(lines: DataFrame, required: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Typed rows for data lines with exactly 19 fields, and the quarantined rest.

    Fields are mapped by position; empty fields become null, quotes are
    removed, other text is kept as is. Bad timestamps and non-integer
    durations become null rather than failing the load. Lines in which a
    ``required`` field is null are quarantined too.
    """
    staged = _fields(lines)
    n = len(RAW_TICKET_FIELDS)
    good = staged.filter(F.size("_f") == n)
    cols = []
    for i, (name, dtype) in enumerate(RAW_TICKET_FIELDS):
        raw = F.regexp_replace(F.col("_f")[i], '"', "")
        text = F.when(raw != "", raw)
        if isinstance(dtype, T.TimestampNTZType):
            value = parse_timestamp(text)
        elif isinstance(dtype, T.LongType):
            value = parse_whole_number(text)
        else:
            value = text
        cols.append(value.cast(dtype).alias(name))
    typed = good.select("file_name", "line_no", "line", *cols)
    quarantine = staged.filter(F.size("_f") != n).select(
        "file_name", "line_no",
        F.concat(F.lit("expected 19 fields, found "), F.size("_f").cast("string")).alias("reason"),
        "line")
    if required:
        lacking = F.coalesce(*[F.when(F.col(name).isNull(), F.lit(f"no valid {name}")) for name in required])
        quarantine = quarantine.unionByName(typed.filter(lacking.isNotNull()).select(
            "file_name", "line_no", lacking.alias("reason"), "line"))
        typed = typed.filter(lacking.isNull())
    return typed.drop("line"), quarantine


def load_export_files(lines: DataFrame, raw_path: str, quarantine_path: str) -> DataFrame:
    """Parse export lines, replace the raw table and the quarantine, and return the raw rows
    as written."""
    rows, quarantine = parse_export_lines(lines)
    rows.write.mode("overwrite").parquet(raw_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return lines.sparkSession.read.parquet(raw_path)


def read_export_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """(file_name, line_no, line) rows from delimited export files on storage.

    Each file is read whole by one task (exports are daily files) and split
    into numbered lines, keeping the header as line 1.
    """
    files = (spark.read.option("wholetext", True).text(pattern)
             .select(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"),
                     F.col("value")))
    lines = files.select("file_name", F.posexplode(F.split("value", "\n")).alias("pos", "line"))
    out = lines.select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line")
    # A trailing newline yields one empty last element, which is not a line.
    out = out.filter(~((F.col("line") == "") & (F.col("line_no") > 1)))
    return out
