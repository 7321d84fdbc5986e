"""Spreadsheet exports: the first sheet of every workbook in a folder as raw ticket rows.

Workbooks are read with Spark's binary file source, so each file is one row and
the parsing runs in parallel, one workbook per task, inside ``mapInPandas``.
The Office Open XML package is a zip of XML parts; only the first sheet and the
shared strings are read. Cell text then goes through the same typed parsing as
the semicolon exports.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from itertools import islice
from typing import IO
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.sources.exports import parse_timestamp, parse_whole_number
from deskpulse.sources.tables import RAW_TICKET_FIELDS

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
_N_FIELDS = len(RAW_TICKET_FIELDS)
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)
_TIMESTAMP_FIELDS = {i for i, (_, t) in enumerate(RAW_TICKET_FIELDS) if isinstance(t, T.TimestampNTZType)}

#: Rows of a sheet that a task holds in Python at a time.
ROWS_AT_ONCE = 10_000

CELL_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("row_no", T.LongType())]
    + [T.StructField(f"c{i}", T.StringType()) for i in range(_N_FIELDS)])


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    first = book.find("m:sheets/m:sheet", _NS)
    rel_id = first.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", _NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _serial_to_text(value: str) -> str:
    """Excel day serials (days since 1899-12-30) to 'yyyy-MM-dd HH:mm:ss'; other text unchanged."""
    try:
        days = float(value)
    except ValueError:
        return value
    return (_EXCEL_EPOCH + dt.timedelta(days=days)).strftime("%Y-%m-%d %H:%M:%S")


def _elements(part: IO[bytes], tag: str) -> Iterator[ET.Element]:
    """Each ``tag`` element of an XML part in turn, emptied once it was used."""
    for _, element in ET.iterparse(part):
        if element.tag == f"{{{_NS['m']}}}{tag}":
            yield element
            element.clear()


def sheet_rows(content: bytes) -> Iterator[list[str | None]]:
    """Cell text of the first sheet, one list per row, ``_N_FIELDS`` cells wide.

    The sheet is unpacked and parsed row by row, so it is never in memory as a whole.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            with z.open("xl/sharedStrings.xml") as part:
                shared = ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in _elements(part, "si")]
        with z.open(_first_sheet_path(z)) as part:
            for row in _elements(part, "row"):
                yield _cells(row, shared)


def _cells(row: ET.Element, shared: list[str]) -> list[str | None]:
    cells: list[str | None] = [None] * _N_FIELDS
    for c in row.findall("m:c", _NS):
        i = _column_index(c.get("r"))
        if i >= _N_FIELDS:
            continue
        kind = c.get("t")
        if kind == "s":
            text = shared[int(c.find("m:v", _NS).text)]
        elif kind == "inlineStr":
            text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
        else:
            v = c.find("m:v", _NS)
            text = None if v is None else v.text
            if text is not None and i in _TIMESTAMP_FIELDS:
                text = _serial_to_text(text)
        cells[i] = text
    return cells


def _parse_files(batches):
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            name = path.rsplit("/", 1)[-1]
            numbered = ([name, n, *cells] for n, cells in enumerate(sheet_rows(content), start=1))
            while rows := list(islice(numbered, ROWS_AT_ONCE)):
                yield pd.DataFrame(rows, columns=CELL_SCHEMA.fieldNames())


def read_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Raw ticket rows from the first sheet of every workbook in ``folder``.

    Row 1 of a sheet is its header. Cells are mapped by position to the 19 raw
    columns; empty cells become null and timestamps or durations that do not
    parse become null, as for the delimited exports.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    cells = files.select("path", "content").mapInPandas(_parse_files, CELL_SCHEMA)
    data = cells.filter(F.col("row_no") > 1)
    cols = []
    for i, (name, dtype) in enumerate(RAW_TICKET_FIELDS):
        raw = F.col(f"c{i}")
        text = F.when(raw != "", raw)
        if isinstance(dtype, T.TimestampNTZType):
            value = parse_timestamp(text)
        elif isinstance(dtype, T.LongType):
            value = parse_whole_number(F.regexp_replace(text, r"\.0+$", ""))
        else:
            value = text
        cols.append(value.cast(dtype).alias(name))
    return data.select("file_name", F.col("row_no").alias("line_no"), *cols)
