"""Secrets in texts: keyword automaton, anchored patterns near its hits, checksum validation."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "token")
#: Patterns tried only where one of their keywords, in lower case, begins.
ANCHORED = {
    "assign": (("password", "passwd", "secret", "token", "api_key", "apikey"),
               re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE)),
    "access": (("akia",), re.compile(r"AKIA[A-Z0-9]+")),
    "token": (("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
              re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")),
}
HEX = re.compile(r"[0-9a-f]{32,}")
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

Span = tuple[int, int, str]


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, (words, _) in ANCHORED.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def checksum_holds(body: str, check: str) -> bool:
    """Whether the last six base-62 digits of a token are the CRC-32 of the 30 before them."""
    value = 0
    for digit in check:
        value = value * 62 + DIGITS.index(digit)
    return value == crc32(body.encode())


def _accepted(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[1]) >= 8
    if kind == "access":
        return len(match[0]) >= 16
    return checksum_holds(match[1], match[2])


def find_secrets(text: str, automaton: ahocorasick.Automaton | None = None) -> list[Span]:
    """``(start, end, kind)`` of every secret, in code points, by start and then by kind.

    Matches of a kind are leftmost and do not overlap, those that are then rejected as too
    short or for their checksum included. Runs of hexadecimal digits have no keyword; one
    pattern finds them directly.
    """
    spans = [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    reached = dict.fromkeys(ANCHORED, 0)
    lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    for last, (kind, length) in (automaton or _automaton()).iter(lowered):
        start = last - length + 1
        if start >= reached[kind] and (match := ANCHORED[kind][1].match(text, start)):
            reached[kind] = match.end()
            if _accepted(kind, match):
                spans.append((start, match.end(), kind))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def redact(text: str, spans: Iterable[Span]) -> str:
    """The text with every stretch of secrets replaced by a mark that names the first one's kind."""
    out, reached = [], 0
    for start, end, kind in spans:
        if start >= reached:
            out += [text[reached:start], f"[removed {kind}]"]
        reached = max(reached, end)
    return "".join([*out, text[reached:]])


def scan_secrets(documents: DataFrame) -> DataFrame:
    """All columns of ``documents`` but the text, with its ``secrets`` and ``clean_text``.

    ``secrets`` is an array of ``start``, ``end`` (exclusive) and ``kind``; ``clean_text`` has
    them replaced and is null where nothing was found, so that clean texts are not copied.
    Null and empty texts hold no secrets; repeated rows are scanned alike. Columns of the
    same names in the input are replaced. One pass over the whole texts, without a shuffle.
    """
    kept = documents.drop("secrets", "clean_text")
    others = [f for f in kept.schema.fields if f.name != "text"]

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch in batches:
            spans, clean = [], []
            for value in batch["text"]:
                text = value.as_py() or ""
                found = find_secrets(text, automaton)
                spans.append([{"start": s, "end": e, "kind": k} for s, e, k in found])
                clean.append(redact(text, found) if found else None)
            yield pa.RecordBatch.from_arrays(
                [*[batch[f.name] for f in others], pa.array(spans, _SPANS), pa.array(clean, pa.string())],
                [*[f.name for f in others], "secrets", "clean_text"])

    schema = kept.select(*[f.name for f in others], F.lit(None).cast(_SPANS_DDL).alias("secrets"),
                         F.lit(None).cast("string").alias("clean_text")).schema
    return kept.mapInArrow(scanned, schema)


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
_SPANS_DDL = "array<struct<start: long, end: long, kind: string>>"


def secret_digest(scanned: DataFrame) -> DataFrame:
    """Counts and positions per document, for reports that must not repeat the secrets."""
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return scanned.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(*KINDS[:3]))), 256).alias("base_sha256"),
        listed("secrets").alias("spans"))
