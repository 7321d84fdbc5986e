"""Order-independent document fingerprints that can be updated piece by piece.

A text is a multiset of pieces: its paragraphs, cut into runs of up to three words. Each
piece is hashed into a wide vector, and the vectors are summed modulo a power of two.
Equal multisets have equal sums in any order, and a piece is added or deleted by adding
or subtracting its vector. Four lanes of whole hashes tell texts apart; 64 lanes of +1 or
-1 make the angle between two sums an estimate of how many pieces the texts share.
Everything is built from Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.blocks import partitions

#: Words of one paragraph with the blanks behind them, the break between paragraphs, or leading blanks.
PIECE = r"(?:[^\x20\x09-\x0D]++[\x20\x09]*+){1,3}+|[\x0A-\x0D]++|[\x20\x09]++"
#: Hexadecimal digits of a lane: sums count modulo 16 to this power.
EXACT_DIGITS, SIGN_DIGITS = 8, 6
_LOW = (1 << 32) - 1


def pieces(text: Column) -> Column:
    """The pieces of a text, in order; an empty text is one empty piece."""
    return F.when(text == "", F.array(F.lit(""))).otherwise(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)))


def vector_sums(piece: Column) -> list[Column]:
    """Aggregates that sum the pieces' vectors. Two lanes share a long, 32 bits apart.

    A text has fewer than 2^31 pieces, so no lane runs into the next.
    """
    signs = F.xxhash64(piece)
    exact = [F.xxhash64(piece, F.lit(seed)) for seed in (1, 2)]
    wide = [part.bitwiseAND(0x7FFFFFFF) for h in exact for part in (h, F.shiftrightunsigned(h, 33))]
    return [F.count(F.lit(1)).alias("n"), *[F.sum(lane).alias(f"e{k}") for k, lane in enumerate(wide)],
            *[F.sum(F.shiftrightunsigned(signs, k).bitwiseAND((1 << 32) | 1)).alias(f"s{k}") for k in range(32)]]


def fingerprint() -> Column:
    """The sums of ``vector_sums`` as one string of hexadecimal digits."""
    lanes = [F.lpad(F.hex(F.col(f"e{k}").bitwiseAND(_LOW)), EXACT_DIGITS, "0") for k in range(4)]
    counts = [F.col(f"s{k}").bitwiseAND(_LOW) for k in range(32)] + [F.shiftright(f"s{k}", 32) for k in range(32)]
    signed = [F.lpad(F.hex((2 * c - F.col("n")).bitwiseAND(16**SIGN_DIGITS - 1)), SIGN_DIGITS, "0") for c in counts]
    return F.lower(F.concat(*lanes, *signed))


def combined(mark: Column, other: Column, sign: int = 1) -> Column:
    """The fingerprint after the pieces behind ``other`` are added, or deleted if ``sign`` is -1."""
    lanes = [(EXACT_DIGITS * k + 1, EXACT_DIGITS) for k in range(4)]
    lanes += [(4 * EXACT_DIGITS + SIGN_DIGITS * k + 1, SIGN_DIGITS) for k in range(64)]
    number = lambda text, at, digits: F.conv(F.substring(text, at, digits), 16, 10).cast("long")
    return F.lower(F.concat(*[F.lpad(F.hex(F.pmod(number(mark, at, digits) + sign * number(other, at, digits), F.lit(16**digits))), digits, "0")
                              for at, digits in lanes]))


def _signs(mark: Column) -> Column:
    half = 16**SIGN_DIGITS // 2
    cut = lambda k: F.conv(F.substring(mark, 4 * EXACT_DIGITS + 1 + SIGN_DIGITS * k, SIGN_DIGITS), 16, 10).cast("double")
    return F.array(*[F.pmod(cut(k) + half, F.lit(2.0 * half)) - half for k in range(64)])


def likeness(a: str, b: str) -> Column:
    """Cosine of two columns of sign lanes, from 0 to 1."""
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)
    size = F.sqrt(dot(a, a) * dot(b, b))
    return F.when(size == 0, 0.0).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), dot(a, b) / size)))


def in_ranges(documents: DataFrame, ranges: int) -> DataFrame:
    """Deal rows into ranges of ``doc_id``, each followed by a copy of the row that comes next.

    Adds ``range`` and ``after``, true for the copy. The first row of all follows the last.
    Holds only the limits of the ranges on the driver.
    """
    cuts = documents.agg(F.percentile_approx("doc_id", [k / ranges for k in range(ranges)], 100 * ranges)).first()[0]
    cuts = sorted(set(cuts or []))
    limits = F.lit(cuts).cast("array<long>")
    at = F.when(F.col("doc_id").isNull(), len(cuts) - 1).otherwise(F.size(F.filter(limits, lambda c: c <= F.col("doc_id"))) - 1)
    place = lambda number, after: F.struct(number.alias("range"), F.lit(after).alias("after"))
    places = F.when(F.array_contains(limits, F.coalesce("doc_id", F.lit(-1))) & F.col("doc_id").isNotNull(),
                    F.array(place(F.col("_at"), False), place(F.pmod(F.col("_at") - 1, F.lit(max(1, len(cuts)))), True)))
    return (documents.withColumn("_at", at.cast("int"))
            .withColumn("_place", F.explode(F.coalesce(places, F.array(place(F.col("_at"), False)))))
            .select(*documents.columns, "_place.range", "_place.after"))


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    Takes ``doc_id`` and ``text``. The edit replaces the last half of the characters by as
    many from the start of the next document by ``doc_id``, or by all of it if it is shorter;
    the first document follows the last. Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.

    Null texts are empty. Rows with the same ``doc_id`` follow each other by text; rows
    without one come last. Other columns are ignored. The texts are shuffled once, by ranges
    of ``doc_id``; all later steps keep that partitioning.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    placed = in_ranges(texts, 4 * partitions(documents))
    order = Window.partitionBy("range").orderBy("after", F.col("doc_id").asc_nulls_last(), "text")
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = (placed.withColumn("next", F.coalesce(F.lead("text").over(order), F.lit("")))
              .withColumn("row", F.row_number().over(order)).withColumn("n_chars", F.length("text").cast("long"))
              .withColumn("edited", F.concat(F.substring(F.col("text"), F.lit(1), F.col("n_chars").cast("int") - half),
                                             F.substring(F.col("next"), F.lit(1), half))))
    keys = ["range", "row", "after", "doc_id", "n_chars", "sha", "version"]
    versions = F.array(F.struct(F.lit(0).alias("version"), F.col("text").alias("body")),
                       F.struct(F.lit(1).alias("version"), F.col("edited").alias("body")))
    summed = (edited.withColumn("sha", F.unhex(F.sha2("edited", 256))).select(*keys[:-1], F.inline(versions))
              .select(*keys, F.explode(pieces(F.col("body"))).alias("piece"))
              .groupBy(*keys).agg(*vector_sums(F.col("piece"))))
    marked = summed.select(*keys, fingerprint().alias("fingerprint")).withColumn("signs", _signs(F.col("fingerprint")))
    # A text's row is followed by that of its edited copy and then by that of the next text.
    later = Window.partitionBy("range").orderBy("row", "version")
    return (marked.withColumns({"edited_fingerprint": F.lead("fingerprint").over(later),
                                "edited_signs": F.lead("signs").over(later), "next_signs": F.lead("signs", 2).over(later)})
            .filter("version = 0 and not after")
            .select("doc_id", "n_chars", F.lower(F.hex("sha")).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                    likeness("signs", "edited_signs").alias("near_edited"),
                    F.coalesce(likeness("signs", "next_signs"), F.lit(0.0)).alias("near_next")))
