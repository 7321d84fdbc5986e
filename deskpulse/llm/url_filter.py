"""URL rules matched through host-suffix and path-prefix expressions and short hash prefixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Adds ``host`` and ``path`` of ``url``; both are empty if it is null or has no ``://``."""
    after = F.when(F.instr("url", "://") > 0, F.expr("substr(url, instr(url, '://') + 3)"))
    host = F.regexp_extract(after, r"^([^/?#]*)", 1)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.coalesce(lower_ascii(host), F.lit("")), "path": F.coalesce(path, F.lit(""))})


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """All rows of ``pages`` with ``host``, ``path``, the ``rule`` that decides and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains
    where the URL's path starts with the rule's; the longest rule wins, among equally long
    ones the longest host, and ``block`` before ``allow`` for the same expression. URLs
    without a rule have a null ``rule`` and the ``default`` verdict. Columns of ``pages``
    with the result's names are replaced.

    Each distinct URL is expanded once: suffixes of its host with as many labels as some rule
    has, each with every prefix of its path that is as long as some rule's. The expressions meet the
    rules on the first four bytes of their SHA-256 alone; then the full digests are compared.
    """
    rule = F.concat(lower_ascii(F.col("host")), F.col("path"))
    listed = (rules.filter("host is not null and path is not null")
              .groupBy(rule.alias("rule"), F.size(F.split("host", r"\.")).alias("labels"), F.length("host").alias("host_length"), F.length("path").alias("path_length"))
              .agg(F.max("verdict").alias("verdict"))
              .withColumn("digest", F.sha2("rule", 256)).withColumn("short", F.substring("digest", 1, 8)))
    # A number for each length that occurs among the rules' hosts and paths, not for each rule.
    lengths, counts = [sorted(row[0] for row in listed.select(c).distinct().collect()) for c in ("path_length", "labels")]
    urls = with_host_and_path(pages.select("url").filter("url is not null").distinct()).filter("host != ''")
    labels = F.split("host", r"\.")
    expanded = (urls.withColumn("labels", labels)
                .withColumn("suffix", F.explode(F.transform(
                    F.filter(F.lit(counts).cast("array<int>"), lambda n: n <= F.size("labels")),
                    lambda n: F.array_join(F.slice("labels", -n, n), "."))))
                .withColumn("cut", F.explode(F.lit(lengths).cast("array<int>"))).filter("cut <= length(path)")
                .select("url", F.length("suffix").alias("host_length"), F.col("cut").alias("path_length"),
                        F.sha2(F.concat("suffix", F.expr("left(path, cut)")), 256).alias("digest")))
    # Inside the aggregate, the comparison stays out of the join's key.
    parts = ("digest", "host_length", "path_length")
    equal = F.struct(*[F.col(f"e.{c}") for c in parts]) == F.struct(*[F.col(f"r.{c}") for c in parts])
    fits = (expanded.withColumn("short", F.substring("digest", 1, 8)).alias("e").join(listed.alias("r"), "short")
            .groupBy("url").agg(F.max(F.when(equal, F.struct((F.col("r.host_length") + F.col("r.path_length")).alias("length"),
                                                             "r.host_length", "rule", "verdict"))).alias("_best"))
            .filter("_best is not null").select("url", "_best.rule", "_best.verdict"))
    judged = with_host_and_path(pages.drop("rule", "verdict")).join(fits, "url", "left")
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(default)))
