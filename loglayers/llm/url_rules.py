"""Judging addresses by rules for hosts and paths.

Every address is expanded into the host suffixes and path prefixes that a rule
could name.  These meet the rules in a join on the first 32 bits of their
SHA-256 digests; full digests confirm a match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglayers.llm.hot_keys import join_groups

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str) -> tuple[Column, Column]:
    """Lower-case host (with any port) and path of an address; both empty when it is null or has no ``://``."""
    at = F.locate("://", F.col(url))
    rest = F.when(at > 0, F.substr(F.col(url), at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*(/[^?#]*)?", 1)
    return F.translate(host, UPPER, LOWER), path


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """The id column, ``host``, ``path``, ``rule`` and ``verdict`` for every row.

    ``rules`` has ``host`` (lower case), ``path`` and ``verdict``.  A rule fits
    its host and all subdomains when the address's path starts with its path.
    The longest host and path wins, then the longer host, then ``block``.
    Without a fitting rule ``rule`` is null and the verdict is ``default``.
    Repeated rows and ids are judged each on their own.  An empty table stays
    empty, and without rules every verdict is ``default``.
    """
    rule = F.concat("host", "path")
    rules = rules.select(
        F.col("verdict"),
        rule.alias("rule"),
        F.length("host").alias("host_length"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("path_length"),
        F.sha2(rule, 256).alias("rule_digest"),
    ).withColumn("prefix", F.substring("rule_digest", 1, 8))
    # Only suffixes and prefixes as long as some rule's can match.
    shapes = rules.agg(F.collect_set("labels"), F.collect_set("path_length")).first()
    label_counts, path_lengths = (F.lit(sorted(x)).cast("array<int>") for x in shapes)
    host, path = host_and_path(url_col)
    pages = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    # No host holds a slash, so this text tells addresses apart.
    pages = pages.withColumn("address", F.concat("host", "path"))

    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.filter(label_counts, lambda n: n <= F.size(labels)), lambda n: F.array_join(F.slice(labels, -n, n), ".")
    )
    prefixes = F.transform(
        F.filter(path_lengths, lambda n: n <= F.length("path")), lambda n: F.substr(F.col("path"), F.lit(1), n)
    )
    best = (
        pages.groupBy("address", "host", "path")
        .agg(F.count("*").alias("n"))
        .select("address", "n", "host", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
        .select("address", "n", "suffix", F.explode("prefixes").alias("start"))
        .select("address", "n", F.sha2(F.concat("suffix", "start"), 256).alias("digest"))
        .withColumn("prefix", F.substring("digest", 1, 8))
        .join(rules, "prefix")
        .where(F.col("digest") == F.col("rule_digest"))
        .groupBy("address", "n")
        .agg(F.max(F.struct(F.length("rule"), "host_length", "verdict", "rule")).alias("best"))
    )
    return join_groups(pages, best, "address", pages.count()).select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
