"""Approximate answers in fixed memory per group.

* Distinct clients per hour: a HyperLogLog sketch per hour (2^14 registers,
  about 0.8% standard error) instead of a set of addresses.
* Heavy-hitter targets: Spark's frequent-items summary (Misra-Gries style,
  one bounded counter map per partition, merged) yields a candidate set of
  at most ``1 / support`` targets; only those are counted exactly, through a
  semi-join against the broadcast candidates.  No shuffle of all distinct
  targets is needed.
* Size quantiles per day: the Greenwald-Khanna summary behind
  ``percentile_approx``, with rank error at most 1/10000 of the day's rows.
* Sampled counts: each row is kept when a seeded hash of its id falls below
  the sampling rate, so the sample does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglayers.functions import day_bucket, hour_bucket
from loglayers.operators.reports import method_counts

HLL_LG_K = 14


def approx_clients_per_hour(cleansed: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct clients (Na as one client) and exact requests per hour.

    The sketch skips empty text, so every address gets a character before it.
    """
    filled = cleansed.select(
        hour_bucket(F.coalesce(F.col("datetime"), F.lit("Na"))).alias("day_hour"),
        F.coalesce(F.col("ip"), F.lit("Na")).alias("ip"),
    )
    return filled.groupBy("day_hour").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("c"), "ip"), lg_k)).cast("double").alias("clients_estimate"),
        F.count(F.lit(1)).alias("requests"),
    )


def approx_top_paths(cleansed: DataFrame, min_share: float = 0.01, candidate_support: float = 0.005) -> DataFrame:
    """Targets with at least ``min_share`` of all requests, with their hit counts.

    The frequent-items summary keeps every target above ``candidate_support``
    (set below ``min_share``), so no heavy hitter is missed; the candidates'
    hits are then counted exactly.
    """
    n = cleansed.count()
    targets = cleansed.where(F.col("request").isNotNull()).select("request")
    candidates = targets.stat.freqItems(["request"], candidate_support).select(
        F.explode("request_freqItems").alias("request")
    )
    hits = (
        targets.join(F.broadcast(candidates), "request", "left_semi")
        .groupBy("request")
        .agg(F.count(F.lit(1)).alias("hits_estimate"))
    )
    return hits.where(F.col("hits_estimate") >= F.lit(min_share * n)).select(
        "request", "hits_estimate", (F.col("hits_estimate") / F.lit(float(max(n, 1)))).alias("share_estimate")
    )


def approx_size_quantiles(cleansed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of size_into_KB per day."""
    q = F.percentile_approx("size_into_KB", [0.5, 0.9, 0.99], accuracy)
    return (
        cleansed.where(F.col("size_into_KB").isNotNull())
        .groupBy(day_bucket(F.col("datetime")).alias("day"))
        .agg(q.alias("q"))
        .select("day", *[F.col("q")[i].cast("double").alias(name) for i, name in enumerate(["p50", "p90", "p99"])])
    )


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows kept independently with chance ``fraction``, by a seeded hash of ``key``."""
    resolution = 1_000_000
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(resolution))
    return df.where(bucket < F.lit(int(round(fraction * resolution))))


def sampled_method_counts(cleansed: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Daily PUT, POST and HEAD counts estimated from a ``fraction`` sample of rows."""
    sample = bernoulli_sample(cleansed, "row_id", fraction, seed)
    scale = 1.0 / fraction
    counts = sample.groupBy(day_bucket(F.col("datetime")).alias("day")).agg(*method_counts(F.col("method")))
    return counts.select(
        "day",
        *[
            F.round(F.col(c) * F.lit(scale)).cast("long").alias(f"{c[3:]}_estimate")
            for c in ("no_put", "no_post", "no_head")
        ],
    )
