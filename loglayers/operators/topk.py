"""Top-k reports: busiest targets per day and busiest clients per hour.

Counts come from a partially aggregated group-by; the ranking is a
``row_number`` window with a rank filter, which Spark plans with a
per-partition group limit before the shuffle, so each group sends at most k
rows per map task however large it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglayers.functions import day_bucket, hour_bucket


def top_k_per_group(counts: DataFrame, group: str, item: str, measure: str, k: int) -> DataFrame:
    """Rank ``item`` within ``group`` by ``measure`` descending, ties by item; keep ranks 1..k."""
    order = Window.partitionBy(group).orderBy(F.col(measure).desc(), F.col(item).asc())
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(group, F.col("rank").cast("int").alias("rank"), item, measure)
    )


def top_paths_per_day(cleansed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested targets of each day."""
    counts = (
        cleansed.where(F.col("request").isNotNull())
        .groupBy(day_bucket(F.col("datetime")).alias("day"), "request")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    return top_k_per_group(counts, "day", "request", "hits", k)


def top_clients_per_hour(cleansed: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest client addresses of each hour."""
    counts = (
        cleansed.where(F.col("ip").isNotNull())
        .groupBy(hour_bucket(F.coalesce(F.col("datetime"), F.lit("Na"))).alias("day_hour"), "ip")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return top_k_per_group(counts, "day_hour", "ip", "requests", k)


# Reference SQL (DuckDB dialect) over a ``cleansed_rows`` view.
TOP_PATHS_PER_DAY_SQL = """
WITH counts AS (
  SELECT coalesce(substr(datetime, 1, 10), 'Na') AS day, request, count(*) AS hits
  FROM cleansed_rows WHERE request IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY hits DESC, request) AS INTEGER) AS rank,
         request, hits FROM counts)
SELECT * FROM ranked WHERE rank <= 10
"""

TOP_CLIENTS_PER_HOUR_SQL = """
WITH counts AS (
  SELECT CASE WHEN len(string_split(coalesce(datetime, 'Na'), ':')) >= 2
              THEN string_split(datetime, ':')[1] || ' ' || string_split(datetime, ':')[2]
              ELSE 'Na' END AS day_hour, ip, count(*) AS requests
  FROM cleansed_rows WHERE ip IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT day_hour, CAST(row_number() OVER (PARTITION BY day_hour ORDER BY requests DESC, ip) AS INTEGER) AS rank,
         ip, requests FROM counts)
SELECT * FROM ranked WHERE rank <= 5
"""
