"""Merging freshly computed per-client hourly counts with a published report.

A published report may hold several rows for one (day_hour, ip) from
earlier runs; the latest publication wins, then the largest row id.  The
reduction is an aggregation (``max_by``), not a sort of each key's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglayers.sources.versions import current_version, new_version

COUNTS = ["no_put", "no_post", "no_head"]


def latest_published(device_hours: DataFrame) -> DataFrame:
    """One row per (day_hour, ip): the latest published counts."""
    pick = F.max_by(F.struct(*COUNTS), F.struct("published_at", "row_id")).alias("__c")
    return device_hours.groupBy("day_hour", "ip").agg(pick).select(
        "day_hour", "ip", *[F.col(f"__c.{c}").alias(c) for c in COUNTS]
    )


def upsert_counts(published: DataFrame, fresh: DataFrame) -> DataFrame:
    """Published counts with every fresh key replaced or added; ``fresh`` flags which.

    Both inputs hold one row per (day_hour, ip).  Applying the same fresh
    counts again gives the same table.
    """
    old = published.select("day_hour", "ip", *[F.col(c).alias(f"__old_{c}") for c in COUNTS])
    new = fresh.select("day_hour", "ip", *[F.col(c).alias(f"__new_{c}") for c in COUNTS], F.lit(True).alias("__fresh"))
    joined = old.join(new, ["day_hour", "ip"], "full_outer")
    is_fresh = F.coalesce(F.col("__fresh"), F.lit(False))
    return joined.select(
        "day_hour",
        "ip",
        *[F.when(is_fresh, F.col(f"__new_{c}")).otherwise(F.col(f"__old_{c}")).cast("long").alias(c) for c in COUNTS],
        is_fresh.alias("fresh"),
    )


def add_counts(published: DataFrame, delta: DataFrame) -> DataFrame:
    """Published counts plus a batch of new counts, key by key (inserting new keys)."""
    both = published.select("day_hour", "ip", *COUNTS).unionByName(delta.select("day_hour", "ip", *COUNTS))
    return both.groupBy("day_hour", "ip").agg(*[F.sum(c).cast("long").alias(c) for c in COUNTS])


def report_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys added, removed or changed between two per-client hourly reports."""
    o = old.select("day_hour", "ip", F.lit(True).alias("__in_old"), *[F.col(c).alias(f"old_{c[3:]}") for c in COUNTS])
    n = new.select("day_hour", "ip", F.lit(True).alias("__in_new"), *[F.col(c).alias(f"new_{c[3:]}") for c in COUNTS])
    joined = o.join(n, ["day_hour", "ip"], "full_outer")
    differs = F.lit(False)
    for c in COUNTS:
        differs = differs | ~F.col(f"old_{c[3:]}").eqNullSafe(F.col(f"new_{c[3:]}"))
    change = (
        F.when(F.col("__in_old").isNull(), "added")
        .when(F.col("__in_new").isNull(), "removed")
        .when(differs, "changed")
    )
    return joined.select("day_hour", "ip", change.alias("change"), "old_put", "new_put", "old_post", "new_post", "old_head", "new_head").where(
        F.col("change").isNotNull()
    )


# Reference SQL (DuckDB dialect) over ``device_hours`` and ``cleansed_rows`` views.
_LATEST_SQL = """latest AS (
  SELECT day_hour, ip, no_put, no_post, no_head FROM (
    SELECT *, row_number() OVER (PARTITION BY day_hour, ip ORDER BY published_at DESC, row_id DESC) AS rn
    FROM device_hours) WHERE rn = 1)"""

_FRESH_SQL = """fresh AS (
  SELECT CASE WHEN len(string_split(coalesce(datetime, 'Na'), ':')) >= 2
              THEN string_split(datetime, ':')[1] || ' ' || string_split(datetime, ':')[2]
              ELSE 'Na' END AS day_hour,
         coalesce(ip, 'Na') AS ip,
         count(*) FILTER (WHERE method = 'PUT') AS no_put,
         count(*) FILTER (WHERE method = 'POST') AS no_post,
         count(*) FILTER (WHERE method = 'HEAD') AS no_head
  FROM cleansed_rows GROUP BY ALL)"""

UPSERT_DEVICE_HOURS_SQL = f"""
WITH {_LATEST_SQL}, {_FRESH_SQL}
SELECT coalesce(f.day_hour, l.day_hour) AS day_hour, coalesce(f.ip, l.ip) AS ip,
       CAST(CASE WHEN f.ip IS NOT NULL THEN f.no_put ELSE l.no_put END AS BIGINT) AS no_put,
       CAST(CASE WHEN f.ip IS NOT NULL THEN f.no_post ELSE l.no_post END AS BIGINT) AS no_post,
       CAST(CASE WHEN f.ip IS NOT NULL THEN f.no_head ELSE l.no_head END AS BIGINT) AS no_head,
       f.ip IS NOT NULL AS fresh
FROM latest l FULL OUTER JOIN fresh f ON l.day_hour = f.day_hour AND l.ip = f.ip
"""

REPORT_DIFF_SQL = f"""
WITH {_LATEST_SQL}, {_FRESH_SQL}
SELECT * FROM (
  SELECT coalesce(f.day_hour, l.day_hour) AS day_hour, coalesce(f.ip, l.ip) AS ip,
         CASE WHEN l.ip IS NULL THEN 'added' WHEN f.ip IS NULL THEN 'removed'
              WHEN l.no_put IS DISTINCT FROM f.no_put OR l.no_post IS DISTINCT FROM f.no_post
                   OR l.no_head IS DISTINCT FROM f.no_head THEN 'changed' END AS change,
         l.no_put AS old_put, CAST(f.no_put AS BIGINT) AS new_put,
         l.no_post AS old_post, CAST(f.no_post AS BIGINT) AS new_post,
         l.no_head AS old_head, CAST(f.no_head AS BIGINT) AS new_head
  FROM latest l FULL OUTER JOIN fresh f ON l.day_hour = f.day_hour AND l.ip = f.ip)
WHERE change IS NOT NULL
"""


def upsert_table(spark, target: str, fresh: DataFrame) -> DataFrame:
    """Merge ``fresh`` counts into the report stored at ``target``.

    The merged report becomes the table's new version, and the version it was
    made from stays until then, so a stop loses no hours.  Merging the same
    fresh counts again leaves the table's rows as they are.
    """
    current = spark.read.parquet(current_version(spark, target) or target).select("day_hour", "ip", *COUNTS)
    merged = new_version(target)
    upsert_counts(current, fresh).write.parquet(merged)
    return spark.read.parquet(merged)
