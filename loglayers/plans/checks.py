"""Checking a curated run against the laws its reports must satisfy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ReportCheckFailed(RuntimeError):
    """Raised when a report law does not hold."""


def _facts(df: DataFrame, **measures) -> DataFrame:
    """One aggregate pass over ``df``: a (fact, value) row per measure."""
    agg = df.agg(*[col.cast("long").alias(name) for name, col in measures.items()])
    pairs = [F.struct(F.lit(name).alias("fact"), F.col(name).alias("value")) for name in measures]
    return agg.select(F.inline(F.array(*pairs)))


def report_invariants(cleansed: DataFrame, per_device: DataFrame, across: DataFrame) -> DataFrame:
    """One row per law: its name, the two sides, and whether they are equal.

    Each table is aggregated once into a few named facts; the facts (a dozen
    numbers) are gathered and paired into checks.
    """
    facts = (
        _facts(
            per_device,
            pd_rows=F.count(F.lit(1)),
            pd_keys=F.count_distinct("day_hour", "ip"),
            pd_max_id=F.max("row_id"),
        )
        .unionByName(
            _facts(
                across,
                ad_rows=F.count(F.lit(1)),
                ad_clients=F.sum("no_of_clients"),
                ad_put=F.sum("no_put"),
                ad_post=F.sum("no_post"),
                ad_head=F.sum("no_head"),
                ad_max_id=F.max("row_id"),
            )
        )
        .unionByName(
            _facts(
                cleansed,
                in_put=F.count_if(F.col("method") == "PUT"),
                in_post=F.count_if(F.col("method") == "POST"),
                in_head=F.count_if(F.col("method") == "HEAD"),
            )
        )
    )
    v = {r.fact: (r.value if r.value is not None else 0) for r in facts.collect()}
    pd_max = v["pd_max_id"] + 1 if v["pd_rows"] else 0
    ad_max = v["ad_max_id"] + 1 if v["ad_rows"] else 0
    rows = [
        ("per_device_keys", v["pd_rows"], v["pd_keys"]),
        ("clients_sum", v["pd_rows"], v["ad_clients"]),
        ("put_total", v["in_put"], v["ad_put"]),
        ("post_total", v["in_post"], v["ad_post"]),
        ("head_total", v["in_head"], v["ad_head"]),
        ("per_device_ids", pd_max, v["pd_rows"]),
        ("across_devices_ids", ad_max, v["ad_rows"]),
    ]
    return cleansed.sparkSession.createDataFrame(
        [(name, int(left), int(right), int(left) == int(right)) for name, left, right in rows],
        "check_name string, left_value long, right_value long, passed boolean",
    )


def enforce(checks: DataFrame) -> DataFrame:
    """Raise ``ReportCheckFailed`` when any law fails; otherwise return the checks.

    The check table has one row per law, so fetching it is cheap.
    """
    failed = [r.check_name for r in checks.collect() if not r.passed]
    if failed:
        raise ReportCheckFailed(f"report laws failed: {', '.join(failed)}")
    return checks


# Reference SQL (DuckDB dialect) over a ``cleansed_rows`` view: every law and
# its two sides for a correct run.
REPORT_INVARIANTS_SQL = """
WITH filled AS (
  SELECT coalesce(ip, 'Na') AS ip, coalesce(datetime, 'Na') AS dt, coalesce(method, 'Na') AS method
  FROM cleansed_rows),
bucketed AS (
  SELECT CASE WHEN len(string_split(dt, ':')) >= 2
              THEN string_split(dt, ':')[1] || ' ' || string_split(dt, ':')[2] ELSE 'Na' END AS day_hour,
         ip, method FROM filled),
per_device AS (SELECT day_hour, ip FROM bucketed GROUP BY ALL),
across AS (SELECT day_hour, count(*) AS clients FROM per_device GROUP BY day_hour),
facts AS (
  SELECT (SELECT count(*) FROM per_device) AS pd_rows,
         (SELECT count(*) FROM across) AS ad_rows,
         (SELECT sum(clients) FROM across) AS ad_clients,
         (SELECT count(*) FROM cleansed_rows WHERE method = 'PUT') AS put,
         (SELECT count(*) FROM cleansed_rows WHERE method = 'POST') AS post,
         (SELECT count(*) FROM cleansed_rows WHERE method = 'HEAD') AS head)
SELECT check_name, CAST(l AS BIGINT) AS left_value, CAST(r AS BIGINT) AS right_value, l = r AS passed
FROM facts, (VALUES
  ('per_device_keys', 0), ('clients_sum', 1), ('put_total', 2), ('post_total', 3),
  ('head_total', 4), ('per_device_ids', 5), ('across_devices_ids', 6)) AS c(check_name, k),
  LATERAL (SELECT
    CASE k WHEN 0 THEN pd_rows WHEN 1 THEN pd_rows WHEN 2 THEN put WHEN 3 THEN post
           WHEN 4 THEN head WHEN 5 THEN pd_rows ELSE ad_rows END AS l,
    CASE k WHEN 0 THEN pd_rows WHEN 1 THEN ad_clients WHEN 2 THEN put WHEN 3 THEN post
           WHEN 4 THEN head WHEN 5 THEN pd_rows ELSE ad_rows END AS r)
"""
