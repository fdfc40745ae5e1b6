"""Hourly request reports per client and across clients.

A client is its address text.  Null address, time and method become the
text ``Na`` before counting, so every input row lands in exactly one report
row.  Counting is a single hash aggregation with map-side partial
aggregation, which keeps a hot client or hour from piling up in one task;
the all-client report rolls the per-client rows up, so its client count is
an exact distinct count without a separate distinct pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglayers.functions import hour_bucket, parse_log_time
from loglayers.operators.numbering import dense_row_numbers
from loglayers.schemas import ACROSS_COLUMNS, PER_DEVICE_COLUMNS

COUNTED_METHODS = {"no_put": "PUT", "no_post": "POST", "no_head": "HEAD"}


def method_counts(method: Column, methods: dict[str, str] | None = None) -> list[Column]:
    """One conditional count per counted method; other methods add nothing."""
    methods = COUNTED_METHODS if methods is None else methods
    return [F.count_if(method == F.lit(m)).alias(name) for name, m in methods.items()]


def fill_for_reports(cleansed: DataFrame, value: str = "Na") -> DataFrame:
    """The report input: ip, time and method with nulls filled by ``value``."""
    return cleansed.select(
        F.coalesce(F.col("ip"), F.lit(value)).alias("ip"),
        F.coalesce(F.col("datetime"), F.lit(value)).alias("datetime"),
        F.coalesce(F.col("method"), F.lit(value)).alias("method"),
    )


def per_device_counts(cleansed: DataFrame, methods: dict[str, str] | None = None) -> DataFrame:
    """Unnumbered per-client hourly counts: day_hour, ip, no_put, no_post, no_head."""
    filled = fill_for_reports(cleansed)
    return (
        filled.select(hour_bucket(F.col("datetime")).alias("day_hour"), "ip", "method")
        .groupBy("day_hour", "ip")
        .agg(*method_counts(F.col("method"), methods))
    )


def across_device_counts(per_device: DataFrame) -> DataFrame:
    """Unnumbered all-client hourly counts from per-client rows."""
    return per_device.groupBy("day_hour").agg(
        F.count(F.lit(1)).alias("no_of_clients"),
        F.sum("no_put").cast("long").alias("no_put"),
        F.sum("no_post").cast("long").alias("no_post"),
        F.sum("no_head").cast("long").alias("no_head"),
    )


def number_per_device(per_device: DataFrame) -> DataFrame:
    """Per-client report with ids 0, 1, ... in (day_hour, ip) code-point order."""
    return dense_row_numbers(per_device, ["day_hour", "ip"]).select(*PER_DEVICE_COLUMNS)


def number_across(across: DataFrame, chronological: bool = False) -> DataFrame:
    """All-client report with ids 0, 1, ... in day_hour order.

    Text order by default (January hours sort before December ones); with
    ``chronological`` the hour the text denotes, and hours that do not parse
    (such as ``Na``) last in text order.
    """
    if not chronological:
        return dense_row_numbers(across, ["day_hour"]).select(*ACROSS_COLUMNS)
    hour = F.try_to_timestamp(F.col("day_hour"), F.lit("MM-dd-yyyy HH"))
    keyed = across.select("*", hour.isNull().alias("__unparsed"), hour.alias("__hour"))
    numbered = dense_row_numbers(keyed, ["__unparsed", "__hour", "day_hour"])
    return numbered.select(*ACROSS_COLUMNS)


def per_device_hourly(cleansed: DataFrame, methods: dict[str, str] | None = None) -> DataFrame:
    """PUT, POST and HEAD requests per hour and client, numbered in hour order."""
    return number_per_device(per_device_counts(cleansed, methods))


def across_devices_hourly(cleansed: DataFrame, chronological: bool = False) -> DataFrame:
    """Distinct clients and PUT, POST, HEAD requests per hour, numbered in hour order."""
    return number_across(across_device_counts(per_device_counts(cleansed)), chronological)


def hourly_method_counts(raw: DataFrame) -> DataFrame:
    """Requests per hour and method exactly as logged, every method kept.

    The hour comes from parsing the raw time; unparsable or null times and
    null methods fall into ``Na``.
    """
    day_hour = F.coalesce(F.date_format(parse_log_time(F.col("datetime")), "MM-dd-yyyy HH"), F.lit("Na"))
    return (
        raw.select(day_hour.alias("day_hour"), F.coalesce(F.col("method"), F.lit("Na")).alias("method"))
        .groupBy("day_hour", "method")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


# Reference SQL (DuckDB dialect) over a ``cleansed_rows`` view: the report
# input with nulls filled and the hour bucket derived.
_REPORT_INPUT_SQL = """
  filled AS (
    SELECT coalesce(ip, 'Na') AS ip,
           coalesce(datetime, 'Na') AS dt,
           coalesce(method, 'Na') AS method
    FROM cleansed_rows),
  bucketed AS (
    SELECT CASE WHEN len(string_split(dt, ':')) >= 2
                THEN string_split(dt, ':')[1] || ' ' || string_split(dt, ':')[2]
                ELSE 'Na' END AS day_hour,
           ip, method
    FROM filled),
  per_device AS (
    SELECT day_hour, ip,
           count(*) FILTER (WHERE method = 'PUT') AS no_put,
           count(*) FILTER (WHERE method = 'POST') AS no_post,
           count(*) FILTER (WHERE method = 'HEAD') AS no_head
    FROM bucketed GROUP BY day_hour, ip)"""

# Per-client hourly counts, numbered in (day_hour, ip) order.
PER_DEVICE_HOURLY_SQL = f"""
WITH {_REPORT_INPUT_SQL}
SELECT CAST(row_number() OVER (ORDER BY day_hour, ip) - 1 AS BIGINT) AS row_id,
       day_hour, ip,
       CAST(no_put AS BIGINT) AS no_put,
       CAST(no_post AS BIGINT) AS no_post,
       CAST(no_head AS BIGINT) AS no_head
FROM per_device
"""

# All-client hourly counts, numbered in day_hour text order.
ACROSS_DEVICES_HOURLY_SQL = f"""
WITH {_REPORT_INPUT_SQL},
  across AS (
    SELECT day_hour, count(*) AS no_of_clients, sum(no_put) AS no_put,
           sum(no_post) AS no_post, sum(no_head) AS no_head
    FROM per_device GROUP BY day_hour)
SELECT CAST(row_number() OVER (ORDER BY day_hour) - 1 AS BIGINT) AS row_id,
       day_hour,
       CAST(no_of_clients AS BIGINT) AS no_of_clients,
       CAST(no_put AS BIGINT) AS no_put,
       CAST(no_post AS BIGINT) AS no_post,
       CAST(no_head AS BIGINT) AS no_head
FROM across
"""

# All-client hourly counts, numbered in true time order; unparsable last.
CHRONOLOGICAL_ACROSS_DEVICES_SQL = f"""
WITH {_REPORT_INPUT_SQL},
  across AS (
    SELECT day_hour, count(*) AS no_of_clients, sum(no_put) AS no_put,
           sum(no_post) AS no_post, sum(no_head) AS no_head
    FROM per_device GROUP BY day_hour)
SELECT CAST(row_number() OVER (
         ORDER BY try_strptime(day_hour, '%m-%d-%Y %H') IS NULL,
                  try_strptime(day_hour, '%m-%d-%Y %H'), day_hour) - 1 AS BIGINT) AS row_id,
       day_hour,
       CAST(no_of_clients AS BIGINT) AS no_of_clients,
       CAST(no_put AS BIGINT) AS no_put,
       CAST(no_post AS BIGINT) AS no_post,
       CAST(no_head AS BIGINT) AS no_head
FROM across
"""

# Requests per hour and method as logged, over a ``raw_rows`` view.
HOURLY_METHOD_COUNTS_SQL = """
SELECT coalesce(strftime(try_strptime(datetime, '%d/%b/%Y:%H:%M:%S'), '%m-%d-%Y %H'), 'Na') AS day_hour,
       coalesce(method, 'Na') AS method,
       count(*) AS requests
FROM raw_rows
GROUP BY ALL
"""
