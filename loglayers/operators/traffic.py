"""Hourly and daily traffic reports over the cleansed table.

All of these are hash aggregations with map-side partial aggregation, so a
hot client, hour or target is combined on the map side before it reaches a
shuffle.  Exact distinct counts use Spark's expand-based two-level
aggregation, which also partially aggregates (key, client) pairs first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglayers.functions import cleansed_time, day_bucket, hour_bucket, hour_start, parse_log_time, status_class, subnet_24
from loglayers.operators.projection import project_once
from loglayers.operators.reports import COUNTED_METHODS, method_counts


def _day_hour(cleansed: DataFrame):
    return hour_bucket(F.coalesce(F.col("datetime"), F.lit("Na")))


def _rows():
    return F.count(F.lit(1))


def hourly_status_classes(cleansed: DataFrame) -> DataFrame:
    """Requests per hour and status class (1xx..5xx, other)."""
    return (
        cleansed.select(_day_hour(cleansed).alias("day_hour"), status_class(F.col("status_code")).alias("status_class"))
        .groupBy("day_hour", "status_class")
        .agg(_rows().alias("requests"))
    )


def hourly_bytes_served(cleansed: DataFrame) -> DataFrame:
    """Requests, requests with a known size, and total and largest kilobytes per hour."""
    return (
        cleansed.select(_day_hour(cleansed).alias("day_hour"), "size_into_KB")
        .groupBy("day_hour")
        .agg(
            _rows().alias("requests"),
            F.count("size_into_KB").alias("sized_requests"),
            F.sum("size_into_KB").alias("total_kb"),
            F.max("size_into_KB").alias("max_kb"),
        )
    )


def referrer_presence_hourly(cleansed: DataFrame) -> DataFrame:
    """Requests per hour and how many came with a referrer."""
    return (
        cleansed.select(_day_hour(cleansed).alias("day_hour"), "referrer_present")
        .groupBy("day_hour")
        .agg(_rows().alias("requests"), F.count_if(F.col("referrer_present") == "Y").alias("with_referrer"))
        .withColumn("share", F.col("with_referrer") / F.col("requests"))
    )


def daily_distinct_clients(cleansed: DataFrame) -> DataFrame:
    """Requests and exact distinct client addresses per day."""
    return (
        cleansed.select(day_bucket(F.col("datetime")).alias("day"), "ip")
        .groupBy("day")
        .agg(_rows().alias("requests"), F.count_distinct("ip").alias("clients"))
    )


def agent_token_daily(cleansed: DataFrame) -> DataFrame:
    """Requests and distinct clients per day and user-agent token."""
    return (
        cleansed.select(
            day_bucket(F.col("datetime")).alias("day"),
            F.coalesce(F.col("user_agent"), F.lit("Na")).alias("user_agent"),
            "ip",
        )
        .groupBy("day", "user_agent")
        .agg(_rows().alias("requests"), F.count_distinct("ip").alias("clients"))
    )


def client_daily_activity(cleansed: DataFrame) -> DataFrame:
    """Per-client PUT, POST, HEAD and all requests per day (Na-filled like the reports)."""
    return (
        cleansed.select(
            day_bucket(F.col("datetime")).alias("day"),
            F.coalesce(F.col("ip"), F.lit("Na")).alias("ip"),
            F.coalesce(F.col("method"), F.lit("Na")).alias("method"),
        )
        .groupBy("day", "ip")
        .agg(*method_counts(F.col("method")), _rows().alias("requests"))
    )


def subnet_daily_traffic(cleansed: DataFrame) -> DataFrame:
    """Daily requests and distinct clients per IPv4 /24 block; other addresses left out."""
    return (
        cleansed.select(day_bucket(F.col("datetime")).alias("day"), subnet_24(F.col("ip")).alias("subnet"), "ip")
        .where(F.col("subnet").isNotNull())
        .groupBy("day", "subnet")
        .agg(_rows().alias("requests"), F.count_distinct("ip").alias("clients"))
    )


def error_prone_paths(cleansed: DataFrame, min_requests: int = 20) -> DataFrame:
    """Targets with at least ``min_requests`` requests and their share of 5xx answers."""
    return (
        cleansed.where(F.col("request").isNotNull())
        .groupBy("request")
        .agg(_rows().alias("requests"), F.count_if(F.col("status_code").between(500, 599)).alias("server_errors"))
        .where(F.col("requests") >= min_requests)
        .withColumn("error_share", F.col("server_errors") / F.col("requests"))
    )


# The host part of an absolute URL: after "scheme://", up to a port, path,
# query, fragment or user-info separator.
_URL_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#@]+)"


def referrer_hosts_daily(raw: DataFrame) -> DataFrame:
    """Requests and distinct clients per day and referring host.

    Reads the raw rows, whose referrers are still unrewritten URLs.  The day
    is the parsed log time as ``MM-dd-yyyy`` (``Na`` when it does not parse);
    the host is lower-cased; rows without a URL referrer are left out.
    """
    day = F.coalesce(F.date_format(parse_log_time(F.col("datetime")), "MM-dd-yyyy"), F.lit("Na"))
    host = F.lower(F.regexp_extract(F.col("referrer"), _URL_HOST, 1))
    return (
        raw.select(day.alias("day"), host.alias("referrer_host"), "ip")
        .where(F.col("referrer_host").isNotNull() & (F.col("referrer_host") != ""))
        .groupBy("day", "referrer_host")
        .agg(_rows().alias("requests"), F.count_distinct("ip").alias("clients"))
    )


def dense_hourly_series(cleansed: DataFrame) -> DataFrame:
    """A gap-free hourly series from the first to the last logged hour.

    The hour grid is generated from the min and max hour (one row, then one
    row per hour of the span) and left-joined to the hourly counts; both
    sides hold one row per hour, so the join is small whatever the log size.
    """
    timed = project_once(
        cleansed, hour_start(cleansed_time(F.col("datetime"))).alias("hour"), F.col("ip"), F.col("method")
    ).where(F.col("hour").isNotNull())
    counts = timed.groupBy("hour").agg(
        _rows().alias("requests"),
        F.count_distinct("ip").alias("clients"),
        *method_counts(F.col("method")),
    )
    grid = counts.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour")
    )
    metrics = ["requests", "clients", *COUNTED_METHODS]
    return grid.join(counts, "hour", "left").select(
        "hour", *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in metrics]
    )


# Reference SQL (DuckDB dialect) over a ``cleansed_rows`` view.
_DAY_HOUR_SQL = """CASE WHEN len(string_split(coalesce(datetime, 'Na'), ':')) >= 2
       THEN string_split(datetime, ':')[1] || ' ' || string_split(datetime, ':')[2]
       ELSE 'Na' END"""
_DAY_SQL = "coalesce(substr(datetime, 1, 10), 'Na')"

HOURLY_STATUS_CLASSES_SQL = f"""
SELECT {_DAY_HOUR_SQL} AS day_hour,
       CASE WHEN status_code BETWEEN 100 AND 599
            THEN CAST(status_code // 100 AS VARCHAR) || 'xx' ELSE 'other' END AS status_class,
       count(*) AS requests
FROM cleansed_rows GROUP BY ALL
"""

HOURLY_BYTES_SERVED_SQL = f"""
SELECT {_DAY_HOUR_SQL} AS day_hour, count(*) AS requests, count(size_into_KB) AS sized_requests,
       sum(size_into_KB) AS total_kb, max(size_into_KB) AS max_kb
FROM cleansed_rows GROUP BY ALL
"""

REFERRER_PRESENCE_HOURLY_SQL = f"""
SELECT {_DAY_HOUR_SQL} AS day_hour, count(*) AS requests,
       count(*) FILTER (WHERE referrer_present = 'Y') AS with_referrer,
       (count(*) FILTER (WHERE referrer_present = 'Y')) / count(*) AS share
FROM cleansed_rows GROUP BY ALL
"""

DAILY_DISTINCT_CLIENTS_SQL = f"""
SELECT {_DAY_SQL} AS day, count(*) AS requests, count(DISTINCT ip) AS clients
FROM cleansed_rows GROUP BY ALL
"""

AGENT_TOKEN_DAILY_SQL = f"""
SELECT {_DAY_SQL} AS day, coalesce(user_agent, 'Na') AS user_agent,
       count(*) AS requests, count(DISTINCT ip) AS clients
FROM cleansed_rows GROUP BY ALL
"""

CLIENT_DAILY_ACTIVITY_SQL = f"""
SELECT {_DAY_SQL} AS day, coalesce(ip, 'Na') AS ip,
       count(*) FILTER (WHERE method = 'PUT') AS no_put,
       count(*) FILTER (WHERE method = 'POST') AS no_post,
       count(*) FILTER (WHERE method = 'HEAD') AS no_head,
       count(*) AS requests
FROM cleansed_rows GROUP BY ALL
"""

SUBNET_DAILY_TRAFFIC_SQL = f"""
SELECT {_DAY_SQL} AS day,
       string_split(ip, '.')[1] || '.' || string_split(ip, '.')[2] || '.' || string_split(ip, '.')[3] || '.0/24' AS subnet,
       count(*) AS requests, count(DISTINCT ip) AS clients
FROM cleansed_rows
WHERE regexp_full_match(ip, '[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+')
  AND list_bool_and(list_transform(string_split(ip, '.'), lambda x: TRY_CAST(x AS INTEGER) BETWEEN 0 AND 255))
GROUP BY ALL
"""

ERROR_PRONE_PATHS_SQL = """
SELECT request, count(*) AS requests,
       count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS server_errors,
       (count(*) FILTER (WHERE status_code BETWEEN 500 AND 599)) / count(*) AS error_share
FROM cleansed_rows WHERE request IS NOT NULL
GROUP BY request HAVING count(*) >= 20
"""

DENSE_HOURLY_SERIES_SQL = """
WITH timed AS (
  SELECT date_trunc('hour', try_strptime(datetime, '%m-%d-%Y:%H:%M:%S')) AS hour, ip, method
  FROM cleansed_rows WHERE try_strptime(datetime, '%m-%d-%Y:%H:%M:%S') IS NOT NULL),
counts AS (
  SELECT hour, count(*) AS requests, count(DISTINCT ip) AS clients,
         count(*) FILTER (WHERE method = 'PUT') AS no_put,
         count(*) FILTER (WHERE method = 'POST') AS no_post,
         count(*) FILTER (WHERE method = 'HEAD') AS no_head
  FROM timed GROUP BY hour),
grid AS (
  SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM counts)
SELECT grid.hour,
       CAST(coalesce(requests, 0) AS BIGINT) AS requests, CAST(coalesce(clients, 0) AS BIGINT) AS clients,
       CAST(coalesce(no_put, 0) AS BIGINT) AS no_put, CAST(coalesce(no_post, 0) AS BIGINT) AS no_post,
       CAST(coalesce(no_head, 0) AS BIGINT) AS no_head
FROM grid LEFT JOIN counts USING (hour)
"""

REFERRER_HOSTS_DAILY_SQL = """
SELECT coalesce(strftime(try_strptime(datetime, '%d/%b/%Y:%H:%M:%S'), '%m-%d-%Y'), 'Na') AS day,
       lower(regexp_extract(referrer, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#@]+)', 1)) AS referrer_host,
       count(*) AS requests, count(DISTINCT ip) AS clients
FROM raw_rows
WHERE regexp_extract(referrer, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#@]+)', 1) <> ''
GROUP BY ALL
"""
