"""Per-client behaviour: sessions, busiest hours, first visits and spikes.

One address (a crawler, a gateway) may send a large share of all requests.
Nothing here sorts a client's whole history in one task: requests are first
collapsed to counts per distinct (client, time) or (client, hour), and
order-dependent work runs on hourly chunks whose summaries (one row per
client and hour) are stitched together afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglayers.functions import cleansed_time, hour_start
from loglayers.operators.projection import project_once


def timed_requests(cleansed: DataFrame, *more: str | Column) -> DataFrame:
    """Rows with an address and a parsable time: ``ip``, wall-clock ``time`` and ``more`` columns."""
    present = cleansed.where(F.col("ip").isNotNull() & F.col("datetime").isNotNull())
    return project_once(present, F.col("ip"), cleansed_time(F.col("datetime")).alias("time"), *more).where(
        F.col("time").isNotNull()
    )


def hourly_client_counts(cleansed: DataFrame) -> DataFrame:
    """Requests per client and clock hour (``ip``, ``hour``, ``requests``)."""
    return (
        timed_requests(cleansed)
        .groupBy("ip", hour_start(F.col("time")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def busiest_hour_per_client(cleansed: DataFrame) -> DataFrame:
    """Each client's busiest hour (ties to the earliest), its requests and the client total."""
    hourly = hourly_client_counts(cleansed)
    return hourly.groupBy("ip").agg(
        F.min_by("hour", F.struct(F.negative("requests"), F.col("hour"))).alias("peak_hour"),
        F.max("requests").alias("peak_requests"),
        F.sum("requests").cast("long").alias("total_requests"),
    )


def new_clients_per_day(cleansed: DataFrame) -> DataFrame:
    """Per date: clients seen for the first time, and clients seen before.

    The window over a client runs on its distinct active dates only, at most
    one row per day of the log.
    """
    active = timed_requests(cleansed).select("ip", F.to_date("time").alias("date")).distinct()
    first = F.min("date").over(Window.partitionBy("ip"))
    flagged = active.select("date", (F.col("date") == first).alias("is_new"))
    return flagged.groupBy("date").agg(
        F.count_if("is_new").alias("new_clients"),
        F.count_if(~F.col("is_new")).alias("returning_clients"),
    )


def client_traffic_spikes(cleansed: DataFrame, min_requests: int = 20, factor: float = 5.0) -> DataFrame:
    """Client hours with at least ``min_requests`` and ``factor`` times the client's median hour."""
    hourly = hourly_client_counts(cleansed)
    median = F.median("requests").over(Window.partitionBy("ip"))
    return (
        hourly.select("ip", "hour", "requests", median.cast("double").alias("median_requests"))
        .where((F.col("requests") >= min_requests) & (F.col("requests") >= F.lit(factor) * F.col("median_requests")))
    )


def number_sessions(points: DataFrame, gap_seconds: int) -> DataFrame:
    """Add ``session_no`` to rows that are unique in ``ip`` and ``time``.

    A silence of more than ``gap_seconds`` begins a new session.  Sessions are
    found inside hourly chunks in parallel; a per-chunk summary (first and
    last time, local session count) then decides, chunk by chunk, whether a
    chunk's first session continues the previous chunk's last one, and gives
    each chunk its offset in the client's session numbering.
    """
    columns = points.columns
    points = points.withColumn("chunk", hour_start(F.col("time")))
    in_chunk = Window.partitionBy("ip", "chunk").orderBy("time")
    prev = F.lag("time").over(in_chunk)
    starts = F.when(prev.isNull() | (F.timestamp_diff("SECOND", prev, F.col("time")) > gap_seconds), 1).otherwise(0)
    points = points.withColumn("new", starts).withColumn(
        "local_no", F.sum("new").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0))
    )
    chunks = points.groupBy("ip", "chunk").agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time"), F.max("local_no").alias("n_local")
    )
    by_chunk = Window.partitionBy("ip").orderBy("chunk")
    prev_last = F.lag("last_time").over(by_chunk)
    continues = (prev_last.isNotNull() & (F.timestamp_diff("SECOND", prev_last, F.col("first_time")) <= gap_seconds)).cast("long")
    chunks = chunks.withColumn("continues", continues).select(
        "ip",
        "chunk",
        F.coalesce(F.sum("n_local").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum("continues").over(by_chunk.rowsBetween(Window.unboundedPreceding, 0)).alias("merged"),
    )
    return points.join(chunks, ["ip", "chunk"]).select(
        *columns, (F.col("before") + F.col("local_no") - F.col("merged")).cast("long").alias("session_no")
    )


def client_sessions(cleansed: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Split each client's requests into visits separated by more than ``gap_seconds``.

    Requests at equal times stay together and copies count.
    """
    points = timed_requests(cleansed).groupBy("ip", "time").agg(F.count(F.lit(1)).alias("n"))
    return number_sessions(points, gap_seconds).groupBy("ip", "session_no").agg(
        F.min("time").alias("session_start"),
        F.max("time").alias("session_end"),
        F.sum("n").cast("long").alias("requests"),
    )


def visit_landing_pages(cleansed: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per day and first target (``Na``: none): visits that begin there, those of one request, and all their requests.

    Visits are those of ``client_sessions``; of requests at the same time the smallest ``row_id`` is the first.
    """
    points = (
        timed_requests(cleansed, "row_id", F.coalesce("request", F.lit("Na")).alias("request"))
        .groupBy("ip", "time")
        .agg(F.count(F.lit(1)).alias("n"), F.min_by("request", "row_id").alias("request"))
    )
    visits = number_sessions(points, gap_seconds).groupBy("ip", "session_no").agg(
        F.to_date(F.min("time")).alias("day"), F.min_by("request", "time").alias("landing"), F.sum("n").alias("n")
    )
    return visits.groupBy("day", "landing").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("n") == 1).alias("single_visits"), F.sum("n").alias("requests")
    )


def client_retention_weekly(cleansed: DataFrame) -> DataFrame:
    """Of the clients first seen in each week (named by its Monday), how many return in each later week of the log."""
    week = F.to_date(F.date_trunc("week", "time")).alias("week")
    active = timed_requests(cleansed).select("ip", week).distinct()
    cohort = F.min("week").over(Window.partitionBy("ip")).alias("cohort_week")
    weekly = active.select(cohort, "week").groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("clients"))
    # From here on there is one row per pair of weeks.
    last = F.max("week").over(Window.partitionBy(F.lit(0))).alias("last_week")
    later = F.expr("cast(datediff(week, cohort_week) / 7 as int)").alias("later")
    by_cohort = weekly.select("cohort_week", "clients", later, last).groupBy("cohort_week", "last_week").agg(
        F.map_from_entries(F.collect_list(F.struct("later", "clients"))).alias("clients")
    )
    weeks = F.expr("explode(sequence(0, cast(datediff(last_week, cohort_week) / 7 as int)))").alias("weeks_later")
    return by_cohort.select("cohort_week", weeks, "clients").select(
        "cohort_week",
        "weeks_later",
        F.expr("clients[0]").alias("cohort_clients"),
        F.expr("coalesce(clients[weeks_later], 0L)").alias("active_clients"),
        F.expr("coalesce(clients[weeks_later], 0L) / clients[0]").alias("retention"),
    )


# Reference SQL (DuckDB dialect) over a ``cleansed_rows`` view.
_TIMED_SQL = """timed AS (
  SELECT ip, try_strptime(datetime, '%m-%d-%Y:%H:%M:%S') AS time FROM cleansed_rows
  WHERE ip IS NOT NULL AND try_strptime(datetime, '%m-%d-%Y:%H:%M:%S') IS NOT NULL)"""

BUSIEST_HOUR_PER_CLIENT_SQL = f"""
WITH {_TIMED_SQL},
hourly AS (SELECT ip, date_trunc('hour', time) AS hour, count(*) AS requests FROM timed GROUP BY ALL),
ranked AS (
  SELECT ip, hour, requests,
         row_number() OVER (PARTITION BY ip ORDER BY requests DESC, hour) AS rn,
         sum(requests) OVER (PARTITION BY ip) AS total
  FROM hourly)
SELECT ip, hour AS peak_hour, requests AS peak_requests, CAST(total AS BIGINT) AS total_requests
FROM ranked WHERE rn = 1
"""

NEW_CLIENTS_PER_DAY_SQL = f"""
WITH {_TIMED_SQL},
active AS (SELECT DISTINCT ip, CAST(time AS DATE) AS date FROM timed),
flagged AS (SELECT date, date = min(date) OVER (PARTITION BY ip) AS is_new FROM active)
SELECT date, count(*) FILTER (WHERE is_new) AS new_clients,
       count(*) FILTER (WHERE NOT is_new) AS returning_clients
FROM flagged GROUP BY date
"""

CLIENT_TRAFFIC_SPIKES_SQL = f"""
WITH {_TIMED_SQL},
hourly AS (SELECT ip, date_trunc('hour', time) AS hour, count(*) AS requests FROM timed GROUP BY ALL),
med AS (SELECT ip, hour, requests, CAST(median(requests) OVER (PARTITION BY ip) AS DOUBLE) AS median_requests FROM hourly)
SELECT ip, hour, requests, median_requests FROM med
WHERE requests >= 20 AND requests >= 5 * median_requests
"""

CLIENT_SESSIONS_SQL = f"""
WITH {_TIMED_SQL},
marked AS (
  SELECT ip, time,
         CASE WHEN lag(time) OVER w IS NULL
                OR epoch(time) - epoch(lag(time) OVER w) > 1800 THEN 1 ELSE 0 END AS new
  FROM timed WINDOW w AS (PARTITION BY ip ORDER BY time)),
numbered AS (
  SELECT ip, time, sum(new) OVER (PARTITION BY ip ORDER BY time
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM marked)
SELECT ip, CAST(session_no AS BIGINT) AS session_no, min(time) AS session_start,
       max(time) AS session_end, count(*) AS requests
FROM numbered GROUP BY ip, session_no
"""

VISIT_LANDING_PAGES_SQL = """
WITH timed AS (
  SELECT ip, row_id, coalesce(request, 'Na') AS request, try_strptime(datetime, '%m-%d-%Y:%H:%M:%S') AS time
  FROM cleansed_rows WHERE ip IS NOT NULL AND try_strptime(datetime, '%m-%d-%Y:%H:%M:%S') IS NOT NULL),
marked AS (
  SELECT *, coalesce(epoch(time) - epoch(lag(time) OVER (PARTITION BY ip ORDER BY time, row_id)) > 1800, true) AS new
  FROM timed),
numbered AS (SELECT *, count(*) FILTER (WHERE new) OVER (PARTITION BY ip ORDER BY time, row_id) AS visit FROM marked),
visits AS (
  SELECT CAST(min(time) AS DATE) AS day, arg_min(request, (time, row_id)) AS landing, count(*) AS n
  FROM numbered GROUP BY ip, visit)
SELECT day, landing, count(*) AS visits, count(*) FILTER (WHERE n = 1) AS single_visits, CAST(sum(n) AS BIGINT) AS requests
FROM visits GROUP BY day, landing
"""

CLIENT_RETENTION_WEEKLY_SQL = f"""
WITH {_TIMED_SQL},
active AS (SELECT DISTINCT ip, CAST(date_trunc('week', time) AS DATE) AS week FROM timed),
cohorts AS (SELECT ip, min(week) AS cohort_week FROM active GROUP BY ip),
sizes AS (SELECT cohort_week, count(*) AS cohort_clients FROM cohorts GROUP BY cohort_week),
grid AS (
  SELECT *, unnest(range(0, (SELECT max(week) FROM active) - cohort_week + 1, 7)) // 7 AS weeks_later FROM sizes),
returned AS (
  SELECT cohort_week, (week - cohort_week) // 7 AS weeks_later, count(*) AS n
  FROM active JOIN cohorts USING (ip) GROUP BY ALL)
SELECT cohort_week, CAST(weeks_later AS INTEGER) AS weeks_later, cohort_clients, coalesce(n, 0) AS active_clients,
       coalesce(n, 0) / cohort_clients AS retention
FROM grid LEFT JOIN returned USING (cohort_week, weeks_later)
"""
