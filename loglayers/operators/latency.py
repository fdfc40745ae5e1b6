"""Response times: percentiles per hour, routes that became slower, and requests served at the same time.

Percentiles are exact.  Requests are first counted per distinct time, so what
one task orders is bounded by the distinct times of an hour or route.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglayers.functions import extract_request, hour_start, is_blank, log_time, split_log_line
from loglayers.operators.projection import project_once
from loglayers.schemas import LOG_DDL


def timed_requests(timed_lines: DataFrame) -> DataFrame:
    """One row per non-blank log-file line: ``time``, ``request`` and ``time_us``, each null when it can't be read.

    The response time is the eleventh field and counts only as whole microseconds.
    """
    lines = timed_lines.where(~is_blank(F.col("line")))
    parsed = project_once(lines, "log_file", "line_no", split_log_line(F.col("line"), LOG_DDL + ", took string").alias("f"))
    took = F.when(F.col("f.took").rlike("^[0-9]+$"), F.col("f.took").try_cast("long"))
    fields = project_once(
        parsed, "log_file", "line_no", log_time(F.col("f.time_token")).alias("time"),
        extract_request(F.col("f.request_line")).alias("request"), took.alias("time_us"),
    )
    return fields.dropDuplicates(["log_file", "line_no"])


def _ranked(requests: DataFrame, *keys: str) -> DataFrame:
    """Requests per key and response time (``n``), those no slower (``at_most``), and all with a known time (``known``)."""
    group = Window.partitionBy(*keys)
    timed = F.when(F.col("time_us").isNotNull(), F.col("n"))
    return requests.groupBy(*keys, "time_us").agg(F.count("*").alias("n")).select(
        "*",
        F.sum(timed).over(group.orderBy("time_us").rowsBetween(Window.unboundedPreceding, 0)).alias("at_most"),
        F.sum(timed).over(group).alias("known"),
    )


def _percentile(percent: int) -> Column:
    """The smallest known time that at least ``percent`` percent of the known times don't exceed."""
    return F.min(F.when(F.col("at_most") * 100 >= F.col("known") * percent, F.col("time_us")))


def request_latency_hourly(timed_lines: DataFrame) -> DataFrame:
    """Requests per log hour, how many have a known response time, and its percentiles; ``Na`` without a time."""
    hour = F.coalesce(F.date_format("time", "MM-dd-yyyy HH"), F.lit("Na"))
    ranked = _ranked(timed_requests(timed_lines).select(hour.alias("day_hour"), "time_us"), "day_hour")
    return ranked.groupBy("day_hour").agg(
        F.sum("n").alias("requests"),
        F.coalesce(F.max("known"), F.lit(0)).alias("timed_requests"),
        *[_percentile(p).alias(f"p{p}_us") for p in (50, 95, 99)],
        F.max("time_us").alias("max_us"),
    )


def route_latency_regressions(timed_lines: DataFrame, least_requests: int = 30, factor: float = 1.5) -> DataFrame:
    """Routes and weeks whose median response time is at least ``factor`` times that of the week before.

    A route is the target without query and fragment, with all-digit parts
    written ``{id}``.  Both weeks need ``least_requests`` timed requests.
    """
    path = F.regexp_extract("request", "^[^?#]*", 0)
    route = F.regexp_replace(path, "(?<![^/])[0-9]++(?![^/])", "{id}")
    known = timed_requests(timed_lines).where("time is not null and request is not null and time_us is not null")
    week = F.to_date(F.date_trunc("week", "time"))
    weekly = (
        _ranked(known.select(route.alias("route"), week.alias("week"), "time_us"), "route", "week")
        .groupBy("route", "week")
        .agg(F.max("known").alias("requests"), _percentile(50).alias("median_us"))
        .where(F.col("requests") >= least_requests)
    )
    before = F.lag(F.struct("week", "median_us")).over(Window.partitionBy("route").orderBy("week"))
    return (
        weekly.withColumn("before", before)
        .where("before.week = date_sub(week, 7) and before.median_us > 0")
        .select(
            "route", "week", "requests", "median_us", F.col("before.median_us").alias("previous_median_us"),
            (F.col("median_us") / F.col("before.median_us")).alias("ratio"),
        )
        .where(F.col("ratio") >= factor)
    )


def peak_requests_in_flight(timed_lines: DataFrame) -> DataFrame:
    """Per server and hour with a timed request: these requests, and how many were served at once, at most and on average.

    A request is in flight from its log time until its response time has
    passed, into later hours too.  The server is the log file's name before
    its first slash.

    Starts and ends are added up inside each server's hour; what is still in
    flight from earlier hours comes from one summary row per server and hour.
    """
    hour_us = 3_600_000_000
    known = timed_requests(timed_lines).where("time is not null and time_us is not null").select(
        F.substring_index("log_file", "/", 1).alias("server"),
        F.expr("timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01', time)").alias("begun"),
        "time_us",
        hour_start(F.col("time")).alias("hour_start"),
    )
    # Each hour with a request also gets a row at its very start, where earlier requests may be all there is.
    changes = known.selectExpr(
        "server",
        f"""stack(3,
            begun, 1, 1, hour_start,
            try_add(begun, time_us), -1, 0, cast(null as timestamp_ntz),
            begun - pmod(begun, {hour_us}), 0, 0, hour_start) as (at, change, requests, hour_start)""",
    )
    moments = changes.where("at is not null").groupBy("server", "at").agg(
        F.sum("change").alias("change"), F.sum("requests").alias("requests"), F.max("hour_start").alias("hour_start")
    )
    hour = Window.partitionBy("server", "hour").orderBy("at")
    moments = moments.withColumn("hour", F.expr(f"at - pmod(at, {hour_us})")).select(
        "*",
        F.sum("change").over(hour.rowsBetween(Window.unboundedPreceding, 0)).alias("level"),
        (F.coalesce(F.lead("at").over(hour) - F.col("hour"), F.lit(hour_us)) - (F.col("at") - F.col("hour"))).alias("lasts"),
    )
    hours = moments.groupBy("server", "hour").agg(
        F.max("hour_start").alias("hour_start"), F.sum("requests").alias("requests"), F.sum("change").alias("change"),
        F.max("level").alias("peak"), F.sum(F.col("level") * F.col("lasts")).alias("busy_us"),
    )
    earlier = F.sum("change").over(Window.partitionBy("server").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    return hours.withColumn("earlier", F.coalesce(earlier, F.lit(0))).where("requests > 0").select(
        "server", "hour_start", "requests", (F.col("earlier") + F.col("peak")).alias("peak"),
        (F.col("earlier") + F.col("busy_us") / hour_us).alias("avg_in_flight"),
    )
