"""Exact distinct clients of any span of hours, from one set of clients stored per hour.

Clients get whole-number keys when they are first seen and keep them, so an
hour's clients are a few bitmaps, and those of a span are the union of its
hours.  Each load adds a part to the stored hours; loading rows again adds
nothing to any union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglayers.functions import hour_start
from loglayers.operators.clients import timed_requests
from loglayers.plans import star
from loglayers.sources.versions import finished_versions, new_version


def _hours_path(root: str) -> str:
    return f"{root.rstrip('/')}/client_hours"


def store_client_hours(cleansed: DataFrame, root: str) -> None:
    """Add the clients of each hour in ``cleansed`` to those stored below ``root``.

    Rows without an address or a readable time are left out.  Run one load at
    a time, since each hands out the next free keys.
    """
    active = timed_requests(cleansed).select("ip", hour_start(F.col("time")).alias("hour")).distinct()
    keys = star.add_members(active, root, "client_key").withColumnRenamed("ip", "member")
    hours = active.join(keys, F.col("ip") == F.col("member")).groupBy("hour", F.bitmap_bucket_number("client_key").alias("block"))
    hours.agg(F.bitmap_construct_agg(F.bitmap_bit_position("client_key")).alias("clients")).write.parquet(new_version(_hours_path(root)))


def read_client_hours(spark: SparkSession, root: str) -> DataFrame:
    """The stored bitmaps of all finished loads: ``hour``, ``block`` of keys, ``clients``."""
    return spark.read.parquet(*finished_versions(spark, _hours_path(root)))


def count_clients(spans: DataFrame, root: str) -> DataFrame:
    """Distinct ``clients`` from ``first_hour`` to ``last_hour``, both included, for every different row of ``spans``.

    Whole days within a span are taken from one union per day, so long spans
    that overlap do not read each hour again.
    """
    hours = read_client_hours(spans.sparkSession, root).select("hour", "block", "clients", F.lit(False).alias("whole"))
    days = hours.groupBy(F.expr("cast(to_date(hour) as timestamp_ntz)").alias("hour"), "block").agg(F.bitmap_or_agg("clients").alias("clients"))
    spans = spans.select(*[F.col(c).cast("timestamp_ntz") for c in ("first_hour", "last_hour")]).distinct()
    parts = (
        spans.where("first_hour <= last_hour")
        .withColumn("day", F.explode(F.expr("transform(sequence(to_date(first_hour), to_date(last_hour)), day -> cast(day as timestamp_ntz))")))
        .withColumn("start", F.greatest("first_hour", "day"))
        .withColumn("end", F.expr("least(last_hour, day + interval 23 hours)"))
        .withColumn("whole", F.expr("start = day and end = day + interval 23 hours"))
        .withColumn("hour", F.expr("explode(if(whole, array(day), sequence(start, end, interval 1 hour)))"))
    )
    sets = hours.unionByName(days.withColumn("whole", F.lit(True)))
    blocks = parts.join(sets, ["whole", "hour"]).groupBy("first_hour", "last_hour", "block").agg(F.bitmap_or_agg("clients").alias("clients"))
    counts = blocks.groupBy("first_hour", "last_hour").agg(F.sum(F.bitmap_count("clients")).alias("clients"))
    return spans.join(counts, ["first_hour", "last_hour"], "left").fillna(0, ["clients"])


def clients_up_to_each_day(spark: SparkSession, root: str, span_days: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """For each day with a client (``last_day``): distinct clients of the ``span_days`` days that end with it."""
    lengths = F.explode(F.array(*map(F.lit, span_days))).alias("span_days")
    wanted = read_client_hours(spark, root).select(F.to_date("hour").alias("last_day")).distinct().select("last_day", lengths)
    first = F.expr("cast(date_sub(last_day, span_days - 1) as timestamp_ntz)").alias("first_hour")
    last = F.expr("cast(last_day as timestamp_ntz) + interval 23 hours").alias("last_hour")
    wanted = wanted.select("*", first, last)
    return wanted.join(count_clients(wanted, root), ["first_hour", "last_hour"]).select("last_day", "span_days", "clients")
