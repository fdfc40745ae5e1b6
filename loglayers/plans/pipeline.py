"""The layer flow from shipped log lines to five published tables.

raw → cleansed → curated, plus the per-client and all-client hourly reports.
Each layer is written once and the next one reads the written table, so all
outputs come from one snapshot of the input, raw ids stay fixed, and no
layer is recomputed for a later write.  Write failures propagate and fail
the run; a rerun overwrites every table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglayers.functions import hour_bucket
from loglayers.operators.layers import cleansed_layer, raw_layer
from loglayers.operators.reports import across_device_counts, number_across, number_per_device, per_device_counts
from loglayers.schemas import ACROSS_TABLE, CLEANSED_TABLE, CURATED_TABLE, PER_DEVICE_TABLE, RAW_TABLE
from loglayers.sources.logs import parse_access_lines
from loglayers.sources.sinks import publish
from loglayers.sources.versions import current_version, finish_version, new_version

#: Formats without transactions of their own.
PLAIN_FILES = {"parquet", "orc", "csv", "json", "text", "avro"}


@dataclass(frozen=True)
class Publisher:
    """Where and how layer tables are published.

    ``root`` is a folder (one sub-folder per table); plain files are written
    as a new version that readers switch to once it is finished, and other
    path-based formats replace the table in their own transaction.  For a
    table connector give ``fmt`` and ``options`` and leave ``root`` empty, and
    table names are passed as ``dbtable``.
    """

    root: str = ""
    fmt: str = "parquet"
    options: dict | None = None

    def target(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}" if self.root else table

    def write(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> None:
        target = self.target(table)
        if self.root and self.fmt in PLAIN_FILES:
            target = new_version(target)
        publish(df, target, fmt=self.fmt, options=self.options, partition_by=partition_by)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        reader = spark.read.format(self.fmt).options(**(self.options or {}))
        if self.root and self.fmt in PLAIN_FILES:
            return reader.load(current_version(spark, self.target(table)))
        if self.root:
            return reader.load(self.target(table))
        return reader.option("dbtable", table).load()


def publish_raw(access_lines: DataFrame, publisher: Publisher) -> DataFrame:
    """Parse shipped lines into the raw table, publish it and return it as written."""
    spark = access_lines.sparkSession
    raw = raw_layer(parse_access_lines(access_lines))
    publisher.write(raw, RAW_TABLE)
    return publisher.read(spark, RAW_TABLE)


def publish_raw_from_fields(log: DataFrame, publisher: Publisher) -> DataFrame:
    """Publish the raw table from already split log fields and return it as written."""
    publisher.write(raw_layer(log), RAW_TABLE)
    return publisher.read(log.sparkSession, RAW_TABLE)


def publish_cleansed(raw: DataFrame, publisher: Publisher, **options) -> DataFrame:
    """Cleanse raw rows, publish the cleansed table and return it as written."""
    publisher.write(cleansed_layer(raw, **options), CLEANSED_TABLE)
    return publisher.read(raw.sparkSession, CLEANSED_TABLE)


def publish_curated(cleansed: DataFrame, publisher: Publisher) -> dict[str, DataFrame]:
    """Publish the curated detail and both hourly reports from one snapshot.

    The detail is the cleansed rows unchanged.  The all-client report is
    rolled up from the written per-client report, so the per-client counts
    are computed once.
    """
    spark = cleansed.sparkSession
    publisher.write(cleansed, CURATED_TABLE)
    curated = publisher.read(spark, CURATED_TABLE)
    per_device = number_per_device(per_device_counts(curated))
    publisher.write(per_device, PER_DEVICE_TABLE)
    per_device = publisher.read(spark, PER_DEVICE_TABLE)
    across = number_across(across_device_counts(per_device.drop("row_id")))
    publisher.write(across, ACROSS_TABLE)
    return {
        CURATED_TABLE: curated,
        PER_DEVICE_TABLE: per_device,
        ACROSS_TABLE: publisher.read(spark, ACROSS_TABLE),
    }


def release_curated(cleansed: DataFrame, root: str) -> dict[str, DataFrame]:
    """Publish the three curated tables as one release below ``root``.

    Readers switch to all three at once when the last one is written.  A run
    that stops before leaves the earlier release as it was.
    """
    folder = new_version(root)
    publish_curated(cleansed, Publisher(root=folder))
    finish_version(cleansed.sparkSession, folder)
    return read_release(cleansed.sparkSession, root)


def read_release(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three curated tables of the newest finished release, by name; none before the first release."""
    folder = current_version(spark, root)
    tables = (CURATED_TABLE, PER_DEVICE_TABLE, ACROSS_TABLE) if folder else ()
    return {table: Publisher(root=folder).read(spark, table) for table in tables}


def publish_without_bots(cleansed: DataFrame, verdicts: DataFrame, publisher: Publisher) -> DataFrame:
    """Publish both hourly reports without the clients whose latest clear review says bot.

    Where reviews of the same time disagree, the client is a bot.  Returns
    every hour of ``cleansed`` with the all-client counts that remain and
    ``removed_requests``.
    """
    spark, verdict = cleansed.sparkSession, F.lower(F.trim("verdict"))
    bots = (
        verdicts.where(verdict.isin("bot", "human"))
        .groupBy("ip")
        .agg(F.max(F.struct("reviewed_at", (verdict == "bot").alias("bot")))["bot"].alias("bot"))
        .where("bot")
    )
    flagged = cleansed.select("ip", "datetime", "method").join(bots, "ip", "left")
    per_device, across = f"{PER_DEVICE_TABLE}_without_bots", f"{ACROSS_TABLE}_without_bots"
    publisher.write(number_per_device(per_device_counts(flagged.where("bot is null"))), per_device)
    counts = across_device_counts(publisher.read(spark, per_device).drop("row_id"))
    publisher.write(number_across(counts), across)
    hour = hour_bucket(F.coalesce("datetime", F.lit("Na"))).alias("day_hour")
    removed = flagged.groupBy(hour).agg(F.count_if("bot").alias("removed_requests"))
    kept = publisher.read(spark, across).drop("row_id")
    return removed.join(kept, "day_hour", "left").fillna(0).select(*kept.columns, "removed_requests")


def logs_to_reports(access_lines: DataFrame, publisher: Publisher) -> dict[str, DataFrame]:
    """The whole flow: shipped lines to the five published tables."""
    return raw_to_reports(publish_raw(access_lines, publisher), publisher)


def fields_to_reports(log: DataFrame, publisher: Publisher) -> dict[str, DataFrame]:
    """The whole flow from split log fields to the five published tables."""
    return raw_to_reports(publish_raw_from_fields(log, publisher), publisher)


def raw_to_reports(raw: DataFrame, publisher: Publisher) -> dict[str, DataFrame]:
    """Cleansed, curated and both reports from a published raw table."""
    cleansed = publish_cleansed(raw, publisher)
    tables = publish_curated(cleansed, publisher)
    return {RAW_TABLE: raw, CLEANSED_TABLE: cleansed, **tables}


# Reference SQL (DuckDB dialect) over a ``cleansed_rows`` view: the curated
# detail is the cleansed rows unchanged.
CURATED_DETAIL_SQL = "SELECT * FROM cleansed_rows"
