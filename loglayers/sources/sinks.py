"""Publishing tables: any Spark connector, catalog tables, log text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglayers.schemas import LOG_FIELDS


def publish(
    df: DataFrame,
    target: str,
    *,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
) -> None:
    """Write ``df`` through any installed connector, replacing the target by default.

    ``target`` is a path (anything with a slash), or a table name passed as
    the ``dbtable`` option for table connectors (JDBC and warehouse
    connectors).  Failures propagate.
    """
    writer = df.write.format(fmt).mode(mode).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if "/" in target:
        writer.save(target)
    else:
        writer.option("dbtable", target).save()


def save_catalog_table(
    df: DataFrame, name: str, mode: str = "errorifexists", fmt: str = "parquet", path: str | None = None
) -> None:
    """Save ``df`` as a catalog table; by default fail if the table exists.

    With ``path`` the table's files go there instead of the warehouse folder.
    """
    writer = df.write.format(fmt).mode(mode)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def read_by_day(spark: SparkSession, target: str) -> DataFrame:
    """A table written by ``publish_by_day``, with ``day`` as text."""
    rows = spark.read.parquet(target).withColumn("day", F.col("day").cast("string"))
    return rows.where(F.coalesce(*[F.col(c).cast("string") for c in rows.columns if c != "day"]).isNotNull())


def publish_by_day(df: DataFrame, target: str, days: list[str] | None = None) -> None:
    """Write rows partitioned by ``day`` (``MM-dd-yyyy``, ``Na`` without a time).

    Only the days present in the written rows are replaced (dynamic partition
    overwrite); with ``days`` only those days are written.  A named day
    without rows any more is replaced by one row of nulls, which
    ``read_by_day`` leaves out.
    """
    from loglayers.functions import day_bucket

    rows = df.withColumn("day", day_bucket(F.col("datetime")))
    if days is not None:
        rows = rows.where(F.col("day").isin(days))
        named = df.sparkSession.createDataFrame([(day,) for day in days], "day string")
        emptied = named.join(rows.select("day").distinct(), "day", "left_anti")
        rows = rows.unionByName(emptied, allowMissingColumns=True)
    # rebalance lets adaptive execution split a day that holds a large share
    # of the rows into several write tasks instead of one.
    (
        rows.hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(target)
    )


# Writer options that make log text read back field for field: values with
# spaces or quotes are quoted, quotes escaped with a backslash, nothing trimmed.
LOG_TEXT_OPTIONS = {
    "sep": " ",
    "quote": '"',
    "escape": "\\",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def format_log_line(df: DataFrame) -> DataFrame:
    """One ``line`` column of combined-log text from the ten log fields.

    A row of ten nulls begins with an empty quoted field, since a blank line is no row.
    """
    line = F.to_csv(F.struct(*[F.col(c) for c in LOG_FIELDS]), LOG_TEXT_OPTIONS)
    return df.select(F.when(F.trim(line) == "", F.concat(F.lit('""'), line)).otherwise(line).alias("line"))


# A compressed text file is read by a single task, so it holds no more lines than this.
LINES_PER_COMPRESSED_FILE = 1_000_000


def write_access_log(df: DataFrame, path: str, mode: str = "append", compression: str | None = None) -> None:
    """Write the ten log fields as headerless, space-separated log text files.

    With ``compression`` (such as ``gzip``) the files are compressed, which
    Spark's text and CSV readers undo by the file's ending.
    """
    writer = format_log_line(df).write.mode(mode)
    if compression:
        writer = writer.option("maxRecordsPerFile", LINES_PER_COMPRESSED_FILE)
    writer.text(path, compression=compression)
