"""Reading access logs: shipped-line tables and folder trees of log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglayers.operators.layers import parse_lines

__all__ = ["parse_access_lines", "parse_lines", "read_log_files", "read_log_lines"]
from loglayers.schemas import LOG_FIELDS


def parse_access_lines(access_lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Shipped lines split into the ten log fields.

    One row per non-blank line, copies included, carrying ``log_file``,
    ``line_no``, ``shipped_at`` and the ``keep`` columns through unchanged.
    """
    return parse_lines(access_lines, "line", keep=["log_file", "line_no", "shipped_at", *(keep or [])])


def read_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every text line below ``root`` with its file and 1-based line number.

    Columns: ``log_file`` (path relative to ``root``), ``line_no``, ``line``.
    Large files are split across tasks.  Each split knows its byte offset in
    the file, so a per-split line count (one row per split) and a running sum
    per file give every split its first line number; no file is read by a
    single task and no line travels through the driver.
    """
    root_uri = root.rstrip("/")
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .text(root_uri)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("__path"),
            F.col("_metadata.file_block_start").alias("__block"),
            F.monotonically_increasing_id().alias("__pos"),
        )
    )
    splits = lines.groupBy("__path", "__block").agg(
        F.min("__pos").alias("__first_pos"), F.count(F.lit(1)).alias("__n")
    )
    earlier = Window.partitionBy("__path").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "__path",
        "__block",
        "__first_pos",
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__lines_before"),
    )
    numbered = lines.join(splits, ["__path", "__block"])
    # file_path is a URI; the relative name is whatever follows the root folder.
    root_tail = F.lit(root_uri.split(":", 1)[-1].rstrip("/") + "/")
    path = F.url_decode(F.replace(F.col("__path"), F.lit("+"), F.lit("%2B")))
    path_no_scheme = F.regexp_replace(path, r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    rel = F.substr(path_no_scheme, F.length(root_tail) + 1)
    return numbered.select(
        F.when(F.startswith(path_no_scheme, root_tail), rel).otherwise(path).alias("log_file"),
        (F.col("__lines_before") + F.col("__pos") - F.col("__first_pos") + 1).cast("long").alias("line_no"),
        F.col("line"),
    )


def read_log_files(spark: SparkSession, root: str) -> DataFrame:
    """A folder tree of access-log files as ``log_file``, ``line_no`` and the ten fields."""
    return parse_lines(read_log_lines(spark, root), "line", keep=["log_file", "line_no"]).select(
        "log_file", "line_no", *LOG_FIELDS
    )
