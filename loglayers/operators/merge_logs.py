"""One log from the logs of all servers, in true time order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglayers.functions import is_blank, split_log_line, utc_time
from loglayers.operators.numbering import dense_row_numbers, parts_for_text
from loglayers.operators.projection import project_once
from loglayers.operators.quality import first_deliveries

MERGED_COLUMNS = ["day", "position", "utc_time", "log_file", "line_no", "line"]


def merge_by_utc_time(access_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each non-blank file line once with its place in its UTC day, and the lines without a usable time.

    ``position`` counts from 1 within ``day`` by time, file and line number.
    Lines are dealt by ranges of time, so a busy day is shared by many tasks,
    and the partitions of the result follow each other in time.
    """
    lines = first_deliveries(access_lines).where(~is_blank(F.col("line")))
    fields = split_log_line(F.col("line"))
    split = project_once(lines, F.col("log_file"), F.col("line_no"), F.col("line"), fields.alias("fields"))
    timed = split.select(utc_time(F.col("fields.time_token"), F.col("fields.zone_token")).alias("utc_time"), "log_file", "line_no", "line")
    parts = parts_for_text(access_lines, "line")
    numbered = dense_row_numbers(timed, ["utc_time", "log_file", "line_no"], id_col="number", num_partitions=parts)
    untimed = numbered.where(F.col("utc_time").isNull()).select("log_file", "line_no", "line")
    merged = numbered.where(F.col("utc_time").isNotNull()).withColumn("day", F.to_date("utc_time"))
    # One row per calendar day: a few million at most, whatever the log's size.
    firsts = merged.groupBy("day").agg(F.min("number").alias("first"))
    merged = merged.join(F.broadcast(firsts), "day").withColumn("position", F.col("number") - F.col("first") + 1)
    return merged.select(MERGED_COLUMNS), untimed


def write_daily_logs(merged: DataFrame, path: str) -> None:
    """Write the bare lines as text, one folder per day, whose files read by name give the lines in order."""
    ordered = merged.sortWithinPartitions("day", "position").select("day", "line")
    ordered.write.partitionBy("day").text(path)
