"""Loading newly arrived log lines into the raw table, run after run.

Every run reads only what was shipped since the last finished one.  A line can
be shipped again much later, so each run also leaves a bitmap per file and
block of lines, one bit a line, and drops what those of earlier runs hold; the
loaded rows themselves are never read again.  Rows and bitmaps of a run become
visible together, at its end: a run that stops half way has loaded nothing,
and the next one takes its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loglayers.functions import is_blank
from loglayers.operators.layers import raw_layer
from loglayers.operators.numbering import dense_row_numbers
from loglayers.operators.quality import first_deliveries
from loglayers.schemas import RAW_COLUMNS
from loglayers.session import checkpoint_root
from loglayers.sources.logs import parse_access_lines
from loglayers.sources.versions import finish_version, finished_versions, new_version

INCREMENTAL_COLUMNS = ["log_file", "line_no", *RAW_COLUMNS]
#: Lines whose bits share one bitmap; the size that Spark's bitmap functions work with.
BLOCK_LINES = 32_768


def _holds(bitmap: Column, position: Column) -> Column:
    """Whether a bitmap has the bit at ``position``."""
    byte = F.conv(F.hex(F.substr(bitmap, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.pmod(F.floor(byte / F.pow(F.lit(2), position % 8)), F.lit(2)) == 1


def append_new_lines(lines: DataFrame, table_path: str) -> int:
    """Append to the raw table at ``table_path`` the file lines it does not hold yet, each at its first arrival.

    ``lines`` are all lines shipped up to now; of each file, the run takes those
    shipped at or after the file's latest arrival that an earlier run has loaded.
    Row ids go on from the largest one.  Run one load at a time.  Returns the
    number of rows appended.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    earlier, first_id = finished_versions(spark, table_path), 0
    loaded = spark.read.parquet(*[f"{run}/loaded" for run in earlier]) if earlier else None
    if loaded is not None:
        first_id = loaded.agg(F.max("next_id")).first()[0] or 0
        latest = loaded.groupBy("log_file").agg(F.max("shipped_until").alias("latest"))
        lines = lines.join(F.broadcast(latest), "log_file", "left").where("latest is null or shipped_at >= latest").drop("latest")
    block, position = F.expr(f"line_no div {BLOCK_LINES}"), F.pmod("line_no", F.lit(BLOCK_LINES)).cast("int")
    fresh = first_deliveries(lines).withColumn("block", block)
    if loaded is not None:
        known = loaded.groupBy("log_file", "block").agg(F.bitmap_or_agg("lines").alias("lines"))
        fresh = fresh.join(known, ["log_file", "block"], "left").where(F.col("lines").isNull() | ~_holds(F.col("lines"), position)).drop("lines")
    fresh = fresh.checkpoint()
    # Numbered before they are split: dealing rows out by range computes them twice.
    numbered = dense_row_numbers(fresh.where(~is_blank(F.col("line"))), ["log_file", "line_no"], id_col="row_id", first_id=first_id)
    raw = raw_layer(parse_access_lines(numbered, keep=["row_id"]), id_col="row_id", keep=["log_file", "line_no"])
    run, written = new_version(table_path), Observation()
    raw.select(*INCREMENTAL_COLUMNS).observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(f"{run}/rows")
    added = written.get["rows"]
    bits = fresh.groupBy("log_file", "block").agg(
        F.bitmap_construct_agg(position).alias("lines"), F.max("shipped_at").alias("shipped_until"), F.lit(first_id + added).alias("next_id")
    )
    bits.write.parquet(f"{run}/loaded")
    finish_version(spark, run)
    return added


def read_raw_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows of all finished runs."""
    return spark.read.parquet(*[f"{run}/rows" for run in finished_versions(spark, table_path)]).select(*INCREMENTAL_COLUMNS)
