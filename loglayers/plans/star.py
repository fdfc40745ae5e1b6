"""The cleansed requests as a warehouse model: one fact table and a table each of clients, targets and agents.

Members get whole-number keys when they are first loaded and keep them.  Every
table grows by parts that count only once they are finished, so a load that
stops half way can be repeated, and a finished one is not loaded again.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglayers.operators.numbering import dense_row_numbers
from loglayers.sources.versions import finished_versions, new_version

#: Key column of each member table, and the text that its members hold.
MEMBER_TEXTS = {"client_key": "ip", "target_key": "request", "agent_key": "user_agent"}
FACT_COLUMNS = ["row_id", *MEMBER_TEXTS, "datetime", "method", "status_code", "size_into_KB", "referrer", "referrer_present"]


def _members_path(root: str, key: str) -> str:
    return f"{root.rstrip('/')}/{key.removesuffix('_key')}_members"


def read_members(spark: SparkSession, root: str, key: str) -> DataFrame | None:
    """The member table behind ``key``: the key and its text, null included; None before the first load."""
    parts = finished_versions(spark, _members_path(root, key))
    return spark.read.parquet(*parts) if parts else None


def read_facts(spark: SparkSession, root: str) -> DataFrame:
    """The fact table: the rows of all finished loads."""
    loads = {part.rsplit("/", 1)[0]: part for part in finished_versions(spark, f"{root.rstrip('/')}/request_facts/*")}
    return spark.read.parquet(*loads.values()).select(FACT_COLUMNS)


def add_members(rows: DataFrame, root: str, key: str) -> DataFrame:
    """Give texts without a key the next free ones, and return the whole member table."""
    spark, text = rows.sparkSession, MEMBER_TEXTS[key]
    known, texts, first = read_members(spark, root, key), rows.select(text).distinct(), 0
    if known is not None:
        texts = texts.join(known.select(F.col(text).alias("known")), F.col(text).eqNullSafe(F.col("known")), "left_anti")
        first = known.agg(F.max(key)).first()[0]
        first = 0 if first is None else first + 1
    dense_row_numbers(texts, [text], id_col=key, first_id=first).write.parquet(new_version(_members_path(root, key)))
    return read_members(spark, root, key)


def load_requests(cleansed: DataFrame, root: str, load: str) -> None:
    """Load cleansed rows under the name ``load``; a load that has finished before changes nothing.

    Texts compare exactly, and a missing text is a member of its own.  Run one
    load at a time, since each hands out the next free keys.
    """
    spark = cleansed.sparkSession
    target = f"{root.rstrip('/')}/request_facts/{quote(load, safe='')}"
    if finished_versions(spark, target):
        return
    facts = cleansed
    for key, text in MEMBER_TEXTS.items():
        # Stored member tables are plain inputs, so a text with very many requests is split over tasks.
        members = add_members(cleansed, root, key).withColumnRenamed(text, "member")
        facts = facts.join(members, F.col(text).eqNullSafe(F.col("member"))).drop(text, "member")
    facts.select(FACT_COLUMNS).write.parquet(new_version(target))
