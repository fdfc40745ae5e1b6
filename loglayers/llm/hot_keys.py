"""Joining groups with what was aggregated over them, however large one group is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups that may be broadcast, at most.
MOST_HOT = 20_000
#: Rows that one task can take without delay, so that smaller groups are never split.
FEW_ROWS = 256


def join_groups(rows: DataFrame, groups: DataFrame, key: str, total: int) -> DataFrame:
    """Left join of ``rows`` (``total`` at most) with ``groups``, which has one row per ``key`` and its number of rows, ``n``.

    A shuffle would send all rows of a group to one task.  Groups that hold more
    than one in ``MOST_HOT`` rows can't be many, so they are broadcast, and
    their rows are spread over all tasks while the others meet their groups.
    """
    limit = max(FEW_ROWS, total // MOST_HOT)
    values = [c for c in groups.columns if c not in (key, "n")]
    found = F.struct(*values)
    hot = groups.where(F.col("n") > limit).select(key, found.alias("hot"))
    rest = groups.where(F.col("n") <= limit).select(F.col(key).alias("met"), found.alias("rest"))
    spread = rows.join(F.broadcast(hot), key, "left").withColumn("anywhere", F.monotonically_increasing_id())
    spread = spread.withColumn("meets", F.when(F.col("hot").isNull(), F.col(key)).otherwise(F.col("anywhere").cast(rows.schema[key].dataType)))
    joined = spread.join(rest, F.col("meets") == F.col("met"), "left")
    return joined.select(*rows.columns, F.coalesce("hot", "rest").alias("found")).select(*rows.columns, "found.*")
