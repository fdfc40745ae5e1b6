"""Dense, gap-free row numbers in a sort order, computed without a single task.

A global ``row_number()`` over an unpartitioned window moves every row into
one task.  Instead the table is range-partitioned on the sort key and sorted
within partitions; each partition counts its rows, a running sum over those
counts (one row per partition, so its size is bounded by the partition
count) gives every partition its first number, and each row adds its
position inside the partition.

Range bounds are sampled, so two evaluations of the same range exchange may
cut the rows differently.  The sorted, tagged rows are therefore written
once with a reliable ``checkpoint()`` to the shared checkpoint folder; both
the counting and the numbering read that copy, and a lost executor cannot
make them disagree.  The copy is the (already aggregated) table being
numbered, not the detail rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglayers.session import checkpoint_root

_PART = "__part"
_POS = "__pos"
_OFFSET = "__offset"


def dense_row_numbers(
    df: DataFrame,
    order_by: list[str | Column],
    id_col: str = "row_id",
    num_partitions: int | None = None,
    first_id: int = 0,
) -> DataFrame:
    """Add ``id_col`` numbering rows ``first_id, first_id+1, ...`` in ``order_by`` order.

    The order must be total (unique sort keys) for the numbers to repeat from
    run to run.  The id column comes first, the other columns keep their order.
    """
    checkpoint_root(df.sparkSession)
    return number_sorted_parts(sort_in_parts(df, order_by, num_partitions).checkpoint(eager=True), id_col, first_id)


def sort_in_parts(df: DataFrame, order_by: list[str | Column], num_partitions: int | None = None) -> DataFrame:
    """Rows dealt by ranges of ``order_by`` and sorted, each tagged with its part and place.

    Save the result before ``number_sorted_parts`` numbers it.
    """
    if num_partitions is None:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # monotonically_increasing_id packs (partition index << 33) + position.
    return df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(*order_by).select(
        "*",
        F.spark_partition_id().alias(_PART),
        F.monotonically_increasing_id().alias(_POS),
    )


def number_sorted_parts(tagged: DataFrame, id_col: str, first_id: int = 0) -> DataFrame:
    """Turn the tags of saved ``sort_in_parts`` rows into ``id_col``, dense from ``first_id``."""
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PART, F.coalesce(F.sum("__n").over(running), F.lit(0)).alias(_OFFSET)
    )
    local_pos = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return tagged.join(F.broadcast(offsets), _PART).select(
        (F.col(_OFFSET) + local_pos + F.lit(first_id)).cast("long").alias(id_col),
        *[F.col(c) for c in tagged.columns if c not in (_PART, _POS)],
    )


def parts_for_text(df: DataFrame, text: str) -> int:
    """How many partitions to sort ``df`` in so that each holds about 64 MB of ``text``, however large the table."""
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / 2**26))
