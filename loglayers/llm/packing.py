"""Packing token pieces into sequences of fixed capacity by sum of squares."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglayers.session import checkpoint_root


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and the offset of each piece.

    Pieces go from long to short.  Each goes into the open sequence after
    which the squared numbers of open sequences per remaining gap sum to the
    least; a new sequence is opened only when no open one has room.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    counts = np.zeros(capacity + 1, np.int64)  # open sequences by gap
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        # Filling gap g leaves g - size: (n_g - 1)^2 - n_g^2 + (n_left + 1)^2 - n_left^2.
        here, left = counts[size:], counts[: capacity + 1 - size]
        change = 2 * (left - here) + 2
        change[0] = 1 - 2 * here[0]  # a full sequence is no longer open
        change[here == 0] = np.iinfo(np.int64).max
        gap = size + int(change.argmin())
        if counts[gap]:
            counts[gap] -= 1
            number = open_at[gap].pop()
        else:
            gap, number = capacity, opened
            opened += 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:
            counts[gap - size] += 1
            open_at[gap - size].append(number)
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int, length_col: str = "length", group_rows: int = 65_536) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Pieces are dealt by hash into groups of about ``group_rows``, packed side
    by side; each group leaves about one sequence unfilled.  All columns pass
    through the groups, so leave the token ids out and join them afterwards.
    A piece that fills a sequence gets its own.  An empty table stays empty.
    """
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.withColumn("sequence_id", F.monotonically_increasing_id()).checkpoint()
    groups = -(-pieces.count() // group_rows)
    full = F.col(length_col) == capacity
    # Numbers of full sequences are even, those of shared ones odd.
    alone = pieces.where(full).select(
        *pieces.columns[:-1], (F.col("sequence_id") * 2).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )

    def pack(rows: pa.Table) -> pa.Table:
        sequence, offset = place(rows[length_col].to_numpy(), capacity)
        number = 2 * ((rows["packing_group"][0].as_py() << 32) + sequence) + 1
        rows = rows.drop_columns(["packing_group", "sequence_id"])
        return rows.append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset))

    shared = (
        pieces.where(~full)
        .withColumn("packing_group", F.expr(f"pmod(xxhash64(sequence_id), {max(groups, 1)})"))
        .groupBy("packing_group")
        .applyInArrow(pack, alone.schema)
    )
    return alone.unionByName(shared)
