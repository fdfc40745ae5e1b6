"""Packed matrices of token ids, ready for a training loop to read.

Each task encodes its documents, packs a bounded number of tokens at a time,
and writes whole rows of the matrix; no tokens are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglayers.llm.texthash import slices
from loglayers.llm.tokens import cuts, default_vocabulary, encoder, token_ids

MATRIX = (
    "ids binary, position_ids binary, cumulative_lengths array<int>, "
    "doc_ids array<long>, pieces array<int>, starts array<long>"
)


class RoomTree:
    """Open rows by remaining room, in a segment tree that finds the tightest fit in logarithmic time."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(self.leaves)]

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += change
            node //= 2

    def put(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._count(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the room and number of the open row with the least room for ``size``."""
        node = self.leaves + size
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.rows[room].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Rows of piece numbers: from long to short, each piece joins the fullest row that has room."""
    rows: list[list[int]] = []
    tree = RoomTree(capacity)
    for piece in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        room, row = tree.take(lengths[piece]) or (capacity, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if room > lengths[piece]:
            tree.put(room - lengths[piece], row)
    return rows


def token_matrix(
    docs: DataFrame, capacity: int, end_id: int = 0, pad_id: int = 0, vocabulary: str | None = None,
    id_col: str = "doc_id", text_col: str = "text", chunk_tokens: int = 1 << 22,
) -> DataFrame:
    """All documents as rows of ``capacity`` token ids.

    * ``ids``, ``position_ids``: little-endian unsigned 16-bit integers; ids
      end with padding, positions restart at 0 with every piece and in the padding,
    * ``cumulative_lengths``: where each piece begins, and where the last ends,
    * ``doc_ids``, ``pieces``, ``starts``: whose tokens they are, the piece's
      number, and how many of the document's tokens come before it.

    Every document ends with ``end_id``; longer ones are cut into pieces that
    lose nothing.  A null text is the end id alone; null and repeated document
    ids stay as they are.  The vocabulary must have at most 65,536 ids.
    """
    vocabulary = vocabulary or default_vocabulary()

    def pack(held: list[tuple[int | None, int, int, np.ndarray]]) -> pa.RecordBatch:
        ids, positions, ends, owners, pieces, starts = [], [], [], [], [], []
        for row in best_fit_decreasing([len(x[3]) for x in held], capacity):
            parts = [held[k] for k in row]
            lengths = [len(x[3]) for x in parts]
            rest = capacity - sum(lengths)
            ids.append(np.concatenate([*(x[3] for x in parts), np.full(rest, pad_id, "<u2")]).tobytes())
            positions.append(np.concatenate([np.arange(n, dtype="<u2") for n in (*lengths, rest)]).tobytes())
            ends.append([0, *np.cumsum(lengths).tolist()])
            owners.append([x[0] for x in parts])
            pieces.append([x[1] for x in parts])
            starts.append([x[2] for x in parts])
        types = [pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64())]
        columns = [pa.array(x, kind) for x, kind in zip((ids, positions, ends, owners, pieces, starts), types)]
        return pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in MATRIX.split(", ")])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if encoder(vocabulary).n_vocab > 1 << 16:
            raise ValueError("the vocabulary has more than 65,536 ids")
        held, tokens = [], 0
        for batch in batches:
            for part in slices(batch, 1):
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    found = np.array([*token_ids(vocabulary, text.as_py()), end_id], "<u2")
                    held += [(doc_id, k, s, found[s : s + n]) for k, (s, n) in enumerate(cuts(len(found), capacity))]
                    tokens += len(found)
                    if tokens >= chunk_tokens:
                        yield pack(held)
                        held, tokens = [], 0
        if held:
            yield pack(held)

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(encode, MATRIX)


def write_token_matrix(docs: DataFrame, folder: str, capacity: int, **options) -> DataFrame:
    """Write the matrix of ``docs`` to ``folder`` as Parquet and return the stored rows."""
    token_matrix(docs, capacity, **options).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)
