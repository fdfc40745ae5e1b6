"""Dropping lines that many documents share, with bitmaps in place of texts.

Every line becomes a 128-bit hash of its key with its document and position.
These rows are dealt by ranges of (hash, document, position) and sorted, so one
task streams each key's lines in order and counts the documents that it meets;
a key with very many lines is spread over several tasks.  What a task can't
decide alone, the keys at its two ends, is settled between the tasks.  The
result is a compressed bitmap per document that says which lines stay.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loglayers.session import checkpoint_root

#: Characters stripped from both ends of a line before it is compared.
WHITE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

MARKS = "doc_id long, document long, position int, high long, low long, common boolean"


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """A line without white space at its ends, with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE)), UPPER, LOWER)


def mark_lines(rows: pa.Table, held_common: bool, at_edge: bool, min_documents: int, keep_first: bool) -> tuple:
    """Decide about sorted lines; ``rows`` begins with those held before.

    Lines of the newest key are held until it is known to be common, then only
    its first one is.  ``at_edge`` tells that the first key may have begun in an
    earlier task.  Returns which lines are dropped, which ones the task leaves
    open, which ones have a common key, which ones to hold, and the state for
    the next call.
    """
    high, low, document = (rows[name].to_numpy() for name in ("high", "low", "document"))
    starts = np.ones(len(high), bool)
    starts[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    run = np.cumsum(starts) - 1
    fresh = starts.copy()
    fresh[1:] |= document[1:] != document[:-1]
    common = np.bincount(run[fresh]) >= min_documents
    common[0] |= held_common
    is_common, newest = common[run], run == run[-1]
    edge = (run == 0) if at_edge else np.zeros(len(run), bool)
    # Repeated rows have one bitmap, so all copies of a key's first line share its fate.
    top, position = np.flatnonzero(starts)[run], rows["position"].to_numpy()
    first = (document == document[top]) & (position == position[top])
    # It waits while its key is held, and where an earlier task may have a line before it.
    dropped = is_common & ~(first & (newest | edge | keep_first))
    undecided = starts | ~is_common
    return dropped, edge & ~newest & undecided, is_common, newest & undecided, bool(common[-1]), bool(at_edge and run[-1] == 0)


def keep_bitmaps(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1, keep_first: bool = False,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Which lines stay, for every document that loses some.

    A line is compared by ``line_key``.  Keys of at least ``min_length``
    characters in at least ``min_documents`` documents lose all their lines, or
    all but the first (by id, then position) with ``keep_first``.

    Returns ``doc_id`` (long), ``document`` (a hash of id and text),
    ``n_dropped`` and ``keep``: one bit per line, compressed with zlib; lines
    past its end stay.  A null text has one empty line.  Rows that repeat an id
    and text count as one document and share a bitmap; rows without an id are
    documents like others.  An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    order = ["high", "low", "doc_id", "document", "position"]
    doc_id = F.col(id_col).cast("long")
    lines = (
        docs.select(
            doc_id.alias("doc_id"), F.xxhash64(doc_id, text_col).alias("document"), F.posexplode(text_lines(F.col(text_col))).alias("position", "line")
        )
        .select("doc_id", "document", "position", line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= max(min_length, 0))
        .select(F.xxhash64("key").alias("high"), F.xxhash64(F.lit("low"), "key").alias("low"), "doc_id", "document", "position")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )

    columns = [field.split()[0] for field in MARKS.split(", ")]

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_common, at_edge = None, False, True
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch]).cast(pa.schema([field.with_nullable(True) for field in batch.schema]))
            rows = rows if held is None else pa.concat_tables([held, rows]).combine_chunks()
            dropped, left_open, is_common, hold, held_common, at_edge = mark_lines(rows, held_common, at_edge, min_documents, keep_first)
            found, held = rows.append_column("common", pa.array(is_common)), rows.filter(pa.array(hold))
            settled, ends = found.filter(pa.array(dropped)), found.filter(pa.array(left_open))
            nothing = pa.nulls(len(settled), pa.int64())
            settled = settled.set_column(0, "high", nothing).set_column(1, "low", nothing)
            yield from pa.concat_tables([settled, ends]).select(columns).to_batches()
        if held is not None:
            yield from held.append_column("common", pa.array([held_common] * len(held))).select(columns).to_batches()

    # Ranges are cut by samples, so another run could cut them elsewhere: both uses read one stored result.
    marks = lines.mapInArrow(stream, MARKS).checkpoint()
    ends = marks.where("high is not null")
    here = F.struct("doc_id", "document", "position")
    verdicts = ends.groupBy("high", "low").agg(
        (F.bool_or("common") | (F.count_distinct("document") >= min_documents)).alias("common"), F.min(here).alias("first")
    )
    settled = ends.drop("common").join(verdicts, ["high", "low"]).where("common")
    if keep_first:
        settled = settled.where(~here.eqNullSafe(F.col("first")))
    place = ["doc_id", "document", "position"]

    @F.pandas_udf("binary")
    def bitmap(positions: pd.Series) -> pd.Series:
        def pack(dropped: np.ndarray) -> bytes:
            keep = np.ones(8 * (dropped.max() // 8 + 1), bool)  # whole bytes
            keep[dropped] = False
            return zlib.compress(np.packbits(keep).tobytes())

        return positions.map(pack)

    dropped = marks.where("high is null").select(place).union(settled.select(place))
    found = dropped.groupBy("doc_id", "document").agg(F.collect_set("position").alias("dropped"))
    return found.select("doc_id", "document", F.size("dropped").cast("long").alias("n_dropped"), bitmap("dropped").alias("keep"))


@F.pandas_udf(StringType())
def kept_lines(text: pd.Series, keep: pd.Series) -> pd.Series:
    """The lines of each text that its bitmap keeps."""

    def cut(lines: list[str], keep: bytes) -> str:
        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[: len(lines)]
        return "\n".join([*(line for line, stays in zip(lines, bits) if stays), *lines[len(bits) :]])

    return pd.Series([None if k is None else cut((t or "").split("\n"), k) for t, k in zip(text, keep)], dtype=object)


def drop_lines(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the lines that ``bitmaps`` drops, all other columns unchanged, and ``n_dropped``.

    A document that loses every line has an empty text.  A column of ``docs``
    called ``n_dropped`` is replaced.
    """
    text, doc_id = F.col(f"doc.`{text_col}`"), F.col(f"doc.`{id_col}`").cast("long")
    rows = docs.select(F.struct("*").alias("doc"))
    rows = rows.join(bitmaps, doc_id.eqNullSafe(F.col("doc_id")) & (F.xxhash64(doc_id, text) == F.col("document")), "left")
    cut = kept_lines(F.when(F.col("keep").isNotNull(), text), "keep")
    return rows.select(
        *[(F.coalesce(cut, text) if c == text_col else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns if c != "n_dropped"],
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
    )
