"""Choosing the documents that resemble good text, by importance resampling.

Two generative models count hashed words and word pairs: one of labelled good
documents, one of the whole corpus.  A document's log ratio says how much more
likely the good model makes it.  Adding Gumbel noise and keeping the largest
values draws documents without replacement in proportion to that ratio.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglayers.llm import texthash
from loglayers.session import checkpoint_root


def _features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each word and each pair of neighbours, and the text each belongs to."""
    hashes, bounds = texthash.word_hashes(*texthash.text_bytes(texts), texthash.words_and_marks(), fold_case=True)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    pairs = texthash.mix(hashes[:-1] + (hashes[1:] << np.uint64(1)))
    same = owner[:-1] == owner[1:]
    found = np.concatenate([hashes, pairs[same]]) % np.uint64(buckets)
    return found.astype(np.int64), np.concatenate([owner, owner[:-1][same]])


def log_ratios(docs: DataFrame, good: DataFrame, id_col: str, text_col: str, buckets: int, most_good: int) -> np.ndarray:
    """For each bucket, the log of its share in good documents over its share in all documents."""
    ids = good.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    share = min(1.0, most_good / max(ids.count(), 1))
    # At most about ``most_good`` ids: small enough for every executor.
    ids = ids.where(F.pmod(F.xxhash64(F.lit("good"), id_col), F.lit(1 << 30)) < share * (1 << 30))
    flagged = docs.select(id_col, text_col).join(F.broadcast(ids.withColumn("good", F.lit(True))), id_col, "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, wanted = np.zeros(buckets, np.int64), np.zeros(buckets, np.int64)
        for batch in batches:
            for part in texthash.slices(batch, 0):
                found, owner = _features(part.column(0), buckets)
                every += np.bincount(found, minlength=buckets)
                chosen = part.column(1).to_numpy(zero_copy_only=False)
                wanted += np.bincount(found[chosen[owner]], minlength=buckets)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(buckets)), pa.array(every), pa.array(wanted)], ["bucket", "every", "wanted"]
        )

    rows = (
        flagged.select(text_col, F.col("good").isNotNull())
        .mapInArrow(count, "bucket long, every long, wanted long")
        .groupBy("bucket")
        .agg(F.sum("every").alias("every"), F.sum("wanted").alias("wanted"))
        .toPandas()  # one row a bucket
    )
    every, wanted = np.zeros(buckets), np.zeros(buckets)
    every[rows["bucket"]], wanted[rows["bucket"]] = rows["every"], rows["wanted"]
    if not wanted.sum():
        return np.zeros(buckets)
    return np.log((wanted + 1) / (wanted + 1).sum()) - np.log((every + 1) / (every + 1).sum())


def kth_largest(scores: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest value of a column of doubles, by narrowing a histogram; no sort, no gathered rows."""
    low, high = scores.agg(F.min(column), F.max(column)).first()
    above = 0  # rows known to lie over ``high``
    while low < high:
        width = (high - low) / 4096
        inside = scores.where(F.col(column).between(low, high))
        cell = F.least(F.floor((F.col(column) - low) / width), F.lit(4095))
        cells = inside.groupBy(cell.alias("cell")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")
        )
        for row in sorted(cells.collect(), key=lambda r: -r["cell"]):
            if above + row["n"] >= k:
                low, high = row["low"], row["high"]
                break
            above += row["n"]
    return high


def select_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    quality_col: str = "quality",
    buckets: int = 10_000,
    most_good: int = 20_000,
    seed: int = 1,
    text_hashes: bool = False,
) -> DataFrame:
    """The id column, ``log_ratio``, ``draw`` (with Gumbel noise) and ``kept`` for each document.

    ``labels`` holds ids with ``quality_col`` 1 (good) or 0; at most about
    ``most_good`` good documents, picked by hash, teach the good model, while
    the corpus model counts every document.  As many documents are kept as the
    corpus is expected to hold good ones: the sum over all documents of the
    probability min(1, share of good labels x ratio).

    A null or empty text has ratio 1 (log 0).  Without any good label, and for
    a corpus without documents, nothing is rejected.  Rows that repeat an id
    get the same noise; rows that tie with the last one kept are kept too.
    With ``text_hashes``, ``text_hash`` tells the texts under one id apart.
    """
    checkpoint_root(docs.sparkSession)
    rated = labels.where(F.col(quality_col).isNotNull())
    prior = rated.agg(F.avg((F.col(quality_col) == 1).cast("double"))).first()[0] or 0.0
    weights = log_ratios(docs, rated.where(F.col(quality_col) == 1), id_col, text_col, buckets, most_good)

    hashes = ["text_hash"] if text_hashes else []

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texthash.slices(batch, 1):
                found, owner = _features(part.column(1), buckets)
                total = np.bincount(owner, weights[found], minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *part.columns[2:], pa.array(total)], [id_col, *hashes, "log_ratio"]
                )

    kind = docs.schema[id_col].dataType.simpleString()
    uniform = (F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(1 << 52)) + 0.5) / (1 << 52)
    scores = (
        docs.select(id_col, text_col, *[F.xxhash64(text_col).alias(name) for name in hashes])
        .mapInArrow(score, ", ".join([f"`{id_col}` {kind}", *[f"{name} long" for name in hashes], "log_ratio double"]))
        .withColumn("draw", F.col("log_ratio") - F.log(-F.log(uniform)))
        .checkpoint()
    )
    if not prior or not weights.any():
        return scores.withColumn("kept", F.lit(True))
    expected = scores.agg(F.sum(F.exp(F.least(F.lit(0.0), F.col("log_ratio") + math.log(prior))))).first()[0]
    if not expected:
        return scores.withColumn("kept", F.lit(True))
    return scores.withColumn("kept", F.col("draw") >= kth_largest(scores, "draw", max(1, round(expected))))


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that the draw keeps, with all their columns; those without an id stay."""
    scores = select_by_quality(docs, labels, id_col, text_col, text_hashes=True)
    rejected = scores.where(~F.col("kept")).select(F.col(id_col).alias("id"), "text_hash").distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    return rows.join(rejected, ["id", "text_hash"], "left_anti").select("doc.*")
