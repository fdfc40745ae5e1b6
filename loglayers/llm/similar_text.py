"""Similarity join of texts on their word shingles, by banded MinHash.

Copies are folded into one class first.  Each class gets a MinHash signature
cut into bands; classes that agree on a whole band meet in a bucket, and the
full shingle sets of every pair in a bucket are compared.  Buckets of any size
are handled whole: large ones are cut into blocks, and each pair of blocks is
compared in its own task.  Tasks return link counts and component labels,
never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglayers.llm import texthash
from loglayers.llm.components import connected_components, join_labels
from loglayers.session import checkpoint_root


def banding(similarity: float, recall: float, most_hashes: int = 64) -> tuple[int, int]:
    """Bands and rows a band: the longest bands that still reach ``recall`` at ``similarity``."""
    best = None
    for rows in range(1, most_hashes + 1):
        agree = similarity**rows
        bands = 1 if agree >= recall else math.ceil(math.log(1 - recall) / math.log(1 - agree))
        if bands * rows <= most_hashes:
            best = bands, rows
    if best is None:
        raise ValueError("no banding reaches this recall; allow more hashes")
    return best


def band_keys(hashes: np.ndarray, bounds: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per text (row) and band, from the least of ``bands * rows`` hashes of its shingles."""
    some = np.flatnonzero(np.diff(bounds))
    keys = np.zeros((len(bounds) - 1, bands), np.int64)
    if not len(some):
        return keys
    seeds = texthash.mix(np.arange(1, bands * rows + 1, dtype=np.uint64))
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    for band in range(bands):
        total = np.full(len(some), band, np.uint64)
        for seed in seeds[band * rows : (band + 1) * rows]:
            values = (low ^ np.uint32(seed >> np.uint64(32))) * np.uint32(int(seed) & 0xFFFFFFFF | 1)
            values ^= values >> np.uint32(15)
            values *= np.uint32(0x2C1B3C6D)
            total = texthash.mix(total + np.minimum.reduceat(values, bounds[some]))
        keys[some, band] = total.view(np.int64)
    return keys


def sketches(docs: DataFrame, id_col: str, text_col: str, words: int, bands: int, rows: int) -> DataFrame:
    """``id``, the text's hash, two digests of its words, and the band keys; no keys for a text without words."""
    kinds = texthash.whitespace_words()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texthash.slices(batch, 1):
                hashes, bounds = texthash.word_hashes(*texthash.text_bytes(part.column(1)), kinds)
                first, second = texthash.digests(hashes, bounds)
                keys = band_keys(*texthash.shingles(hashes, bounds, words), bands, rows)
                ends = np.concatenate([[0], np.cumsum(np.where(np.diff(bounds) > 0, bands, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        part.column(2),
                        pa.array(first),
                        pa.array(second),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[np.diff(bounds) > 0].ravel())),
                    ],
                    ["id", "text_hash", "digest_a", "digest_b", "keys"],
                )

    return docs.select(F.col(id_col).cast("long"), text_col, F.xxhash64(text_col)).mapInArrow(
        sketch, "id long, text_hash long, digest_a long, digest_b long, keys array<long>"
    )


def overlaps(sets: np.ndarray, owner: np.ndarray, count: int, columns: int = 4096) -> np.ndarray:
    """How many values each two of ``count`` sets share; ``sets`` holds the values, ``owner`` whose they are."""
    values, at, uses = np.unique(sets, return_inverse=True, return_counts=True)
    shared = uses > 1
    at, owner = np.cumsum(shared)[at[shared[at]]] - 1, owner[shared[at]]
    order = np.argsort(at, kind="stable")
    at, owner = at[order], owner[order]
    total = np.zeros((count, count), np.float32)
    for first in range(0, int(shared.sum()), columns):
        low, high = np.searchsorted(at, [first, first + columns])
        table = np.zeros((count, columns), np.float32)
        table[owner[low:high], at[low:high] - first] = 1
        total += table @ table.T
    return total


def compare(rows: pd.DataFrame, words: int, similarity: float) -> pd.DataFrame:
    """Links and component labels among the texts of one bucket, or of two blocks of one."""
    rows = rows.reset_index(drop=True)
    band, apart = int(rows["band"].iloc[0]), rows["low_block"].iloc[0] != rows["high_block"].iloc[0]
    hashes, bounds = texthash.word_hashes(
        *texthash.text_bytes(pa.array(rows["text"], pa.string())), texthash.whitespace_words()
    )
    hashes, bounds = texthash.shingles(hashes, bounds, words)
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    sizes = np.array([len(x) for x in sets])
    common = overlaps(np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), len(sets)).astype(np.int64)
    linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common)
    keys = np.stack(rows["keys"])
    for earlier in range(band):  # a pair counts in the first band it shares
        linked &= keys[:, None, earlier] != keys[None, :, earlier]
    if apart:  # pairs within a block are compared with that block alone
        block = rows["block"].to_numpy()
        linked &= block[:, None] != block[None, :]
    np.fill_diagonal(linked, False)
    ids = rows["id"].to_numpy()
    order = np.argsort(ids)
    linked = linked[order][:, order]
    labels = join_labels(np.arange(len(ids)), *np.nonzero(linked))
    found = linked.any(1)
    links = linked @ rows["copies"].to_numpy()[order]
    return pd.DataFrame({"id": ids[order][found], "links": links[found], "near": ids[order][labels[found]]})


def classified(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    similarity: float = 0.8,
    recall: float = 0.999,
    block_rows: int = 256,
) -> DataFrame:
    """``id``, ``text_hash``, ``copy_id``, ``n_links`` and ``first`` for each distinct id and text.

    ``first`` is the smallest pair of id and text hash in the document's class,
    null for documents without an id or words.  Arguments are those of
    ``similar_documents``.
    """
    checkpoint_root(docs.sparkSession)
    bands, rows = banding(similarity, recall)
    sketched = sketches(docs, id_col, text_col, words, bands, rows).distinct().checkpoint()
    digest = ["digest_a", "digest_b"]
    classes = (
        sketched.where("size(keys) > 0 and id is not null")
        .groupBy(*digest)
        .agg(F.min(F.struct("id", "text_hash")).alias("copy"), F.count("*").alias("copies"), F.first("keys").alias("keys"))
        .withColumn("node", F.monotonically_increasing_id())  # an id may have several texts
        .checkpoint()
    )
    keyed = classes.select("node", F.posexplode("keys").alias("band", "key"))
    # A bucket whose members all share an earlier bucket too has nothing new to compare.
    buckets = keyed.groupBy("band", "key").agg(
        F.count("*").alias("members"), F.expr("bit_xor(xxhash64(node))").alias("who")
    )
    meetings = (
        keyed.join(buckets.where("members > 1"), ["band", "key"])
        .groupBy("node", "members", "who")
        .agg(F.min(F.struct("band", "key")).alias("bucket"))
        .groupBy("node")
        .agg(F.collect_list(F.struct("bucket.band", "bucket.key", "members")).alias("buckets"))
    )
    candidates = meetings.join(classes.select("node", "copy.*", "copies", "keys"), "node")
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash")
    )
    blocks = F.ceil(F.col("members") / block_rows)
    placed = (
        texts.join(candidates, ["id", "text_hash"])
        .dropDuplicates(["id", "text_hash"])
        .select("*", F.inline("buckets"))
        .withColumn("block", F.pmod(F.xxhash64("node"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select(
            F.col("node").alias("id"), "text", "copies", "keys", "band", "key", "block",
            F.least("block", "other").alias("low_block"), F.greatest("block", "other").alias("high_block"),
        )
    )
    links = (
        placed.groupBy("band", "key", "low_block", "high_block")
        .applyInPandas(lambda rows: compare(rows, words, similarity), "id long, links long, near long")
        .checkpoint()
    )
    components = connected_components(links, "id", "near").checkpoint()
    firsts = components.join(classes.select("node", "copy"), "node").groupBy("component").agg(F.min("copy").alias("first"))
    linked = (
        classes.select(*digest, "node", "copy", "copies")
        .join(links.groupBy(F.col("id").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
        .join(components.join(firsts, "component").select("node", "first"), "node", "left")
    )
    found = F.col("id").isNotNull() & F.col("copy").isNotNull()
    return sketched.join(linked, digest, "left").select(
        "id",
        "text_hash",
        F.when(found, F.col("copy.id")).otherwise(F.col("id")).alias("copy_id"),
        F.when(found, F.coalesce("links", F.lit(0)) + F.col("copies") - 1).otherwise(0).cast("long").alias("n_links"),
        F.when(found, F.coalesce("first", "copy")).alias("first"),
    )


def similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    similarity: float = 0.8,
    recall: float = 0.999,
    block_rows: int = 256,
) -> DataFrame:
    """Each document's links to documents with at least ``similarity`` (Jaccard) of equal shingles.

    Shingles are runs of ``words`` words between white space, compared exactly
    as written; a shorter text is one shingle.  Returns a row per document:

    * the id column,
    * ``copy_id``: smallest id with the same sequence of words,
    * ``n_links``: other documents linked with it, copies included,
    * ``class_id``: smallest id that links reach, itself included.

    A link is missed only if no band agrees, for 1 - ``recall`` of the pairs at
    exactly ``similarity`` and far fewer above.  Texts without words and rows
    without an id link with nothing; rows that repeat an id and text are one
    document, and different texts under one id are different documents.  An
    empty table gives an empty result.
    """
    return classified(docs, id_col, text_col, words, similarity, recall, block_rows).select(
        F.col("id").alias(id_col), "copy_id", "n_links", F.coalesce("first.id", "id").alias("class_id")
    )


def one_of_each_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near copies: of each class the one with the smallest id stays.

    All columns are kept.  Documents are told apart by id and text: rows that
    repeat both stay once, and another text under the same id is judged by
    itself.  Documents without an id all stay, as do those without words.
    """
    pair = ["id", "text_hash"]
    hashed = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    copies = classified(docs, id_col, text_col).where(F.struct(*pair) != F.col("first")).select(pair)
    rest = hashed.join(copies, pair, "left_anti")
    repeated = hashed.where("id is not null").groupBy(*pair).count().where("count > 1").select(*pair).checkpoint()
    if not repeated.isEmpty():
        once = rest.join(repeated, pair, "left_semi").dropDuplicates(pair)
        rest = rest.join(repeated, pair, "left_anti").unionByName(once)
    return rest.select("doc.*")
