"""Exact top-k search by inner product, pruned block by block.

Documents are cut into blocks of neighbouring ids.  A block keeps its vectors
(the forward index) and the largest and smallest value of each component.
For a query these give a bound on any score in the block.  Each query reads
its blocks from the highest bound down, and stops when no bound can reach the
k-th score it already has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LONG = np.iinfo(np.int64)


def search(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, block_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the ``k`` best vectors for each query (-1: none) and their scores; ties go to the smaller id.

    ``ids`` must ascend.  A vector with the query's own id is skipped.
    """
    if float(np.abs(vectors).max()) * float(np.abs(queries).max()) * vectors.shape[1] >= 2**53:
        vectors, queries = vectors.astype(object), queries.astype(object)  # beyond exact doubles
    else:
        vectors, queries = vectors.astype(float), queries.astype(float)
    starts = np.arange(0, len(ids), block_rows)
    most, least = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    worst = -np.inf
    scores = np.full((len(queries), k), worst, vectors.dtype)
    found = np.full((len(queries), k), len(ids))
    for turn in range(len(starts)):
        block = order[:, turn]
        reading = bounds[np.arange(len(queries)), block] >= scores[:, -1]
        if not reading.any():
            break
        for b in np.unique(block[reading]):
            who = np.flatnonzero(reading & (block == b))
            at = np.arange(starts[b], min(starts[b] + block_rows, len(ids)))
            fresh = queries[who] @ vectors[at].T
            own = ids[at][None, :] == query_ids[who][:, None]
            fresh[own] = worst
            both = np.concatenate([scores[who], fresh], axis=1)
            places = np.concatenate([found[who], np.where(own, len(ids), at[None, :])], axis=1)
            best = np.lexsort((places, -both), axis=1)[:, :k]
            scores[who], found[who] = np.take_along_axis(both, best, 1), np.take_along_axis(places, best, 1)
    return np.where(found < len(ids), found, -1), scores


def top_products(
    vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "vector",
    shard_rows: int = 8192, query_rows: int = 4096, block_rows: int = 256,
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, exactly.

    ``vector_col`` holds whole numbers.  Returns ``query_id``, ``rank`` (from
    1), the id column and ``score``.  A query's own id is no candidate; ties go
    to the smaller id; vectors of another length are never compared.  Rows
    without an id, a vector, or with a null component take no part.  Repeated
    rows count once.

    Shards of vectors and groups of queries, both of bounded size, meet in one
    task each.  Scores that don't fit a long are cut to its range.
    """

    def usable(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<long>")
        df = df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.size(vector).alias("dims"))
        return df.where("id is not null and dims > 0 and not exists(vector, x -> x is null)").distinct()

    vectors, queries = usable(vectors), usable(queries)
    shards, groups = (max(1, -(-df.count() // n)) for df, n in ((vectors, shard_rows), (queries, query_rows)))

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.expr(f"pmod(xxhash64(id), {parts}L)")).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
        )

    keys = ["dims", "shard", "query_group"]

    def best(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
        rows = rows.sort_values("id")
        ids, query_ids = rows["id"].to_numpy(), asked["id"].to_numpy()
        found, scores = search(ids, np.stack(rows["vector"]), query_ids, np.stack(asked["vector"]), k, block_rows)
        query, place = np.nonzero(found >= 0)
        score = [int(min(max(x, LONG.min), LONG.max)) for x in scores[query, place]]
        return pd.DataFrame({"query_id": query_ids[query], "id": ids[found[query, place]], "score": score})

    near = (
        dealt(vectors, "shard", shards, "query_group", groups)
        .groupBy(*keys)
        .cogroup(dealt(queries, "query_group", groups, "shard", shards).groupBy(*keys))
        .applyInPandas(best, "query_id long, id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (
        near.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
