"""Near duplicates among embeddings, found through small-world graphs.

Equal vectors are folded first.  The vectors of each group (label) are dealt
into shards of bounded size, one graph each, and every vector is searched in
every shard of its group.  Samples of searches, some of them for planted near
copies, are audited against all vectors of the shard, and beams widen until the
audit passes; where none does, all vectors are compared.  Links are confirmed by
cosine in double precision; tasks return counts and component labels, not pairs.
"""

from __future__ import annotations

import io

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglayers.llm.components import connected_components, join_labels
from loglayers.llm.hnsw import Graph
from loglayers.session import checkpoint_root

SLACK = 1e-4  # single-precision scores may fall short by less
WIDEST_BEAM = 256  # wider searches take far longer than comparing all vectors


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in double precision, safe for very large and small components."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def near_copies(vectors: np.ndarray, similarity: float) -> np.ndarray:
    """A vector for each of ``vectors`` (rows of length 1), with a cosine of ``similarity`` or little more to it."""
    noise = unit(np.random.default_rng(1).normal(size=vectors.shape))
    return unit(vectors + np.sqrt(1 - similarity**2) * noise)


def pass_audit(graph: Graph, queries: np.ndarray, least: float, recall: float, beam: int = 32, sample: int = 1024) -> int:
    """The narrowest beam (``beam`` or a doubling of it) that finds ``recall`` of the links of sampled queries; 0 if none does."""
    some = queries[np.random.default_rng(0).permutation(len(queries))[:sample]].astype(np.float32)
    while 0 < beam <= min(WIDEST_BEAM, len(graph.vectors)):
        true = missed = 0
        for first in range(0, len(some), 128):
            part = some[first : first + 128]
            links = part @ graph.vectors.T >= least
            true += links.sum()
            missed += (links & ~graph.within(part, least, beam)).sum()
        if missed <= (1 - recall) * true:
            return beam
        beam *= 2
    return 0


def links_between(
    ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, graph: Graph, query_ids: np.ndarray, queries: np.ndarray,
    similarity: float, recall: float,
) -> pd.DataFrame:
    """For each vector with links: how many its search found (copies counted), and the smallest id linked to it here."""
    names, at = np.unique(np.concatenate([ids, query_ids]), return_inverse=True)
    labels, links = np.arange(len(names)), np.zeros(len(names), np.int64)
    touched = np.zeros(len(names), bool)
    least, beam = similarity - SLACK, 32
    # The queries may have no links here to audit; the graph's own vectors and near copies of them always do.
    for asked in (vectors, near_copies(vectors, similarity), queries):
        beam = pass_audit(graph, asked, least, recall, beam)
    for first in range(0, len(queries), 128):
        part, part_ids = queries[first : first + 128], query_ids[first : first + 128]
        single = part.astype(np.float32)
        found = graph.within(single, least, beam) if beam else single @ graph.vectors.T >= least
        near = np.flatnonzero(found.any(0))
        sure = found[:, near] & (part @ vectors[near].T >= similarity) & (part_ids[:, None] != ids[near][None, :])
        query, node = np.nonzero(sure)
        mine, other = at[len(ids) + first + query], at[near[node]]
        np.add.at(links, mine, copies[near[node]])
        touched[mine] = touched[other] = True
        labels = join_labels(labels, mine, other)
    return pd.DataFrame({"id": names[touched], "links": links[touched], "near": names[labels[touched]]})


def near_vectors(
    vectors: DataFrame, similarity: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
    group_col: str = "label", recall: float = 0.9999, shard_rows: int = 16_384,
) -> DataFrame:
    """Links and components of vectors with cosine of at least ``similarity`` in the same group.

    Returns a row per input row: the id column, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id that links reach) and
    ``kept`` (the id is its component's).  Rows without an id or group, and
    vectors that are null, zero, empty or hold null or non-finite components,
    link with nothing, and neither do vectors of different lengths.  Rows that
    repeat an id and vector are one vector.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(group_col).alias("group"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    bad = "exists(vector, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    usable = rows.where(f"id is not null and group is not null and vector is not null and not {bad} and exists(vector, x -> x != 0)")
    classes = (
        usable.groupBy("group", "vector")
        .agg(F.min("id").alias("id"), F.count_distinct("id").alias("copies"))
        .withColumn("dims", F.size("vector"))
        .checkpoint()
    )
    part = ["group", "dims"]
    counts = classes.groupBy(*part).agg(F.ceil(F.count("*") / shard_rows).alias("shards"))
    dealt = classes.join(counts, part).withColumn("shard", F.pmod(F.xxhash64("id"), "shards"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sample(frac=1, random_state=0)  # upper layers take the first rows
        vectors = unit(np.stack(rows["vector"]))
        graph, packed = Graph(vectors), io.BytesIO()
        np.savez(packed, ids=rows["id"], copies=rows["copies"], vectors=vectors, **{f"layer{k}": x for k, x in enumerate(graph.layers)})
        key = rows[["group", "dims", "shard", "shards"]].iloc[:1].reset_index(drop=True)
        return key.assign(graph=packed.getvalue())

    group_type = dict(rows.dtypes)["group"]
    graphs = (
        dealt.groupBy(*part, "shard")
        .applyInPandas(build, f"group {group_type}, dims int, shard long, shards long, graph binary")
        .checkpoint()
    )

    def search(graphs: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        stored = np.load(io.BytesIO(graphs["graph"].iloc[0]))
        graph = Graph.stored(stored["vectors"], [stored[k] for k in stored.files if k.startswith("layer")])
        return links_between(
            stored["ids"], stored["copies"], stored["vectors"], graph,
            queries["id"].to_numpy(), unit(np.stack(queries["vector"])), similarity, recall,
        )

    # Every shard's vectors, as one group of queries, meet every graph of their label.
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1))
    keys = [*part, "shard", "queries"]
    links = (
        graphs.withColumn("queries", every)
        .groupBy(*keys)
        .cogroup(dealt.withColumnRenamed("shard", "queries").withColumn("shard", every).groupBy(*keys))
        .applyInPandas(search, "id long, links long, near long")
        .checkpoint()
    )
    linked = (
        classes.select("group", "vector", "id", "copies")
        .join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(connected_components(links, "id", "near").withColumnRenamed("node", "id"), "id", "left")
        .select("group", "vector", F.coalesce("component", "id").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return rows.join(linked, ["group", "vector"], "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("id").isNotNull(), F.coalesce("links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
