"""Connected components: within a task on arrays, and across the cluster on edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglayers.llm.hot_keys import join_groups
from loglayers.session import checkpoint_root


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the components of ``labels`` that the pairs ``a[i]``-``b[i]`` connect.

    ``labels[i]`` is the smallest index in the component of ``i``, before and after.
    """
    while True:
        left, right = labels[a], labels[b]
        apart = left != right
        if not apart.any():
            return labels
        low = np.minimum(left, right)[apart]
        np.minimum.at(labels, left[apart], low)
        np.minimum.at(labels, right[apart], low)
        while (labels[labels] != labels).any():
            labels = labels[labels]


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest connected node) for every node with an edge.

    Each round links every node's neighbours to the smallest node around it
    (first the larger neighbours, then the smaller ones), which halves the
    distances in a component.  Rounds end when the edges no longer change.
    Minima are aggregated before they are joined, and the edges of a node with
    very many of them stay spread over all tasks.  Every round is written to the shared
    checkpoint folder and survives the loss of executors.
    """
    checkpoint_root(edges.sparkSession)
    x, y = F.col(a).cast("long"), F.col(b).cast("long")
    edges = edges.where(x != y).select(F.greatest(x, y).alias("hi"), F.least(x, y).alias("lo")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(hi, lo))")).first()
        if state == before or not state[0]:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                edges.select("lo", "lo")
            ).distinct()
        before = state
        both = edges.union(edges.select("lo", "hi")).toDF("at", "near")
        least = both.groupBy("at").agg(F.least("at", F.min("near")).alias("low"), F.count("*").alias("n"))
        larger = join_groups(both.where("near > at"), least, "at", 2 * state[0])
        larger = larger.select(F.col("near").alias("hi"), F.col("low").alias("lo")).distinct()
        least = larger.groupBy("hi").agg(F.min("lo").alias("low"), F.count("*").alias("n"))
        edges = (
            join_groups(larger, least, "hi", state[0])
            .select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
            .where("hi != lo")
            .union(least.select("hi", F.col("low").alias("lo")))
            .distinct()
            .checkpoint()
        )
