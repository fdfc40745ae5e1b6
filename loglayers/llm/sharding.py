"""Placing rows in shards by weighted hash draws down a tree of regions, racks and shards.

At each level every child draws an exponential number from the row's key, at a
rate equal to its weight, and the smallest draw wins.  A child's share is thus
its share of the weight, and a change of weight moves rows only between the
changed subtree and its siblings.  A new shard comes as a subtree of its own,
so it takes rows only into itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Regions of racks of shard weights.
Tree = Sequence[Sequence[Sequence[float]]]


def even_tree(regions: int, racks: int, shards: int) -> Tree:
    """A tree of equal weights; shards are numbered from 0 in the order of the tree."""
    return [[[1.0] * shards] * racks] * regions


def _draw(keys: list[Column], level: str, children: Column) -> Column:
    def one(child: Column) -> Column:
        hashed = F.pmod(F.xxhash64(F.lit(level), child["node"], *keys), F.lit(1 << 52))
        return F.struct((-F.log((hashed + 0.5) / float(1 << 52)) / child["weight"]).alias("draw"), child["node"].alias("node"))

    usable = F.filter(children, lambda child: child["weight"] > 0)
    return F.array_min(F.transform(usable, one))["node"]


def shard_of(tree: Tree, *keys: str) -> Column:
    """The shard that the key columns fall into; rows with equal keys, nulls included, share one."""
    levels: list[list[list[tuple[int, float]]]] = [[[]], [], []]
    for region in tree:
        levels[0][0].append((len(levels[1]), float(sum(map(sum, region)))))
        levels[1].append([])
        for rack in region:
            levels[1][-1].append((len(levels[2]), float(sum(rack))))
            first = sum(map(len, levels[2]))
            levels[2].append([(first + k, float(weight)) for k, weight in enumerate(rack)])

    def node(number: int, weight: float) -> Column:
        return F.struct(F.lit(number).alias("node"), F.lit(weight).alias("weight"))

    chosen = F.lit(0)
    for name, parents in zip(("region", "rack", "shard"), levels):
        table = F.array(*[F.array(*[node(*child) for child in children]) for children in parents])
        chosen = _draw([F.col(key) for key in keys], name, F.get(table, chosen))
    return chosen


def shard_documents(
    docs: DataFrame, tree: Tree, id_col: str = "doc_id", text_col: str = "text", overhead: int = 16, cell_rows: int = 20_000
) -> DataFrame:
    """Shard and slot of every document, and its shard once the tree gets one more.

    Returns the id column, ``size`` (bytes of the text and ``overhead``),
    ``text_crc32``, ``law`` (``key``: the id and the tree alone decide),
    ``shard``, ``slot`` (from 0 without gaps in each shard) and
    ``grown_shard``.  A null text counts as empty.  Repeated ids share a shard
    and have slots of their own, and so do rows without an id.

    Slots are numbered in cells of about ``cell_rows`` rows, so no task sorts a
    whole shard.
    """
    shards = sum(len(rack) for region in tree for rack in region)
    payload = F.encode(F.coalesce(text_col, F.lit("")), "UTF-8")
    cells = max(1, -(-docs.count() // (shards * cell_rows)))
    cell = F.pmod(F.xxhash64(F.lit("slot"), id_col), F.lit(cells))
    placed = docs.select(id_col, text_col, shard_of(tree, id_col).alias("shard"), cell.alias("cell"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "cell").agg(F.count("*").alias("n")).select(
        "shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")
    )
    inside = Window.partitionBy("shard", "cell").orderBy(id_col, "text_crc32")
    return (
        placed.select(
            id_col,
            (F.octet_length(payload) + overhead).cast("long").alias("size"),
            F.crc32(payload).alias("text_crc32"),
            F.lit("key").alias("law"),
            "shard",
            "cell",
        )
        .withColumn("place", F.row_number().over(inside) - 1)
        .join(offsets, ["shard", "cell"])
        .select(
            id_col, "size", "text_crc32", "law", "shard", (F.col("first") + F.col("place")).alias("slot"),
            shard_of([*tree, [[1.0]]], id_col).alias("grown_shard"),
        )
    )
