"""A dataset manifest as a Merkle tree, with a proof for every row.

Rows are leaves; the rows of a group form a tree, and the roots of all groups
form one more tree above them.  Proofs come from pointer jumping: every node
begins with the siblings beside it, and in each round nodes join the nodes
that their path has reached so far and append what those hold.  The distance
covered doubles with every join, so a tree of height h needs log2(h) joins.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglayers.session import checkpoint_root

#: Descendants that meet one ancestor in a join, at most.
MOST_DESCENDANTS = 1024


def row_digest(*columns: Column) -> Column:
    """SHA-256 (lower-case hex) over the columns: ``-`` for null, else byte count, colon and value."""
    texts = [column.cast("string") for column in columns]
    parts = [F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def path_digest(path: Column) -> Column:
    """SHA-256 over all siblings of a path, from the leaf upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def number_leaves(rows: DataFrame, order_by: list[str]) -> DataFrame:
    """Add ``index`` (from 0 within ``tree``) and ``size`` (rows of the tree), in ``order_by`` order.

    Rows are dealt by ranges, so a tree with most of the rows is spread over
    many tasks; only row counts per task and tree are compared between them.
    """
    checkpoint_root(rows.sparkSession)
    order = ["tree", *order_by]
    placed = (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("place"))
        .checkpoint()
    )
    tree = Window.partitionBy("tree")
    runs = placed.groupBy("task", "tree").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("task", "tree", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return placed.join(runs, ["task", "tree"]).select(*rows.columns, (F.col("place") + F.col("shift")).alias("index"), "size")


def climb(leaves: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame, int]:
    """Hash runs of ``fanout`` neighbours, level by level, until every tree has one node left.

    ``leaves`` has ``tree``, ``index``, ``size``, ``digest`` and ``row``, a
    struct that stays with its leaf.  Returns all nodes that have a parent, each
    with the digests beside it as ``path``; the tree tops; and the greatest height.
    """
    row_type, nodes, level = leaves.schema["row"].dataType, leaves, 0
    most = leaves.agg(F.max("size")).first()[0] or 1
    children, tops = [], []
    digests = F.transform("run", lambda node: node["digest"])
    beside = F.struct(
        F.array_join(F.slice(digests, F.lit(1), F.col("at")), "").alias("left"),
        F.array_join(F.slice(digests, F.col("at") + 2, F.lit(fanout)), "").alias("right"),
    )
    while True:
        tops.append(nodes.where("size = 1").select("tree", F.lit(level).alias("level"), "digest", "row"))
        runs = nodes.where("size > 1").groupBy("tree", "size", F.expr(f"index div {fanout}").alias("parent"))
        runs = runs.agg(F.array_sort(F.collect_list(F.struct("index", "digest", "row"))).alias("run"))
        runs = runs.checkpoint() if most > 1 else runs
        children.append(
            runs.select("*", F.posexplode("run").alias("at", "node")).select(
                "tree", F.lit(level).alias("level"), "node.index", "node.row", F.array(beside).alias("path")
            )
        )
        if most == 1:
            return reduce(DataFrame.union, children), reduce(DataFrame.union, tops), level
        nodes = runs.select(
            "tree",
            F.col("parent").alias("index"),
            F.expr(f"(size + {fanout - 1}) div {fanout}").alias("size"),
            F.sha2(F.array_join(digests, ""), 256).alias("digest"),
            F.lit(None).cast(row_type).alias("row"),
        )
        level, most = level + 1, -(-most // fanout)


def _extend(nodes: DataFrame, reached: DataFrame, span: int, fanout: int) -> DataFrame:
    """Append to each node's path that of the node ``span`` levels up, where there is one.

    A node high up has very many descendants.  They meet it in blocks of
    neighbours, and it is copied once for each block.
    """
    levels = min(span, int(math.log(MOST_DESCENDANTS, fanout)))
    copies = fanout ** (span - levels)
    blocks = F.sequence(F.col("index") * copies, F.col("index") * copies + (copies - 1))
    above = reached.select(
        "tree", (F.col("level") - span).alias("level"), F.explode(blocks).alias("block"), F.col("path").alias("more"), F.col("top").alias("more_top")
    )
    block = F.expr(f"index div {fanout ** levels}")
    path = F.when(F.col("more").isNull(), F.col("path")).otherwise(F.concat("path", "more"))
    return (
        nodes.withColumn("block", block)
        .join(above, ["tree", "level", "block"], "left")
        .select("tree", "level", "index", "row", path.alias("path"), F.coalesce("top", "more_top").alias("top"))
    )


def jump_to_tops(children: DataFrame, tops: DataFrame, height: int, fanout: int) -> DataFrame:
    """``row``, ``path`` and ``top`` for every leaf: the siblings on its way up, followed by the path of its tree's top.

    Before the round for a distance, a node's path covers that many levels.
    Only nodes at multiples of the distance can still be reached by a leaf.
    """
    columns = ["tree", "level", "index", "row", "path", "top"]
    tops = tops.select("tree", "level", F.lit(0).cast("long").alias("index"), "row", "path", F.col("digest").alias("top"))
    nodes = children.withColumn("top", F.lit(None).cast("string")).select(columns).union(tops)
    leaves, inner, span = nodes.where("level = 0"), nodes.where("level > 0").checkpoint(), 1
    while span <= height:
        reached = inner.where(F.col("level") % (2 * span) == span)
        leaves = _extend(leaves, reached.where(F.col("level") == span), span, fanout)
        inner = _extend(inner.where(F.col("level") % (2 * span) == 0), reached, span, fanout).checkpoint()
        span *= 2
    return leaves.select("row", "path", "top")


def prove_rows(rows: DataFrame, digest_col: str, group_col: str, order_by: list[str], fanout: int = 3) -> DataFrame:
    """The rows with ``subroot`` (their group's), ``root`` and ``path``, their proof.

    ``digest_col`` holds each row's digest.  Leaves of a group stand in
    ``order_by`` order, equal ones by digest.  While a level has several nodes,
    each run of ``fanout`` neighbours becomes the SHA-256 of their digests; the
    last run may be shorter.  The groups' roots, null first and then by the
    bytes of their names, form the upper tree in the same way.

    ``path`` has the siblings to the left and right at each level, from the leaf
    to the root; ``fold`` leads from a leaf along it to the root.  Repeated rows
    are leaves of their own.  Existing columns with the names of results are
    replaced.  An empty table stays empty.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    # The label sorts as the group does, with null first.
    label = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    keys = [F.col(c).alias(f"order_{k}") for k, c in enumerate(order_by)]
    leaves = rows.select(label.alias("tree"), *keys, F.col(digest_col).alias("digest"), F.struct(*kept).alias("row"))
    order = [f"order_{k}" for k in range(len(order_by))]
    children, tops, height = climb(number_leaves(leaves, [*order, "digest"]).drop(*order), fanout)
    tops = tops.checkpoint()

    groups = tops.select(F.lit("").alias("tree"), "digest", F.struct("tree").alias("row"))
    upper, summit, upper_height = climb(number_leaves(groups, ["row"]), fanout)
    root = summit.first()
    none = F.array().cast("array<struct<left: string, right: string>>")
    upper = jump_to_tops(upper, summit.withColumn("path", none), upper_height, fanout)
    tops = tops.join(upper.select("row.tree", "path"), "tree")

    proven = jump_to_tops(children, tops, height, fanout)
    root = F.lit(root["digest"] if root else None).cast("string")
    return proven.select("row.*", F.col("top").alias("subroot"), root.alias("root"), "path")
