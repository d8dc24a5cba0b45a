"""The tree of shared conversation beginnings, and what each subtree adds up to.

Conversations that begin with the same turns share the work of reading them.
The tree has a node for each distinct beginning; most belong to one conversation
alone and are settled at once.  The others are summed up by centroid
decomposition: every part of the tree is split at a node that leaves no half too
large, the sum below that node is added along the way from it to the part's
top, and the pieces are split again.  So the number of rounds grows with the
logarithm of the tree's size, however long the conversations are.

Nodes are named by the smallest conversation that passes through them and their
depth.  The way from a node to the root is then that conversation's own rows, so
no round has to follow parents one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellar.llm.text import filled, saved, small

#: Rows of a table (about 50 bytes each) that may be broadcast.
BROADCAST_ROWS = 200_000


def beginnings(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, x, y, words, last) for each beginning of each conversation.

    ``turns`` has conv_id, place (1, 2 and so on), role and text; a conversation
    without turns has one row with a null place.  ``x`` and ``y`` together name
    the sequence of turns up to ``depth``; depth 0 is the empty beginning.
    """
    told = turns.where("place is not null").select("conv_id", F.col("place").cast("long").alias("depth"), filled(F.col("role")).alias("role"), filled(F.col("text")).alias("text"))
    marks = told.select(
        "conv_id",
        "depth",
        F.xxhash64("depth", "role", "text").alias("x"),
        F.xxhash64("text", "role", "depth", F.lit(1)).alias("y"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    empty = turns.select("conv_id").distinct().select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("depth", "x", "y", "words")])
    # A turn's mark depends on its place, so combining marks in any order names the sequence.
    own = Window.partitionBy("conv_id")
    so_far = own.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return marks.union(empty).select(
        "conv_id", "depth", F.bit_xor("x").over(so_far).alias("x"), F.bit_xor("y").over(so_far).alias("y"), "words",
        (F.col("depth") == F.max("depth").over(own)).alias("last"),
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node_id, depth, conv_id), sorted, to the digest of each node's comma-joined conv_ids; one identifier is held at a time."""
    node, digest = None, None
    row = lambda: pa.record_batch({"node_id": pa.array([node[0]], pa.int64()), "depth": pa.array([node[1]], pa.int64()), "ends_sha256": [digest.hexdigest()]})
    for batch in batches:
        for node_id, depth, conv_id in zip(*(batch[c].to_pylist() for c in ("node_id", "depth", "conv_id")), strict=True):
            if node == (node_id, depth):
                digest.update(b",")
            else:
                if node is not None:
                    yield row()
                node, digest = (node_id, depth), hashlib.sha256()
            digest.update(str(conv_id).encode())
    if node is not None:
        yield row()


def subtree_sums(nodes: DataFrame, ways: DataFrame, values: list[str]) -> DataFrame:
    """(node_id, depth, values): the sums of ``values`` over the subtree of each node of one tree.

    ``nodes`` has node_id, depth, the values and ``weight``: 1 or more for each
    node, summed over its subtree.  ``ways`` (conv_id, depth, node_id, next_id)
    tells which node a conversation passes at each depth, and which one after.
    """
    root = nodes.agg(F.min("node_id")).first()[0]
    left = nodes.select("node_id", "depth", "weight", *values, F.lit(root).cast("long").alias("top_id"), F.lit(0).cast("long").alias("top_depth"))
    left, part, sums = saved(left, "tree"), ["top_id", "top_depth"], None
    while not left.isEmpty():
        # A part's top is its heaviest node.  The centroid is the deepest node that holds half of that or more.
        whole = left.groupBy(*part).agg(F.max("weight").alias("whole"))
        heavy = left.join(whole, part).where(2 * F.col("weight") >= F.col("whole")).groupBy(*part).agg(F.max(F.struct("depth", "node_id", "weight")).alias("centre"))
        centres = saved(heavy.select(*part, F.col("centre.node_id").alias("centre_id"), F.col("centre.depth").alias("centre_depth"), F.col("centre.weight").alias("cut")), "centroids")
        at = ways.select(F.col("conv_id").alias("node_id"), F.col("depth").alias("centre_depth"), F.col("node_id").alias("passes"), "next_id")
        placed = left.join(centres, part).join(at, ["node_id", "centre_depth"], "left")
        below = (F.col("depth") >= F.col("centre_depth")) & F.col("passes").eqNullSafe(F.col("centre_id"))
        placed = saved(placed.withColumn("below", below), "placed")

        # What lies at the centroid and below it counts for all nodes on the way up to the top of the part.
        held = placed.where("below").groupBy(*part).agg(*[F.sum(v).alias(v) for v in values])
        way = ways.select(F.col("conv_id").alias("centre_id"), "depth", "node_id").join(centres, "centre_id").where("depth between top_depth and centre_depth")
        way = saved(way.join(held, part).select("node_id", "depth", "cut", *values), "ways-up")
        more = way.select("node_id", "depth", *values)
        sums = more if sums is None else saved(sums.union(more).groupBy("node_id", "depth").agg(*[F.sum(v).alias(v) for v in values]), "sums")

        rest = placed.where("node_id != centre_id or depth != centre_depth").join(way.select("node_id", "depth", "cut").withColumnRenamed("cut", "lost"), ["node_id", "depth"], "left")
        left = saved(
            rest.select(
                "node_id",
                "depth",
                (F.col("weight") - F.coalesce("lost", F.lit(0))).alias("weight"),
                *values,
                F.when(F.col("below"), F.col("next_id")).otherwise(F.col("top_id")).alias("top_id"),
                F.when(F.col("below"), F.col("centre_depth") + 1).otherwise(F.col("top_depth")).alias("top_depth"),
            ),
            "tree",
        )
    return nodes.select("node_id", "depth", *values).limit(0) if sums is None else sums


def prefix_tree(turns: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``turns``: see :func:`beginnings`; null roles and texts count as empty.
    Columns: conv_id (the smallest conversation that begins so), depth,
    parent_conv_id, n_convs, n_children, n_leaves (of its subtree),
    saved_tokens (over its subtree, the words that all conversations but one
    need not read again) and ends_sha256, a digest of the conversations that end
    there.  An empty table gives no rows.
    """
    rows = saved(beginnings(turns), "beginnings")
    name = ["depth", "x", "y"]
    shared = saved(rows.groupBy(*name).agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("node_id")).where("n_convs > 1"), "shared")
    told = rows.join(small(shared, BROADCAST_ROWS), name, "left").select(
        "conv_id", "depth", "words", "last", F.coalesce("n_convs", F.lit(1)).cast("long").alias("n_convs"), F.coalesce("node_id", "conv_id").alias("node_id")
    )
    line = Window.partitionBy("conv_id").orderBy("depth")
    told = saved(
        told.select(
            "*",
            F.lag("node_id").over(line).alias("parent_id"),
            F.lead("node_id").over(line).alias("next_id"),
            F.max(F.when(F.col("n_convs") > 1, F.col("depth"))).over(Window.partitionBy("conv_id")).alias("shared_depth"),
        ),
        "told",
    )
    named = told.where("conv_id = node_id").select("node_id", "depth", "parent_id", "n_convs", "words", "last")
    common = told.where("n_convs > 1")

    children = named.where("depth > 0").groupBy(F.col("parent_id").alias("node_id"), (F.col("depth") - 1).alias("depth"))
    children = children.agg(F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("tails"))
    # Each node weighs as much as it has conversations, so a subtree's weight can be told from the depths of its conversations.
    weights = common.groupBy("node_id", "depth").agg(F.sum(F.col("shared_depth") - F.col("depth") + 1).alias("weight"))
    n_children = F.coalesce("n_children", F.lit(0))
    nodes = saved(
        named.where("n_convs > 1").join(weights, ["node_id", "depth"]).join(children, ["node_id", "depth"], "left").select(
            "node_id", "depth", "parent_id", "n_convs", "weight", n_children.alias("n_children"),
            # What only one conversation has after this node is one leaf.
            F.when(n_children == 0, 1).otherwise(F.col("tails")).cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
        ),
        "nodes",
    )
    ways = saved(common.join(nodes.select(F.col("node_id").alias("conv_id")).distinct(), "conv_id", "left_semi").select("conv_id", "depth", "node_id", "next_id"), "ways")
    sums = subtree_sums(nodes, ways, ["n_leaves", "saved_tokens"])
    ends = common.where("last").select("node_id", "depth", "conv_id").repartition("node_id", "depth").sortWithinPartitions("node_id", "depth", "conv_id")
    ends = ends.mapInArrow(_digests, "node_id long, depth long, ends_sha256 string")

    nobody = F.sha2(F.lit(""), 256)
    top = nodes.drop("n_leaves", "saved_tokens").join(sums, ["node_id", "depth"]).join(ends, ["node_id", "depth"], "left").select(
        F.col("node_id").alias("conv_id"), "depth", F.col("parent_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nobody).alias("ends_sha256")
    )
    tails = named.where("n_convs = 1").select(
        "node_id", "depth", "parent_id", "n_convs", (~F.col("last")).cast("long"), F.lit(1).cast("long"), F.lit(0).cast("long"),
        F.when(F.col("last"), F.sha2(F.col("node_id").cast("string"), 256)).otherwise(nobody),
    )
    return top.union(tails)
