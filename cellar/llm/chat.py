"""Turn reply trees into training conversations.

Each path from a first message to a last reply is one way the talk went.  The
paths of all trees are followed side by side by self-joins that double their
reach each time, the best-scored ones are chosen, and each becomes one text in
which every turn is marked and the assistant's words are the ones to learn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellar.llm.text import filled, saved

# The template of a turn: TURN role TEXT text END.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    r"""Put a backslash after each ``<``, ``[`` and backslash.

    So neither the template's marks nor other models' control strings, such as
    ``</s>`` or ``[INST]``, can stand in a text.
    """
    return F.regexp_replace(text, r"([<\[\\])", r"$1\\")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"([<\[\\])\\", "$1")


def reply_paths(messages: DataFrame) -> DataFrame:
    """(tree, leaf, node, up) for all messages on the way from each leaf to its root.

    ``messages`` has tree, node and parent.  A message whose parent is null or
    missing starts a conversation.  Messages in a circle of replies, and replies
    to them, have no root and are on no path.
    """
    nodes = messages.select("tree", "node").distinct()
    above = nodes.withColumnRenamed("node", "parent")
    step = saved(messages.select("tree", "node", "parent").join(above, ["tree", "parent"]).select("tree", "node", F.col("parent").alias("above")), "replies")
    leaves = nodes.join(step.select("tree", F.col("above").alias("node")).distinct(), ["tree", "node"], "left_anti")
    paths = saved(leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("up")), "paths")
    longest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    reach, jumps = 1, step
    while reach < longest and not jumps.isEmpty():
        further = paths.join(jumps, ["tree", "node"]).select("tree", "leaf", F.col("above").alias("node"), (F.col("up") + reach).alias("up"))
        paths = saved(paths.unionByName(further), "paths")
        second = jumps.select("tree", F.col("node").alias("above"), F.col("above").alias("top"))
        jumps = saved(jumps.join(second, ["tree", "above"]).select("tree", "node", F.col("top").alias("above")), "jumps")
        reach *= 2
    rooted = paths.join(step.select("tree", "node"), ["tree", "node"], "left_anti").select("tree", "leaf")
    return paths.join(rooted, ["tree", "leaf"], "left_semi")


def format_conversations(messages: DataFrame, branches: int | None = 1, learn: str = "assistant") -> DataFrame:
    """(tree, leaf, branch, score, n_turns, formatted, mask) of the best ``branches`` paths of each tree, or all.

    ``messages`` has tree, node (one row each), parent, role, text and score.
    A path's score is the sum of its messages' scores, null counting as 0; ties
    go to the leaf that sorts first.  ``mask`` lists (start, length) in
    characters of ``formatted``: the escaped texts of role ``learn``.  Null
    roles and texts count as empty.  Messages without a tree form one together.
    """
    # Joins match a struct that holds a null, but not the null itself.
    messages = messages.withColumn("tree", F.struct("tree"))
    paths = reply_paths(messages)
    told = paths.join(messages.select("tree", "node", "role", "text", F.coalesce("score", F.lit(0.0)).alias("score")), ["tree", "node"])
    if branches is not None:
        order = Window.partitionBy("tree").orderBy(F.col("score").desc(), "leaf")
        best = told.groupBy("tree", "leaf").agg(F.sum("score").alias("score")).withColumn("branch", F.row_number().over(order)).where(F.col("branch") <= branches)
    else:
        best = told.groupBy("tree", "leaf").agg(F.sum("score").alias("score")).withColumn("branch", F.lit(None).cast("int"))
    head = F.concat(F.lit(TURN), escape(filled(F.col("role"))), F.lit(TEXT))
    turns = told.join(best.select("tree", "leaf"), ["tree", "leaf"], "left_semi").select(
        "tree", "leaf", "up", head.alias("head"), escape(filled(F.col("text"))).alias("body"), F.col("role").eqNullSafe(F.lit(learn)).alias("learnt")
    )
    size = F.length("head") + F.length("body") + len(END)
    earlier = Window.partitionBy("tree", "leaf").orderBy(F.col("up").desc()).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(size).over(earlier), F.lit(0)) + F.length("head")
    turn = F.struct((-F.col("up")).alias("place"), F.concat("head", "body", F.lit(END)).alias("turn"), "start", F.length("body").alias("length"), "learnt")
    lined = turns.withColumn("start", start.cast("long")).groupBy("tree", "leaf").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return lined.join(best, ["tree", "leaf"]).select(
        F.col("tree.tree").alias("tree"),
        "leaf",
        "branch",
        "score",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: t.turn), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t.learnt), lambda t: F.struct(t.start.alias("start"), t.length.alias("length"))).alias("mask"),
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    parts = F.split(formatted, END.replace("|", r"\|"))
    one = lambda part: F.struct(
        unescape(F.substring_index(F.substring(part, len(TURN) + 1, 2**31 - 1), TEXT, 1)).alias("role"),
        unescape(F.substring_index(part, TEXT, -1)).alias("text"),
    )
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), one)


def masked_text(formatted: Column, mask: Column) -> Column:
    """All text under the mask, unescaped, with nothing between."""
    return F.array_join(F.transform(mask, lambda m: unescape(F.substring(formatted, (m.start + 1).cast("int"), m.length))), "")


def turns_as_replies(turns: DataFrame) -> DataFrame:
    """Linear conversations (conv_id, turn, role, text) as trees in which each turn replies to the one before.

    Rows of one turn follow each other by role and text; a null turn comes last.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    node = F.row_number().over(order)
    return turns.select(
        F.col("conv_id").alias("tree"), node.alias("node"), (node - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: sizes and digests that show whether anything was lost."""
    # Written once, as following the replies reads the identifiers many times but the texts only at the end.
    formatted = format_conversations(saved(turns_as_replies(turns), "numbered-turns"))
    told = F.array_join(F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learnt = formatted.select("*", told.alias("told"), masked_text(F.col("formatted"), F.col("mask")).alias("learnt"))
    return learnt.select(
        F.col("tree").alias("conv_id"),
        F.size(read_turns(F.col("formatted"))).cast("long").alias("n_turns"),
        F.sha2("told", 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "formatted",
    )
