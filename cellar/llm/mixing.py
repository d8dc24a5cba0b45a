"""Mix sources to target weights by weighted fair queueing.

Each source queues its documents in a shuffled order, again and again up to a
limit of repeats.  A document's virtual finish time is the number of tokens its
source has queued up to and including it, divided by the weight of the source.
Documents are taken in the order of finish times until the budget is full, so
at any moment every source that still has documents has given tokens in
proportion to its weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.llm.text import filled, saved

#: Times that a document is taken at most.
REPEATS = 3
#: Parts that the queue of each source is cut into, to be summed side by side; a power of two.
PARTS = 4096
#: Lots that the rows of one document are dealt to; those of a lot are taken together.
LOTS = 1024


def word_count(text: Column) -> Column:
    r"""Number of runs of characters other than white space (space and \t to \r)."""
    return F.regexp_count(filled(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def fair_targets(sources: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """Add ``target``, the tokens each source should give, to (target_source, source_size, weight, budget).

    The budget is shared by weight.  No target passes ``repeats`` times the
    size of its source; what is above goes to the other sources by weight.  So
    each target is the lower of its limit and its weight times one common
    level, which is found by filling the sources in the order in which they
    reach their limits.  The table has one row per source.
    """
    limit = F.col("source_size") * repeats
    order = Window.orderBy("reached_at", "target_source")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(after)
    fits = F.max(F.when(F.col("level") <= F.col("reached_at"), F.col("level"))).over(Window.partitionBy())
    return (
        sources.withColumn("reached_at", limit / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", fits)
        .withColumn("target", F.least(limit.cast("double"), F.coalesce(F.col("level") * F.col("weight"), limit.cast("double"))))
        .drop("reached_at", "level")
    )


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.0, repeats: int = REPEATS, seed: int = 7, lots: int = LOTS) -> DataFrame:
    """How often the mix takes each document: (doc_id, source, size, rows, source_size, target, copies).

    ``docs`` needs doc_id, source and ``size`` in tokens; ``weights`` has a
    ``weight`` for each source.  The mix holds ``share`` of all tokens.  A null
    source is a source of its own.  Documents that agree in all three columns
    are dealt to ``lots`` of equal size, each a row of the result, with its
    number of documents in ``rows``.  Up to ``lots`` such documents are thus
    taken one by one.  Documents without tokens cost nothing and are taken once.
    Runs over the same rows agree: the shuffled order comes from a hash.
    """
    turn = F.xxhash64("doc_id", F.coalesce("source", F.lit("")), F.col("source").isNull(), "tokens", "lot", F.lit(seed))
    each_lot = F.explode(F.sequence(F.lit(1), F.least("alike", F.lit(lots)).cast("int")))
    queue = (
        docs.groupBy("doc_id", "source", F.coalesce("size", F.lit(0)).alias("tokens"))
        .agg(F.count("*").alias("alike"))
        .select("doc_id", "source", "tokens", "alike", each_lot.alias("lot"))
        # The first lots hold one more where the documents don't divide evenly.
        .withColumn("rows", F.floor((F.col("alike") + F.least("alike", F.lit(lots)) - F.col("lot")) / F.least("alike", F.lit(lots))))
        .select("doc_id", "source", "rows", (F.col("tokens") * F.col("rows")).alias("size"), turn.alias("turn"))
        .withColumn("part", F.shiftright("turn", 64 - PARTS.bit_length() + 1).cast("int"))
    )

    # One row for each source and part: what the source has queued before that part.
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        queue.groupBy("source", "part")
        .agg(F.sum("size").alias("part_size"))
        .select(
            F.col("source").alias("part_source"),
            F.col("part").alias("part_no"),
            F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("queued_before"),
            F.sum("part_size").over(Window.partitionBy("source")).alias("source_size"),
        )
    )
    named = weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight"))
    sizes = parts.groupBy(F.col("part_source").alias("target_source")).agg(F.max("source_size").alias("source_size"))
    budget = F.floor(F.sum("source_size").over(Window.partitionBy()) * F.lit(share))
    targets = fair_targets(
        sizes.join(named, F.col("target_source").eqNullSafe(F.col("named"))).drop("named").withColumn("budget", budget), repeats
    )

    within = Window.partitionBy("source", "part").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    in_part = F.col("source").eqNullSafe(F.col("part_source")) & (F.col("part") == F.col("part_no"))
    placed = saved(
        queue.withColumn("queued", F.sum("size").over(within))
        .join(parts.drop("source_size"), in_part)
        .join(targets, F.col("source").eqNullSafe(F.col("target_source")))
        .withColumn("queued", F.col("queued") + F.col("queued_before"))
        .select("doc_id", "source", "size", "rows", "turn", "queued", "weight", "source_size", "target", "budget"),
        "mix-places",
    )

    def finish(passes: Column) -> Column:
        """Virtual finish time of a document in the n-th pass over its source."""
        return (F.col("queued") + F.col("source_size") * passes) / F.col("weight")

    line = saved(
        placed.where("size > 0")
        .select("size", "turn", "budget", F.explode(F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), finish)).alias("finish"))
        .repartitionByRange("finish", "turn")
        .withColumn("range", F.spark_partition_id()),
        "mix-line",
    )
    # One row per range: the tokens that all earlier ranges hold.
    so_far = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        line.groupBy(F.col("range").alias("range_no"))
        .agg(F.sum("size").alias("range_size"))
        .select("range_no", F.coalesce(F.sum("range_size").over(so_far), F.lit(0)).alias("taken_before"))
    )
    running = Window.partitionBy("range").orderBy("finish", "turn").rowsBetween(Window.unboundedPreceding, 0)
    last = (
        line.withColumn("taken", F.sum("size").over(running))
        .join(ranges, F.col("range") == F.col("range_no"))
        .where(F.col("taken") + F.col("taken_before") <= F.col("budget"))
        .agg(F.max(F.struct("finish", "turn")).alias("last"))
        .first()["last"]
    )
    if last is None:
        taken = F.lit(0)
    else:
        end = F.struct(F.lit(last["finish"]).alias("finish"), F.lit(last["turn"]).alias("turn"))
        inside = [(F.struct(finish(F.lit(n)).alias("finish"), F.col("turn")) <= end).cast("int") for n in range(repeats)]
        taken = sum(inside[1:], inside[0])
    copies = F.when(F.col("size") == 0, 1).otherwise(taken)
    one = (F.col("size") / F.col("rows")).cast("long").alias("size")
    return placed.select("doc_id", "source", one, "rows", "source_size", "target", copies.alias("copies"))


def cycled_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1 to ``cycle``, repeating, for the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return docs.select("source").distinct().select("source", ((place - 1) % cycle + 1).alias("weight"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents with all their columns, each as often as a mix by :func:`cycled_weights` takes it.

    Texts are measured in words.  Documents that agree in identifier, source and
    text are taken together.
    """
    # A null text differs from an empty one only in the column itself; neither has words.
    name = F.struct("doc_id", F.xxhash64(filled(F.col("text"))).alias("mark"))
    rows = docs.select(F.struct("*").alias("row"), name.alias("doc_id"), "source", word_count(F.col("text")).alias("size"))
    mixed = mix(rows, cycled_weights(docs), lots=1).where("copies > 0").select(F.struct("doc_id", "source", "size").alias("taken"), "copies")
    same = F.struct("doc_id", "source", "size").eqNullSafe(F.col("taken"))
    return rows.join(mixed, same).select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix all documents so that the sources come near weights of 1, 2 and 3 in turn.

    The mix is as large as the input, so light sources are cut and heavy ones
    are repeated, up to three times.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    each = mix(docs, cycled_weights(docs)).withColumn("row_no", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
    return each.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
