"""Find benchmark passages in documents by winnowing.

Of every few neighbouring word runs, winnowing keeps the one with the lowest
hash as a fingerprint.  Two texts that share a long enough passage keep the
same fingerprint inside it, so a join on fingerprints finds every such passage.
Each match is then extended word by word to both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.llm.text import WORD, filled, folded, let, runs, saved, small, word_array

#: Shared words that count as contamination.
SPAN = 13
#: Words of a hashed run.  Of SPAN - RUN + 1 neighbouring runs one is kept, so that each span of SPAN words holds one.
RUN = 4
#: Bits of a fingerprint that hold its place in the text; the others are its hash.
PLACE = (1 << 31) - 1
#: Fingerprints of the benchmark that may be broadcast (about 200 bytes each); with more, Spark shuffles both sides.
BROADCAST_ROWS = 500_000


def _word_hashes(text: Column) -> Column:
    return F.transform(word_array(text), lambda w: F.xxhash64(w))


def fingerprints(texts: DataFrame, key: str, span: int = SPAN, run: int = RUN) -> DataFrame:
    """(key, at, mark, left, right) for each kept run of ``texts`` (key, hashes).

    ``at`` is the place of its first word, from 1; ``left`` has the words before
    it, nearest first, and ``right`` those from it on, as far as a span can reach.
    A text without such a run gives a row with nulls.
    """
    marks = folded(F.col("hashes"), run, lambda x, y: F.xxhash64(x, y))
    # The lower half of a number holds the place, so the lowest of a window tells where it is.
    placed = let(marks, lambda m: F.transform(m, lambda x, i: x.bitwiseAND(F.lit(~PLACE)).bitwiseOR(i.cast("long"))))
    kept = F.array_distinct(folded(placed, span - run + 1, lambda x, y: F.least(x, y)))
    at = F.col("kept").bitwiseAND(F.lit(PLACE)).cast("int") + 1
    # Not explode(): before it, the optimizer computes the whole array again to see if it is empty.
    return texts.select(key, "hashes", kept.alias("all_kept")).select(key, "hashes", F.explode_outer("all_kept").alias("kept")).select(
        key,
        at.alias("at"),
        F.col("kept").bitwiseAND(F.lit(~PLACE)).alias("mark"),
        F.reverse(F.slice("hashes", F.greatest(at - (span - run), F.lit(1)), F.least(at - 1, F.lit(span - run)))).alias("left"),
        F.slice("hashes", at, span).alias("right"),
    )


def _agreeing(a: str, b: str) -> Column:
    """How many leading elements two arrays share."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return (F.array_position(F.concat(same, F.array(F.lit(False))), False) - 1).cast("int")


def benchmark_hits(texts: DataFrame, items: DataFrame, key: str, span: int = SPAN) -> DataFrame:
    """Word ranges (key, first, after, item_id) of ``texts`` (key, text) that occur in ``items`` (item_id, text).

    A range has ``span`` words of an item at least, or all words of a shorter
    item.  ``after`` is the place after its last word.  Ranges may overlap.
    """
    hashed = texts.select(key, _word_hashes(F.col("text")).alias("hashes"))
    known = saved(items.select("item_id", _word_hashes(F.col("text")).alias("hashes")), "benchmark")
    wanted = small(
        fingerprints(known.where(F.size("hashes") >= span), "item_id", span).select(
            "item_id", "mark", F.col("left").alias("item_left"), F.col("right").alias("item_right")
        ),
        BROADCAST_ROWS,
    )
    before, after = _agreeing("left", "item_left"), _agreeing("right", "item_right")
    found = (
        fingerprints(hashed, key, span)
        .join(wanted, "mark")
        .select(key, "at", "item_id", before.alias("before"), after.alias("after"))
        .where(F.col("before") + F.col("after") >= span)
        .select(key, (F.col("at") - F.col("before")).alias("first"), (F.col("at") + F.col("after")).alias("after"), "item_id")
    )
    # Items shorter than a span hold no fingerprint of that kind; their whole text is looked up, once per length.
    short = known.where((F.size("hashes") > 0) & (F.size("hashes") < span))
    for (length,) in short.select(F.size("hashes")).distinct().collect():
        whole = short.where(F.size("hashes") == length).select("item_id", F.xxhash64("hashes").alias("mark"))
        placed = hashed.select(key, F.posexplode(runs(F.col("hashes"), length, lambda w: F.xxhash64(w))).alias("at", "mark"))
        found = found.unionByName(
            placed.join(small(whole, BROADCAST_ROWS), "mark").select(
                key, (F.col("at") + 1).alias("first"), (F.col("at") + 1 + length).alias("after"), "item_id"
            )
        )
    return found


def contamination(texts: DataFrame, items: DataFrame, key: str, span: int = SPAN) -> DataFrame:
    """(key, n_hit, item_ids) of each text with a passage of an item.

    ``n_hit`` counts the words inside any range that :func:`benchmark_hits`
    gives, once each; ``item_ids`` are text, sorted, without null.
    """
    hits = saved(benchmark_hits(texts, items, key, span).withColumn("item_id", F.col("item_id").cast("string")), "hits")
    named = hits.groupBy(key).agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    earlier = Window.partitionBy(key).orderBy("first", "after").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest(F.col("first"), F.coalesce(F.max("after").over(earlier), F.lit(0)))
    covered = (
        hits.select(key, "first", "after")
        .distinct()
        .withColumn("fresh", F.greatest(F.col("after") - reached, F.lit(0)))
        .groupBy(key)
        .agg(F.sum("fresh").alias("n_hit"))
    )
    return covered.join(named, key)


def document_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``row`` (all columns of a document), n_words, n_hit, item_ids and ``contaminated``.

    A document is contaminated if benchmark passages make up a twentieth of its
    words or more.  Results depend on the text alone and are joined by its
    digest, so documents may lack an identifier or share one.  A null or empty
    text has no words and no hits, and is clean.
    """
    digest = F.sha2(filled(F.col("text")), 256)
    found = saved(contamination(docs.select(digest.alias("digest"), "text"), items, "digest"), "contamination")
    counted = docs.select(
        F.struct("*").alias("row"),
        digest.alias("digest"),
        F.regexp_count(filled(F.col("text")), F.lit(WORD + "+")).cast("long").alias("n_words"),
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return counted.join(small(found, BROADCAST_ROWS // 4), "digest", "left").select(
        "row",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The clean documents, with all their columns."""
    return document_contamination(docs, items).where("not contaminated").select("row.*")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much of each document is benchmark text, and of which items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return document_contamination(docs, items).select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
