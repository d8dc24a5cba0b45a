"""Near duplicates by DartMinHash signatures.

Every weighted element of a text, here a run of five words, is a region that
hashed darts hit at random times.  The earliest dart of each coordinate is kept
as the text's signature, so texts agree in a coordinate as often as they are
alike.  A few darts per coordinate are thrown, however long the text is.

Texts that agree in a whole band of coordinates are candidates.  In each such
bucket the members are first compared with a few of them, which joins most near
copies.  Then all pairs of a bucket that still belong to different classes are
settled: parity bits of their word runs prove nearly all of them unlike, and
the others are compared.  A link is a real similarity, taken from all word runs
of both texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.llm.text import WORD, filled, let, saved, small, word_array

#: Words of an element, and the similarity (shared share of all elements) from which texts are near copies.
RUN = 5
SIMILAR = 0.8
#: Bands of a signature and coordinates of a band: texts of similarity 0.8 share a band in all but 1 of 30,000 cases.
BANDS = 26
BAND_ROWS = 5
#: 64-bit words of a text's parity bits.  More of them prove more pairs of long texts unlike without a comparison.
PARITY_WORDS = 16
#: Members of a bucket that one block holds; blocks meet in pairs, each pair of them on its own.
BLOCK = 500
#: Links and pairs (about 40 bytes each) that may be broadcast.
BROADCAST_ROWS = 200_000
#: Words that a task works on at once.
CHUNK_WORDS = 500_000
CHUNK_TEXTS = 1_000


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1 from the upper bits of hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1.0) / float(1 << 53)


def dart_signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, owners: int, size: int) -> np.ndarray:
    """An (owners, size) array of signatures.

    Entry i says that text ``owner[i]`` has ``element[i]`` (a 64-bit hash) with
    ``weight[i]`` above 0.  An element's region has the height of its weight;
    darts arrive on a unit of height at a rate of 1.  They depend on the element
    alone, so texts see the same darts wherever their regions overlap.  Every
    owner needs an element.
    """
    best = np.full(owners * size, np.inf)
    dart = np.zeros(owners * size, np.uint64)
    until = (size * np.log(size) + 2 * size) / np.bincount(owner, weights=weight, minlength=owners)
    while len(owner):
        low, high, level = 0.0, 1.0, 0
        while (reaching := weight > low).any():
            own, tall = owner[reaching], weight[reaching]
            seed = _mix(element[reaching] + np.uint64(level + 1) * np.uint64(0x9E3779B97F4A7C15))
            time = np.zeros(len(own))
            while len(own):
                seed = _mix(seed + np.uint64(0x9E3779B97F4A7C15))
                time = time - np.log(_uniform(seed)) / (high - low)
                early = time <= until[own]
                own, tall, seed, time = own[early], tall[early], seed[early], time[early]
                name = _mix(seed ^ np.uint64(0xD6E8FEB86659FD93))
                inside = low + (high - low) * _uniform(_mix(name)) <= tall
                at = own[inside] * size + (name[inside] % np.uint64(size)).astype(np.int64)
                np.minimum.at(best, at, time[inside])
                first = best[at] == time[inside]
                dart[at[first]] = name[inside][first]
            low, high, level = high, high * 2, level + 1
        # Texts with an empty coordinate see the same darts again, and later ones.
        open_ = np.isinf(best.reshape(owners, size)).any(axis=1)
        more = open_[owner]
        owner, element, weight = owner[more], element[more], weight[more]
        until = until * 2
    return dart.reshape(owners, size)


def word_runs(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of RUN words, and their number per text; a shorter text is one run."""
    ends = np.cumsum(lengths)
    padded = np.concatenate([words, np.zeros(RUN - 1, np.uint64)])
    hashed = np.zeros(len(words), np.uint64)
    for k in range(RUN):
        hashed = _mix(hashed + padded[k : k + len(words)])
    starts = ends - lengths
    for i in np.flatnonzero(lengths < RUN):
        value = np.zeros(1, np.uint64)
        for w in words[starts[i] : ends[i]]:
            value = _mix(value + w)
        hashed[starts[i]] = value[0]
    counts = np.maximum(lengths - RUN + 1, 1)
    place = np.arange(len(words)) - np.repeat(starts, lengths)
    return hashed[place < np.repeat(counts, lengths)], counts


def parity_bits(owner: np.ndarray, runs: np.ndarray, owners: int) -> np.ndarray:
    """An (owners, PARITY_WORDS) array: each bit tells whether an odd number of the text's distinct runs fall on it.

    Runs that two texts share cancel out, so the bits in which the texts differ
    are at most as many as the runs that only one of them has.
    """
    size = PARITY_WORDS * 64
    odd = np.bincount(owner * size + runs % size, minlength=owners * size).astype(np.uint8) & 1
    return np.packbits(odd.reshape(owners, size), axis=1).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text_key, words) to (doc_id, text_key, bands, parity, n_runs, runs), with each run once."""
    for batch in batches:
        lengths = np.diff(batch["words"].offsets.to_numpy()).astype(np.int64)
        first = 0
        while first < len(lengths):
            fits = int(np.searchsorted(np.cumsum(lengths[first : first + CHUNK_TEXTS]), CHUNK_WORDS, side="right"))
            part = batch.slice(first, max(1, fits))
            own = lengths[first : first + len(part)]
            first += len(part)
            runs, counts = word_runs(part["words"].flatten().to_numpy(zero_copy_only=False).view(np.uint64), own)
            owner = np.repeat(np.arange(len(part)), counts)
            signature = dart_signatures(owner, runs, np.ones(len(runs)), len(part), BANDS * BAND_ROWS).reshape(-1, BANDS, BAND_ROWS)
            bands = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(len(part), axis=0)
            for k in range(BAND_ROWS):
                bands = _mix(bands + signature[:, :, k])
            distinct = np.unique(owner.astype(np.uint64) << np.uint64(32) | runs >> np.uint64(32))
            owner, runs = (distinct >> np.uint64(32)).astype(np.int64), distinct.astype(np.uint32)
            counts = np.bincount(owner, minlength=len(part)).astype(np.int32)
            parity = parity_bits(owner, runs.astype(np.int64), len(part))
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": part["doc_id"],
                    "text_key": part["text_key"],
                    "bands": pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * BANDS, bands.ravel().view(np.int64)),
                    "parity": pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * PARITY_WORDS, parity.ravel()),
                    "n_runs": counts,
                    "runs": pa.ListArray.from_arrays(offsets, runs.view(np.int32)),
                }
            )


def has_words(text: Column) -> Column:
    return filled(text).rlike(WORD)


def text_key(words: Column) -> Column:
    """A digest of a word array, equal for texts that differ in case and punctuation only."""
    return F.unhex(F.md5(F.array_join(words, " ")))


def sketch(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, bands, parity, n_runs, runs) of all documents with words, in the work folder."""
    worded = let(
        word_array(F.col("text")),
        lambda words: F.struct(text_key(words).alias("text_key"), F.transform(words, lambda w: F.xxhash64(w)).alias("words")),
    )
    texts = docs.where(has_words(F.col("text"))).select("doc_id", worded.alias("worded")).select("doc_id", "worded.text_key", "worded.words")
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return saved(texts.mapInArrow(_sketch, f"doc_id {doc_id}, text_key binary, bands array<long>, parity array<long>, n_runs int, runs array<int>"), "sketches")


def _links(pairs: DataFrame, sketches: DataFrame, similar: float) -> DataFrame:
    """Those of the pairs (a, b) that are alike, by all their word runs."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("text_key")).distinct()
    known = (
        sketches.select("text_key", "runs")
        .join(small(ends, BROADCAST_ROWS), "text_key", "left_semi")
        .groupBy("text_key")
        .agg(F.first("runs").alias("runs"))
    )
    shared = F.size(F.array_intersect("a_runs", "b_runs"))
    return (
        known.select(F.col("text_key").alias("a"), F.col("runs").alias("a_runs"))
        .join(small(pairs, BROADCAST_ROWS), "a")
        .join(known.select(F.col("text_key").alias("b"), F.col("runs").alias("b_runs")), "b")
        .where(shared >= F.lit(similar) * (F.size("a_runs") + F.size("b_runs") - shared))
        .select("a", "b")
    )


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for all ends of the links (a, b): nodes that links connect share a root.

    Each step moves every node to its lowest neighbour's neighbour and keeps
    the links that still join two nodes, so the table shrinks quickly.
    """
    roots = None
    while not links.isEmpty():
        ways = links.select("a", "b").union(links.select("b", "a")).toDF("node", "other")
        lowest = saved(ways.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("root")), "lowest")
        above = lowest.toDF("root", "top")
        step = saved(lowest.join(above, "root").select("node", F.col("top").alias("root")), "step")
        if roots is None:
            roots = step
        else:
            moved = step.toDF("root", "top")
            roots = saved(roots.join(moved, "root", "left").select("node", F.coalesce("top", "root").alias("root")), "roots")
        a, b = step.toDF("a", "a_root"), step.toDF("b", "b_root")
        links = saved(
            links.join(a, "a").join(b, "b").where("a_root != b_root").select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b")).distinct(),
            "links",
        )
    return links.toDF("node", "root") if roots is None else roots


def _classed(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """(band, text_key, root) of all members of the buckets."""
    known = small(roots, BROADCAST_ROWS).select(F.col("node").alias("text_key"), "root")
    return buckets.join(known, "text_key", "left").select("band", "text_key", F.coalesce("root", "text_key").alias("root"))


def _head_pairs(member: DataFrame) -> DataFrame:
    """Pairs (a, b) of each member and two heads of its bucket, if their classes differ.

    All buckets rank their members alike, so most members of a class meet the same two.
    """
    turn = F.struct(F.xxhash64("text_key").alias("turn"), "text_key", "root")
    heads = member.groupBy("band").agg(F.array(F.min(turn), F.max(turn)).alias("heads"))
    met = member.join(heads, "band").select("text_key", "root", F.explode("heads").alias("head")).where("root != head.root")
    return met.select(F.least("text_key", "head.text_key").alias("a"), F.greatest("text_key", "head.text_key").alias("b")).distinct()


def _open_pairs(member: DataFrame, sketches: DataFrame, similar: float) -> DataFrame:
    """All pairs (a, b) that share a bucket but no class, except those whose parity bits or lengths prove them unlike.

    Members of a large bucket are dealt to blocks, and each two blocks meet
    under a key of their own, so that no task gets a whole bucket.
    """
    mixed = member.groupBy("band").agg(F.count("*").alias("members"), F.min("root").alias("first"), F.max("root").alias("last")).where("first != last")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    traits = sketches.groupBy("text_key").agg(F.first(F.struct("n_runs", "parity")).alias("trait"))
    dealt = member.join(mixed.select("band", blocks.alias("blocks")), "band").withColumn("block", F.pmod(F.xxhash64("text_key"), "blocks").cast("int"))
    dealt = saved(dealt.join(traits, "text_key"), "open-members")

    # Plain columns: the join reads them for every pair.
    bits = range(PARITY_WORDS)
    plain = lambda end: [F.col("text_key").alias(end), F.col("root").alias(f"{end}_root"), F.col("trait.n_runs").alias(f"{end}_runs"), *(F.col("trait.parity")[k].alias(f"{end}{k}") for k in bits)]
    a = dealt.select("band", F.col("block").alias("i"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("j"), *plain("a"))
    b = dealt.select("band", F.explode(F.sequence(F.lit(0), "block")).alias("i"), F.col("block").alias("j"), *plain("b"))
    once = (F.col("i") < F.col("j")) | (F.col("a") < F.col("b"))
    # Of near copies, at most this share of all runs stands on one side only; the last part is for rounding.
    most = (F.col("a_runs") + F.col("b_runs")) * F.lit((1 - similar) / (1 + similar)) + F.lit(1e-6)
    differ = reduce(add, (F.bit_count(F.col(f"a{k}").bitwiseXOR(F.col(f"b{k}"))) for k in bits))
    met = a.join(b, ["band", "i", "j"]).where(once & (F.col("a_root") != F.col("b_root")) & (F.abs(F.col("a_runs") - F.col("b_runs")) <= most) & (differ <= most))
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_classes(sketches: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """(node, root) for the text_keys of :func:`sketch` that have a near copy of other words.

    Every pair of texts that share a band is compared, is proven unlike, or
    belongs to one class through other links.
    """
    placed = sketches.groupBy("text_key").agg(F.first("bands").alias("bands")).select(F.explode("bands").alias("band"), "text_key")
    shared = placed.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    buckets = saved(placed.join(shared.select("band"), "band"), "buckets")

    links = buckets.select(F.col("text_key").alias("a"), F.col("text_key").alias("b")).limit(0)
    roots = connected(links)
    for find in (_head_pairs, partial(_open_pairs, sketches=sketches, similar=similar)):
        pairs = saved(find(_classed(buckets, roots)), "pairs")
        found = saved(_links(pairs, sketches, similar), "links")
        if not found.isEmpty():
            links = links.unionByName(found)
            roots = connected(links)
    return roots


def duplicate_classes(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """(doc_id, class_id, class_size, kept) of every document.

    A class holds the documents that links connect, and copies of the same
    words; ``class_id`` is its smallest doc_id, whose document is kept.
    Documents without words (null, empty, only punctuation) are like no other.
    """
    sketches = sketch(docs)
    roots = near_classes(sketches, similar).withColumnRenamed("node", "text_key")
    classed = sketches.select("doc_id", "text_key").join(roots, "text_key", "left").select("doc_id", F.coalesce("root", "text_key").alias("root"))
    # Written first, so that Spark can split a class that holds many of the rows when it joins them.
    groups = saved(classed.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")), "classes")
    alone = docs.where(~has_words(F.col("text"))).select("doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("class_size"))
    return classed.join(groups, "root").select("doc_id", "class_id", "class_size").union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def drop_near_duplicates(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """One document of each class, with all its columns: that with the smallest doc_id.

    Of rows that agree in doc_id and words, one stays.  Documents without words all stay.
    """
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("name")
    sketches = sketch(docs)
    roots = near_classes(sketches, similar).withColumnRenamed("node", "text_key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first")
    chosen = sketches.select("doc_id", "text_key").join(roots, "text_key", "left").groupBy(F.coalesce("root", "text_key").alias("root")).agg(first)
    chosen = saved(chosen.select("first.*").select("text_key", name), "chosen")
    worded = has_words(F.col("text"))
    rows = docs.where(worded).select(F.struct("*").alias("row"), text_key(word_array(F.col("text"))).alias("text_key"), name)
    copies = Window.partitionBy("text_key", "name").orderBy(F.lit(0))
    kept = rows.join(small(chosen, BROADCAST_ROWS), ["text_key", "name"]).withColumn("copy", F.row_number().over(copies)).where("copy = 1")
    return kept.select("row.*").unionByName(docs.where(~worded))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sort all documents into classes of near copies."""
    return duplicate_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
