"""Join documents whose sets of word runs overlap, without losing a link.

Two sets can only be alike if their sizes are close, so documents meet within
bands of size.  Each band cuts the space of hashes into parts, a few more than
there can be differences between two alike sets.  Some part then holds the same
runs in both, and documents that agree in a part share a tile.

In a tile, each document is first compared with a few others, which joins most
copies.  Those still apart are settled pair by pair: hashed bitmaps as long as
their sets tell by bit counts how many runs two documents share at most, and
only where that is enough are the sorted runs themselves intersected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm.near_dedup import connected
from cellar.llm.text import UPPER, filled, saved, small

#: Words of a run, and the share of all runs of both documents, in hundredths, that linked ones have in common.
RUN = 4
SHARED = 85
#: How much larger the largest sets of a band are than its smallest.
BAND = 1.5
#: Parts that make tiles.  Sets of up to 110 runs have no more parts, so no link of theirs can be missed;
#: of larger ones that are just alike, 1 pair in 60,000 agrees in none of these parts.
TILES = 24
#: Comparisons with heads go on while one in so many finds a link.
WORTHWHILE = 20
#: Members of a tile that one block holds; blocks meet in pairs, each pair of them on its own.
BLOCK = 500
#: Pairs, classes and tiles (about 50 bytes each) that may be broadcast.
BROADCAST_ROWS = 200_000
MIXER = np.uint64(0x9E3779B97F4A7C15)
SKETCH = "row_key binary, set_key binary, band int, size int, own boolean, tiles array<long>, bits array<long>"
RUNS = "set_key binary, runs array<long>"


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text, A-Z lower-cased, between white space (space and \\t to \\r)."""
    words = F.array_remove(F.split(F.translate(filled(text), UPPER, UPPER.lower()), r"[\x20\x09-\x0D]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def distinct_runs(words: np.ndarray, run: int = RUN) -> np.ndarray:
    """Sorted 64-bit hashes of all runs of ``run`` words, each once; a shorter text is one run."""
    length = min(run, len(words))
    hashed = np.full(len(words) - length + 1, length, np.uint64)
    for k in range(length):
        hashed = (hashed ^ (hashed >> np.uint64(31))) * MIXER + words[k : len(words) - length + 1 + k]
    return np.unique(hashed)


def bands(size: int, shared: int = SHARED) -> list[int]:
    """The bands in which a set may meet alike ones: its own, and that of the largest of them if that is another."""
    place = lambda n: int(np.log(n) / np.log(BAND) + 1e-9)
    return sorted({place(size), place(max(size, size * 100 // shared))})


def tiles(runs: np.ndarray, band: int, shared: int = SHARED) -> np.ndarray:
    """A hash for each part of a band's hash space, of the part and all ``runs`` in it."""
    largest = int(BAND ** (band + 1)) + 1
    # Alike sets of sizes a and b differ in (a + b) * (100 - shared) / (100 + shared) runs at most.
    spare = 2
    parts = 2 * largest * (100 - shared) // (100 + shared) + spare
    used = min(parts, TILES)
    borders = np.array([(i << 64) // parts for i in range(used)] + ([(used << 64) // parts] if used < parts else []), np.uint64)
    ends = np.searchsorted(runs, borders)
    ends = ends if used < parts else np.append(ends, len(runs))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(runs)])
    held = np.diff(ends) > 0
    # Alike sets agree in two parts or more.  Only if both lack runs in two can these be empty, so only then do empty parts count.
    if used == parts and np.sum(~held) >= spare:
        held[:] = True
    content = np.diff(total[ends]) + (np.arange(used, dtype=np.uint64) + np.uint64(64 * band + 1)) * MIXER
    return ((content ^ (content >> np.uint64(29))) * MIXER)[held]


def bitmap(runs: np.ndarray, band: int) -> np.ndarray:
    """Bits of the runs' hashes, at least two for each run of the band's largest sets."""
    size = 1 << max(6, int(2 * BAND ** (band + 1)).bit_length())
    bits = np.zeros(size, np.uint8)
    bits[(runs & np.uint64(size - 1)).astype(np.int64)] = 1
    return np.packbits(bits).view(np.int64)


def _run_sets(batches: Iterator[pa.RecordBatch], run: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], list[bytes]]]:
    """Batches with a column ``words``, a thousand rows at a time, with the runs of each row and their digest."""
    for batch in batches:
        for first in range(0, len(batch), 1000):
            part = batch.slice(first, 1000)
            ends = part["words"].offsets.to_numpy()
            words = part["words"].flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            runs = [distinct_runs(words[i:j], run) for i, j in zip(ends[:-1] - ends[0], ends[1:] - ends[0], strict=True)]
            yield part, runs, [hashlib.md5(r.tobytes()).digest() for r in runs]


def _sketch(batches: Iterator[pa.RecordBatch], run: int, shared: int) -> Iterator[pa.RecordBatch]:
    """(doc_id, row_key, words) to (doc_id, :data:`SKETCH`): one row for each band of a document, of which one is its own."""
    for part, sets, keys in _run_sets(batches, run):
        found = [(i, key, band, len(runs), k == 0, tiles(runs, band, shared).view(np.int64), bitmap(runs, band)) for i, (runs, key) in enumerate(zip(sets, keys, strict=True)) for k, band in enumerate(bands(len(runs), shared))]
        place, *columns = zip(*found, strict=True)
        types = (pa.binary(), pa.int32(), pa.int32(), pa.bool_(), pa.list_(pa.int64()), pa.list_(pa.int64()))
        names = [c.split()[0] for c in SKETCH.split(", ")[1:]]
        given = {c: part[c].take(pa.array(place)) for c in ("doc_id", "row_key")}
        yield pa.record_batch(given | {n: pa.array(c, t) for n, c, t in zip(names, columns, types, strict=True)})


def _runs(batches: Iterator[pa.RecordBatch], run: int) -> Iterator[pa.RecordBatch]:
    """(words) to :data:`RUNS`."""
    for _, sets, keys in _run_sets(batches, run):
        yield pa.record_batch({"set_key": pa.array(keys, pa.binary()), "runs": pa.array([r.view(np.int64) for r in sets], pa.list_(pa.int64()))})


def _alike(shared: Column, a: Column, b: Column, least: int) -> Column:
    return 100 * shared >= least * (a + b - shared)


def _links(pairs: DataFrame, runs: DataFrame, shared: int) -> DataFrame:
    """Those of the pairs (a, b) of set_keys that are alike, by all runs of both."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    known = runs.join(small(ends, BROADCAST_ROWS), "set_key", "left_semi").groupBy("set_key").agg(F.first("runs").alias("runs"))
    met = (
        known.select(F.col("set_key").alias("a"), F.col("runs").alias("a_runs"))
        .join(small(pairs, BROADCAST_ROWS), "a")
        .join(known.select(F.col("set_key").alias("b"), F.col("runs").alias("b_runs")), "b")
    )
    both = F.size(F.array_intersect("a_runs", "b_runs"))
    return met.where(_alike(both, F.size("a_runs"), F.size("b_runs"), shared)).select("a", "b")


def _classed(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members with the ``root`` of their class, in tiles that hold more than one class."""
    known = small(roots, BROADCAST_ROWS).select(F.col("node").alias("set_key"), "root")
    classed = members.join(known, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    mixed = classed.groupBy("tile").agg(F.count("*").alias("members"), F.min("root").alias("first"), F.max("root").alias("last"))
    mixed = saved(mixed.where("first != last").select("tile", "members"), "mixed-tiles")
    return classed.join(small(mixed, BROADCAST_ROWS), "tile")


def _head_pairs(classed: DataFrame, turn: int) -> DataFrame:
    """Pairs (a, b) of each member and two heads of its tile, if their classes differ.

    One head is the member that meets most others over all its tiles.  That is
    the text that copies were made from, if it is there: copies are more like it
    than like each other.  The other is picked by a hash, alike in all tiles.
    """
    met = classed.groupBy("set_key").agg(F.sum("members").alias("met"))
    ranked = classed.join(small(met, BROADCAST_ROWS), "set_key")
    mark = F.xxhash64("set_key", F.lit(turn)).alias("mark")
    central, any_one = F.max(F.struct("met", mark, "set_key", "root")), F.min(F.struct(mark, "set_key", "root"))
    # Written first: if the heads are few, members are not shuffled by tile.
    heads = ranked.groupBy("tile").agg(central.alias("central"), any_one.alias("any_one"))
    heads = saved(heads.select("tile", F.array(*(F.struct(f"{h}.set_key", f"{h}.root") for h in ("central", "any_one"))).alias("heads")), "heads")
    met = classed.join(small(heads, BROADCAST_ROWS), "tile").select("set_key", "root", F.explode("heads").alias("head")).where("root != head.root")
    return met.select(F.least("set_key", "head.set_key").alias("a"), F.greatest("set_key", "head.set_key").alias("b")).distinct()


def _open_pairs(classed: DataFrame, sets: DataFrame, shared: int) -> DataFrame:
    """All pairs (a, b) that share a tile but no class, except those whose sizes or bit counts prove them unlike.

    Members of a large tile are dealt to blocks, and each two blocks meet under
    a key of their own, so that no task gets a whole tile.  Pairs that share
    several tiles come out of the first one only.
    """
    traits = sets.groupBy("set_key", "band").agg(*[F.first(c).alias(c) for c in ("size", "bits", "tiles")])
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    dealt = classed.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks").cast("int")).join(traits, ["set_key", "band"])
    dealt = saved(dealt, "open-members")
    end = lambda x: [F.col("set_key").alias(x), *(F.col(c).alias(f"{x}_{c}") for c in ("root", "size", "bits", "tiles"))]
    a = dealt.select("tile", F.col("block").alias("i"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("j"), *end("a"))
    b = dealt.select("tile", F.explode(F.sequence(F.lit(0), "block")).alias("i"), F.col("block").alias("j"), *end("b"))
    # A bit that only one document has stands for a run, or more, that the other lacks.
    alone = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: F.bit_count(p.bitwiseAND(F.bitwise_not(q)))), F.lit(0), lambda n, k: n + k)
    most = F.least(F.col("a_size") - alone("a_bits", "b_bits"), F.col("b_size") - alone("b_bits", "a_bits"))
    met = a.join(b, ["tile", "i", "j"]).where(
        ((F.col("i") < F.col("j")) | (F.col("a") < F.col("b")))
        & (F.col("a_root") != F.col("b_root"))
        & _alike(F.least("a_size", "b_size"), F.col("a_size"), F.col("b_size"), shared)
        & _alike(most, F.col("a_size"), F.col("b_size"), shared)
        & (F.col("tile") == F.array_min(F.array_intersect("a_tiles", "b_tiles")))
    )
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def linked_documents(docs: DataFrame, run: int = RUN, shared: int = SHARED) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document of ``docs`` (doc_id, text).

    Documents link if they have ``shared`` hundredths of all their distinct runs
    of ``run`` words in common; ``component_id`` is the smallest doc_id that
    links lead to, its own included.  A text of fewer words is one run; without
    words (null, empty, blank) it has none and links with nothing.  Documents
    without doc_id take part and lend their component no identifier.
    """
    worded = filled(F.col("text")).rlike(r"[^\x20\x09-\x0D]")
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    row_key = F.unhex(F.md5(F.concat_ws("|", "doc_id", "text"))).alias("row_key")
    texts = docs.where(worded).select("doc_id", row_key, "text")
    words = word_hashes(F.col("text")).alias("words")
    sets = saved(texts.select("doc_id", "row_key", words).mapInArrow(partial(_sketch, run=run, shared=shared), f"doc_id {doc_id}, {SKETCH}"), "sets")

    placed = sets.select("set_key", "band", F.explode("tiles").alias("tile"))
    mark = F.xxhash64("set_key")
    met = placed.groupBy("tile").agg(F.min(mark).alias("first"), F.max(mark).alias("last")).where("first != last").select("tile")
    members = saved(placed.join(met, "tile").distinct(), "tile-members")
    # Runs take more room than the texts, so they are kept only for sets that meet others, from one document each.
    meeting = members.select("set_key").distinct()
    chosen = saved(sets.where("own").join(meeting, "set_key", "left_semi").groupBy("set_key").agg(F.min("row_key").alias("row_key")).select("row_key"), "chosen")
    runs = texts.join(small(chosen, BROADCAST_ROWS), "row_key", "left_semi").select(words)
    runs = saved(runs.mapInArrow(partial(_runs, run=run), RUNS), "runs")

    links = members.select(F.col("set_key").alias("a"), F.col("set_key").alias("b")).limit(0)
    roots = connected(links)
    turn, settled = 0, False
    while not settled:
        classed = _classed(members, roots)
        pairs = saved(_open_pairs(classed, sets, shared) if turn is None else _head_pairs(classed, turn), "pairs")
        found = saved(_links(pairs, runs, shared), "links")
        n_found, settled = found.count(), turn is None
        if n_found:
            links = links.unionByName(found)
            roots = connected(links)
        if not settled:
            turn = turn + 1 if WORTHWHILE * n_found > pairs.count() else None

    rows = sets.where("own").select("doc_id", "set_key", F.col("size").cast("long").alias("n_shingles"))
    rows = rows.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    # Written first, so that Spark can split a component that holds many of the rows when it joins them.
    named = saved(rows.groupBy("root").agg(F.min("doc_id").alias("component_id")), "components")
    alone = docs.where(~worded).select("doc_id", F.lit(0).cast("long").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return rows.join(named, "root").select("doc_id", "n_shingles", "component_id").union(alone)


def document_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link all documents that share 85 hundredths of their runs of four words."""
    return linked_documents(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
