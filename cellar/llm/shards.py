"""Shards of nearly equal bytes through a fixed set of virtual slots.

Documents hash into a few thousand slots.  Only the slots are dealt to shards,
by a small map that is stored with a version number.  When shards are added or
removed, an edit of the map moves as few slots as keep the shards level, and
the documents of all other slots stay where they are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.llm.text import filled
from cellar.session import new_work_path

SLOTS = 4096
SHARDS = 40
#: Bytes that a record takes besides its text.
RECORD_BYTES = 16
MAP_SCHEMA = "slot int, shard int, bytes long"


def with_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``row`` (all columns of a document), ``size`` and ``virtual_slot``.

    The slot comes from the identifier and the text, so documents without an
    identifier spread as well.  A null text has no bytes.
    """
    return docs.select(
        F.struct("*").alias("row"),
        (F.octet_length(filled(F.col("text"))) + RECORD_BYTES).cast("long").alias("size"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def slot_totals(slotted: DataFrame, slots: int = SLOTS) -> dict[int, tuple[int, int]]:
    """Bytes and rows of every slot, those not in use included."""
    totals = slotted.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    return dict.fromkeys(range(slots), (0, 0)) | {r["virtual_slot"]: (r["bytes"], r["rows"]) for r in totals.collect()}


def level_slots(sizes: dict[int, int], shards: int, current: dict[int, int] | None = None) -> dict[int, int]:
    """A shard for each slot; with a ``current`` map, an edit of it.

    Slots without a valid shard go, largest first, to the shard with the fewest
    bytes, and of such shards to the one with the fewest slots.  Then the fullest shard gives slots to the emptiest for as long as
    that narrows the gap between the two.
    """
    placed = {s: k for s, k in (current or {}).items() if s in sizes and k < shards}
    load, slots = [0] * shards, [0] * shards
    for slot, shard in placed.items():
        load[shard] += sizes[slot]
        slots[shard] += 1
    heap = [(b, n, k) for k, (b, n) in enumerate(zip(load, slots, strict=True))]
    heapq.heapify(heap)
    for slot in sorted(sizes.keys() - placed.keys(), key=lambda s: (-sizes[s], s)):
        size, held_slots, shard = heapq.heappop(heap)
        placed[slot] = shard
        heapq.heappush(heap, (size + sizes[slot], held_slots + 1, shard))
    load = [0] * shards
    held: list[set[int]] = [set() for _ in range(shards)]
    for slot, shard in placed.items():
        load[shard] += sizes[slot]
        held[shard].add(slot)
    while shards > 1:
        full, empty = max(range(shards), key=lambda k: (load[k], -k)), min(range(shards), key=lambda k: (load[k], k))
        gap = load[full] - load[empty]
        fits = [s for s in held[full] if 0 < sizes[s] < gap]
        if not fits:
            break
        slot = min(fits, key=lambda s: (abs(2 * sizes[s] - gap), s))
        held[full].remove(slot)
        held[empty].add(slot)
        load[full] -= sizes[slot]
        load[empty] += sizes[slot]
        placed[slot] = empty
    return placed


def store_map(spark: SparkSession, path: str, version: int, placed: dict[int, int], sizes: dict[int, int]) -> None:
    """Write a version of the map; a version that exists is never overwritten."""
    rows = [(s, k, sizes.get(s, 0)) for s, k in sorted(placed.items())]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.parquet(f"{path}/version={version}")


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """The slots of one version with their shard and their bytes when it was written."""
    return spark.read.schema(MAP_SCHEMA).parquet(f"{path}/version={version}")


def rebalance(spark: SparkSession, path: str, version: int, shards: int, sizes: dict[int, int] | None = None) -> DataFrame:
    """Edit version ``version`` for ``shards`` shards, store it as the next version and return that.

    ``sizes``: bytes of the slots by now; those stored with the map by default.
    """
    rows = read_map(spark, path, version).collect()
    sizes = sizes or {r["slot"]: r["bytes"] for r in rows}
    store_map(spark, path, version + 1, level_slots(sizes, shards, {r["slot"]: r["shard"] for r in rows}), sizes)
    return read_map(spark, path, version + 1)


def shard_documents(
    docs: DataFrame, shards: int = SHARDS, slots: int = SLOTS, map_path: str | None = None, version: int | None = None
) -> DataFrame:
    """Documents with ``virtual_slot`` and ``shard``, after storing version 1 of a map at ``map_path``.

    With ``version``, that version of the map there places the documents, and
    ``shards`` is not used: so later documents join earlier ones, also after
    :func:`rebalance`.  ``slots`` must be those that the map was made with.
    Input columns of those two names are replaced.  An empty table gives an
    empty result.  The map has one row per slot, so it is broadcast.
    """
    spark = docs.sparkSession
    path = map_path or new_work_path(spark, "slot-map")
    slotted = with_slots(docs, slots)
    if version is None:
        version = 1
        sizes = {s: b for s, (b, _) in slot_totals(slotted, slots).items()}
        store_map(spark, path, version, level_slots(sizes, shards), sizes)
    where = read_map(spark, path, version).select(F.col("slot").alias("virtual_slot"), "shard")
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("virtual_slot", "shard")]
    return slotted.join(F.broadcast(where), "virtual_slot").select(*kept, "virtual_slot", "shard")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deal all documents to 40 shards of nearly equal bytes.

    ``slot`` is the place of a document in its shard, without gaps from 0, for
    writers that address records by shard and place.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    path = new_work_path(spark, "slot-map")
    slotted = with_slots(docs)
    totals = slot_totals(slotted)
    sizes = {s: b for s, (b, _) in totals.items()}
    placed = level_slots(sizes, SHARDS)
    store_map(spark, path, 1, placed, sizes)
    first, filled_to = [], [0] * SHARDS
    for slot, shard in sorted(placed.items()):
        first.append((slot, filled_to[shard]))
        filled_to[shard] += totals[slot][1]
    starts = spark.createDataFrame(first, "slot int, first long")
    where = read_map(spark, path, 1).join(starts, "slot").select(F.col("slot").alias("virtual_slot"), "shard", "first")
    rows = slotted.select(
        F.col("row.doc_id").alias("doc_id"), "size", F.crc32(filled(F.col("row.text"))).alias("text_crc32"), "virtual_slot"
    )
    order = Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32")
    return (
        rows.withColumn("place", F.row_number().over(order) - 1)
        .join(F.broadcast(where), "virtual_slot")
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            (F.col("first") + F.col("place")).cast("long").alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
            "virtual_slot",
        )
    )
