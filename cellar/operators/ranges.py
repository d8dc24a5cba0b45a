"""Key ranges: placing keys in a table's ranges, choosing split points, layout.

A table's key space is cut by sorted split keys.  Range 0 holds keys below the
first split and range ``i`` the keys from split ``i`` up to split ``i + 1``,
compared as UTF-8 bytes (Spark's default string order).  The ``range_id`` of a
key is the number of splits ``<= key``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellar.schema import ROWKEY
from cellar.session import ensure_checkpoint_dir


def sorted_splits(splits: Sequence[str]) -> list[str]:
    """Split keys in UTF-8 byte order."""
    return sorted(splits, key=lambda s: s.encode("utf-8"))


def collect_splits(splits_df: DataFrame, column: str = "split_key") -> list[str]:
    """The split keys of a splits table, sorted.  They are table metadata: one row per key range."""
    keys = splits_df.where(F.col(column).isNotNull()).select(column).collect()
    return sorted_splits(r[0] for r in keys)


def range_id_column(key: Column, splits: Sequence[str]) -> Column:
    """The number of ``splits`` that are ``<= key``, as an int column.

    Built as a balanced tree of comparisons (a binary search), so a table with
    thousands of ranges costs a few comparisons per row and no join.
    """
    s = sorted_splits(splits)

    def count_le(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key >= F.lit(s[mid]), count_le(mid + 1, hi)).otherwise(count_le(lo, mid))

    return F.when(key.isNotNull(), count_le(0, len(s))).cast("int")


def range_bounds(splits: Sequence[str], start: str | None, stop: str | None) -> tuple[int, int]:
    """The range ids that can hold keys in ``[start, stop)``, for partition pruning."""
    s = [x.encode("utf-8") for x in sorted_splits(splits)]
    lo = 0 if start is None else sum(1 for x in s if x <= start.encode("utf-8"))
    hi = len(s) if stop is None else sum(1 for x in s if x < stop.encode("utf-8"))
    return lo, hi


def assign_key_ranges(df: DataFrame, splits: Sequence[str], key: str = ROWKEY) -> DataFrame:
    """``df`` with the ``range_id`` of its key."""
    return df.withColumn("range_id", range_id_column(F.col(key), splits))


def repartition_sorted(df: DataFrame, key: str = ROWKEY, n: int = 2) -> DataFrame:
    """At most ``n`` partitions, each a contiguous key range sorted by key.

    Range partitioning (not round-robin) makes the parts disjoint, so each
    written file covers its own key interval.
    """
    if n < 1:
        raise ValueError("the number of partitions must be positive")
    return df.repartitionByRange(n, F.col(key)).sortWithinPartitions(key)


def choose_split_points(keys: DataFrame, ranges: int = 5, key: str = ROWKEY, parts: int | None = None) -> DataFrame:
    """Split keys that cut the distinct keys into ``ranges`` nearly equal ranges.

    Exact: split ``i`` is the key at position ``floor(i * N / ranges)`` of the
    sorted distinct keys.  The keys are range-partitioned and checkpointed, the
    per-partition counts (one number per partition) give each partition's
    offset, and a window inside each partition numbers its keys.  No step puts
    all keys in one task.
    """
    spark = keys.sparkSession
    ensure_checkpoint_dir(spark)
    distinct = keys.where(F.col(key).isNotNull()).select(F.col(key).alias("k")).distinct()
    # Without a count, adaptive execution sizes the parts from the data.
    spread = distinct.repartitionByRange(parts, "k") if parts else distinct.repartitionByRange("k")
    placed = spread.select("k", F.spark_partition_id().alias("part")).checkpoint()
    counts = sorted((r["part"], r["n"]) for r in placed.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect())
    total = sum(n for _, n in counts)
    offsets: dict[int, int] = {}
    run = 0
    for p, n in counts:
        offsets[p] = run
        run += n
    targets = sorted({(i * total) // ranges for i in range(1, ranges)} - {0}) if total else []
    if not targets:
        return spark.createDataFrame([], "split_no int, split_key string")
    # One offset per partition: a table bounded by the partition count, so it
    # is broadcast.
    offset_df = spark.createDataFrame(sorted(offsets.items()), "part int, offset long")
    position = F.row_number().over(Window.partitionBy("part").orderBy("k")) - 1 + F.col("offset")
    ranked = placed.join(F.broadcast(offset_df), "part").select("k", position.alias("pos")).where(F.col("pos").isin(targets))
    return ranked.select(
        (F.array_position(F.array(*[F.lit(t) for t in targets]), F.col("pos"))).cast("int").alias("split_no"),
        F.col("k").alias("split_key"),
    )


def rows_per_key_range(current: DataFrame, splits: Sequence[str]) -> DataFrame:
    """Per range (empty ones included): distinct keys, cells, smallest and largest key."""
    spark = current.sparkSession
    per = (
        assign_key_ranges(current, splits)
        .groupBy("range_id")
        .agg(
            F.count_distinct(ROWKEY).alias("keys"),
            F.count(F.lit(1)).alias("cells"),
            F.min(ROWKEY).alias("min_key"),
            F.max(ROWKEY).alias("max_key"),
        )
    )
    all_ranges = spark.range(len(splits) + 1).select(F.col("id").cast("int").alias("range_id"))
    return all_ranges.join(F.broadcast(per), "range_id", "left").select(
        "range_id",
        F.coalesce("keys", F.lit(0)).alias("keys"),
        F.coalesce("cells", F.lit(0)).alias("cells"),
        "min_key",
        "max_key",
    )
