"""Work on ordered rows that never needs a whole group in one task.

Numbering the rows of a group, or comparing each row with the one before it, is
a window per group, and a window puts every group into one task.  Here the rows
are first cut into contiguous parts of the sorted order, whatever group they
belong to, so a group that holds a large share of all rows spreads over many
parts.  The window then runs inside each part.  What a part needs to know of its
neighbours is their last or first row, and a table with one row per part carries
that across the borders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellar.session import new_work_path

PART = "_part"


def ordered_parts(df: DataFrame, order: Sequence[Column | str], parts: int | None = None) -> DataFrame:
    """``df`` with ``_part``: contiguous parts of the rows in ``order``, numbered upwards.

    The parts are written to the work folder, since every later step has to see
    the same ones.  Adaptive execution sizes them unless ``parts`` is given.
    """
    spark = df.sparkSession
    spread = df.repartitionByRange(parts, *order) if parts else df.repartitionByRange(*order)
    path = new_work_path(spark, "ordered")
    spread.withColumn(PART, F.spark_partition_id()).write.parquet(path)
    return spark.read.schema(T.StructType([*df.schema.fields, T.StructField(PART, T.IntegerType())])).parquet(path)


def _edge_value(key: Sequence[str]) -> Column:
    """What the neighbouring part's ``_edge`` (group, row) tells a row of the same group, else null."""
    return F.when(F.struct(*key).eqNullSafe(F.col("_edge.group")), F.col("_edge.row"))


def with_neighbour(placed: DataFrame, key: Sequence[str], order: Sequence[str], name: str, ahead: bool = False) -> DataFrame:
    """Add ``name``: the ``order`` columns of the row before (or ``ahead``, after) in the same group, else null.

    ``placed`` comes from :func:`ordered_parts` by ``key`` and ``order``,
    ascending; rows may have been filtered since.
    """
    step, outermost = (F.lead, F.min) if ahead else (F.lag, F.max)
    near = placed.withColumn("_near", step(F.struct(*order)).over(Window.partitionBy(PART, *key).orderBy(*order)))
    edge = F.struct(F.struct(*key).alias("group"), F.struct(*order).alias("row"))
    edges = placed.groupBy(PART).agg(outermost(edge).alias("_own")).select(PART, step("_own").over(Window.orderBy(PART)).alias("_edge"))
    return near.join(F.broadcast(edges), PART).withColumn(name, F.coalesce("_near", _edge_value(key))).drop("_near", "_edge")


def numbered(placed: DataFrame, key: Sequence[str], order: Sequence[Column | str], name: str) -> DataFrame:
    """Add ``name``: the place of each row in its group, from 1.

    ``placed`` comes from :func:`ordered_parts` by ``key``, ascending, and
    ``order``, in any direction.
    """
    local = placed.withColumn("_place", F.row_number().over(Window.partitionBy(PART, *key).orderBy(*order)))
    last = local.groupBy(PART).agg(F.max(F.struct(F.struct(*key).alias("group"), F.col("_place").cast("long").alias("row"))).alias("_own"))
    # Rows of the part's last group up to the end of the part: all earlier parts that end with it hold nothing after it.
    so_far = F.sum("_own.row").over(Window.partitionBy("_own.group").orderBy(PART))
    counted = last.select(PART, F.struct(F.col("_own.group").alias("group"), so_far.alias("row")).alias("_own"))
    edges = counted.select(PART, F.lag("_own").over(Window.orderBy(PART)).alias("_edge"))
    place = F.col("_place") + F.coalesce(_edge_value(key), F.lit(0))
    return local.join(F.broadcast(edges), PART).withColumn(name, place).drop("_place", "_edge")


def with_latest(placed: DataFrame, key: Sequence[str], order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the latest ``value`` that is not null up to and including each row of its group, else null.

    ``placed`` comes from :func:`ordered_parts` by ``key`` and ``order``, ascending.
    """
    so_far = Window.partitionBy(PART, *key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = placed.withColumn("_latest", F.last(value, ignorenulls=True).over(so_far))
    end = F.struct(F.struct(*key).alias("group"), F.struct(*order).alias("at"), F.col("_latest").alias("row"))
    last = local.groupBy(PART).agg(F.max(end).alias("_own"))
    # A part may end with a group that has no value in it; then the one of the parts before counts.
    carried = F.last("_own.row", ignorenulls=True).over(Window.partitionBy("_own.group").orderBy(PART))
    told = last.select(PART, F.struct(F.col("_own.group").alias("group"), carried.alias("row")).alias("_own"))
    edges = told.select(PART, F.lag("_own").over(Window.orderBy(PART)).alias("_edge"))
    return local.join(F.broadcast(edges), PART).withColumn(name, F.coalesce("_latest", _edge_value(key))).drop("_latest", "_edge")
