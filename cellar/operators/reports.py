"""Reports over a table or a feed: coverage, skew, blank rows, load stamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellar.functions.time import day_stamp, month_stamp
from cellar.operators.sequences import ordered_parts, with_neighbour
from cellar.schema import CELL_COLUMNS, CELL_KEY, DEFAULT_FAMILY, FAMILY, QUALIFIER, ROWKEY, TS, VALUE


def _ranked(df: DataFrame, order, n: int) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` (a distributed top-k), numbered from 1."""
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)


def qualifier_coverage(current: DataFrame) -> DataFrame:
    """Per (family, qualifier): keys having it, empty values, distinct values."""
    v = F.col(VALUE)
    return current.groupBy(FAMILY, QUALIFIER).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(v == "").alias("empty_values"),
        F.count_distinct(v).alias("distinct_values"),
    )


def hot_row_keys(versions: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` keys with the most stored versions, with their current cell counts.

    Versions are first counted per cell (partial aggregation absorbs a hot
    key), then per key; the top ``n`` is a distributed top-k.
    """
    per_cell = versions.groupBy(*CELL_KEY).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_cell.groupBy(ROWKEY).agg(F.sum("_n").alias("stored_rows"), F.count(F.lit(1)).alias("current_cells"))
    return _ranked(per_key, [F.col("stored_rows").desc(), F.col(ROWKEY).asc()], n)


def blank_rows(current: DataFrame, family: str = DEFAULT_FAMILY, key_qualifier: str = ROWKEY) -> DataFrame:
    """Keys of ``family`` whose cells, the key cell aside, are all empty or absent."""
    q, v = F.col(QUALIFIER), F.col(VALUE)
    return (
        current.where(F.col(FAMILY) == family)
        .groupBy(ROWKEY)
        .agg(
            F.max(q == key_qualifier).alias("has_key_cell"),
            F.count_if((q != key_qualifier) & (v == "")).alias("empty_cells"),
            F.count_if((q != key_qualifier) & (v != "")).alias("_filled"),
        )
        .where(F.col("_filled") == 0)
        .select(ROWKEY, "has_key_cell", "empty_cells")
    )


def with_date_stamps(df: DataFrame, ts: str = TS) -> DataFrame:
    """``df`` with ``day_stamp`` (``yyyyMMdd``) and ``month_stamp`` (``yyyyMM``) of ``ts``."""
    return df.withColumn("day_stamp", day_stamp(F.col(ts))).withColumn("month_stamp", month_stamp(F.col(ts)))


def date_stamps(versions: DataFrame) -> DataFrame:
    """Per load time: its day and month stamps and the number of stored versions."""
    per_ts = versions.groupBy(TS).agg(F.count(F.lit(1)).alias("cells"))
    return with_date_stamps(per_ts).select(TS, "day_stamp", "month_stamp", "cells")


def load_churn(versions: DataFrame, parts: int | None = None) -> DataFrame:
    """Per load time: how many of its versions created, changed or merely rewrote a cell.

    Exact repeats count once.  Each version is compared with the version
    before it of the same cell (ordered by ``ts``, then value): none before
    means a new cell, an equal value an unchanged rewrite, otherwise a change.
    A cell that was rewritten very often spreads over many tasks.
    """
    placed = ordered_parts(versions.select(*CELL_COLUMNS).distinct(), [*CELL_KEY, TS, VALUE], parts)
    kinds = with_neighbour(placed, CELL_KEY, [TS, VALUE], "_before").select(
        ROWKEY,
        TS,
        F.when(F.col("_before").isNull(), F.lit("new"))
        .when(F.col(f"_before.{VALUE}").eqNullSafe(F.col(VALUE)), F.lit("same"))
        .otherwise(F.lit("changed"))
        .alias("_kind"),
    )
    return kinds.groupBy(TS).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("_kind") == "new").alias("new_cells"),
        F.count_if(F.col("_kind") == "changed").alias("changed_cells"),
        F.count_if(F.col("_kind") == "same").alias("unchanged_cells"),
        F.count_distinct(ROWKEY).alias("keys"),
    )


def hot_values(df: DataFrame, column: str, key: str = ROWKEY, n: int = 10) -> DataFrame:
    """The ``n`` values of ``column`` holding the most rows, their share and distinct keys.

    ``share`` divides by all rows of ``df``, null values included; that total
    is a single count.  Per value the distinct keys are counted in two
    aggregation steps, each with a partial phase, so a value holding a tenth of
    all rows is collapsed before it is shuffled.
    """
    total = df.count()
    per_key = df.where(F.col(column).isNotNull()).groupBy(column, key).agg(F.count(F.lit(1)).alias("_n"))
    per_value = per_key.groupBy(column).agg(
        F.sum("_n").alias("rows"), F.count(F.col(key)).alias("distinct_keys")
    )
    share = (F.col("rows") / F.lit(total)).cast("double") if total else F.lit(None).cast("double")
    ranked = _ranked(per_value, [F.col("rows").desc(), F.col(column).asc()], n)
    return ranked.select("rank", column, "rows", share.alias("share"), "distinct_keys")
