"""Cells: reshaping rows into cells, resolving versions and reading them back.

A table stores cell *versions*; several loads may have written the same
``(rowkey, family, qualifier)``.  Its contents are the current cells: per cell
the version with the latest ``ts``, a tie going to the greater value (UTF-8
byte order).  Exact repeats are the same version.  Resolution is a ``max`` of
``struct(ts, value)`` per cell, which Spark aggregates partially in every task
before the shuffle, so it needs no sort of all versions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.functions.text import as_text, utf8_bytes
from cellar.functions.time import to_column
from cellar.operators.sequences import numbered, ordered_parts, with_neighbour
from cellar.schema import (
    CELL_COLUMNS,
    CELL_KEY,
    CELL_SCHEMA,
    DEFAULT_FAMILY,
    FAMILY,
    QUALIFIER,
    ROWKEY,
    TS,
    VALUE,
    utf8_sorted,
)

NULL_POLICIES = ("empty", "skip")


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _free_name(base: str, taken: Sequence[str]) -> str:
    name = base
    while name in taken:
        name = "_" + name
    return name


def apply_null_policy(cells: DataFrame, policy: str) -> DataFrame:
    """``empty`` writes a null as an empty cell; ``skip`` writes no cell for it."""
    if policy == "empty":
        return cells.withColumn(VALUE, F.coalesce(F.col(VALUE), F.lit("")))
    if policy == "skip":
        return cells.where(F.col(VALUE).isNotNull())
    raise ValueError(f"unknown null policy {policy!r}; expected one of {NULL_POLICIES}")


def rows_to_cells(
    df: DataFrame,
    key: str = ROWKEY,
    family: str = DEFAULT_FAMILY,
    load_ts: dt.datetime | Column | None = None,
    key_as_cell: bool = True,
    null_policy: str = "empty",
    ts_col: str | None = None,
) -> DataFrame:
    """One cell per row and column, qualifiers in name order.

    Every non-key column is rendered as text and becomes a qualifier of its own
    name.  With ``key_as_cell`` the key is stored as a cell too, under its
    column name.  ``load_ts`` stamps every cell; alternatively ``ts_col`` names
    a column holding each row's own time (it is not stored as a cell).  The
    unpivot is an ``Expand`` that stays in whole-stage code generation.
    """
    if null_policy not in NULL_POLICIES:
        raise ValueError(f"unknown null policy {null_policy!r}; expected one of {NULL_POLICIES}")
    if key not in df.columns:
        raise ValueError(f"the source has no key column {key!r}")
    spark = df.sparkSession
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    names = utf8_sorted([c for c in df.columns if c not in (key, ts_col)] + ([key] if key_as_cell else []))
    if not names:
        return spark.createDataFrame([], CELL_SCHEMA)
    if ts_col is not None:
        ts_value = _q(ts_col).cast("timestamp_ntz")
    elif load_ts is None:
        ts_value = F.lit(None).cast("timestamp_ntz")
    else:
        ts_value = to_column(load_ts).cast("timestamp_ntz")
    # The unpivoted columns keep their own names, so the Expand emits each
    # qualifier as a literal; the key, time and output columns take temporary
    # names that no source column uses.
    key_id, ts_id, q_id, v_id = (_free_name(base, names) for base in ("__rowkey", "__ts", "__qualifier", "__value"))
    texts = df.select(
        as_text(_q(key), types[key]).alias(key_id),
        ts_value.alias(ts_id),
        *[as_text(_q(c), types[c]).alias(c) for c in names],
    )
    long = texts.unpivot([key_id, ts_id], [_q(c) for c in names], q_id, v_id)
    cells = long.select(
        F.col(key_id).alias(ROWKEY),
        F.lit(family).alias(FAMILY),
        F.col(q_id).alias(QUALIFIER),
        F.col(v_id).alias(VALUE),
        F.col(ts_id).alias(TS),
    )
    return apply_null_policy(cells, null_policy)


def current_cells(versions: DataFrame) -> DataFrame:
    """The newest version of each cell: latest ``ts``, then greatest value."""
    best = versions.groupBy(*CELL_KEY).agg(F.max(F.struct(TS, VALUE)).alias("_best"))
    return best.select(ROWKEY, FAMILY, QUALIFIER, F.col("_best").getField(VALUE).alias(VALUE), F.col("_best").getField(TS).alias(TS))


def cells_to_rows(versions: DataFrame, qualifiers: Sequence[str], family: str = DEFAULT_FAMILY) -> DataFrame:
    """One record per key of ``family``, one column per qualifier.

    Version resolution and the pivot share one aggregation grouped by key:
    each qualifier column is the greatest ``struct(ts, value)`` among that
    qualifier's versions.  Keys are kept when they have any cell of the family,
    even if none of ``qualifiers``; absent cells are null.
    """
    q = F.col(QUALIFIER)
    aggs = [F.max(F.when(q == name, F.struct(TS, VALUE))).getField(VALUE).alias(name) for name in qualifiers]
    return versions.where(F.col(FAMILY) == family).groupBy(ROWKEY).agg(*aggs)


def scan_time_range(cells: DataFrame, start, stop) -> DataFrame:
    """Versions written in ``start <= ts < stop``."""
    ts = F.col(TS)
    return cells.where((ts >= to_column(start)) & (ts < to_column(stop)))


def snapshot_as_of(versions: DataFrame, as_of) -> DataFrame:
    """The table as it was at ``as_of``: current cells among versions with ``ts <= as_of``."""
    return current_cells(versions.where(F.col(TS) <= to_column(as_of)))


def cell_version_history(versions: DataFrame, parts: int | None = None) -> DataFrame:
    """Every distinct version of each cell, newest first, numbered from 1.

    The versions are numbered in contiguous parts of their sorted order, so a
    cell that was rewritten very often spreads over many tasks.
    """
    newest_first = [F.col(TS).desc(), F.col(VALUE).desc()]
    placed = ordered_parts(versions.select(*CELL_COLUMNS).distinct(), [*CELL_KEY, *newest_first], parts)
    return numbered(placed, CELL_KEY, newest_first, "version").select(*CELL_KEY, F.col("version").cast("int").alias("version"), VALUE, TS)


def cell_value_periods(versions: DataFrame, parts: int | None = None) -> DataFrame:
    """Each cell's history as periods of one value: ``value``, ``valid_from``, ``valid_to``.

    Of versions with the same time the greatest value counts.  Neighbouring
    times with equal values are one period, which ends when the next begins;
    the last one has no end.  A value that returns starts a new period.  A cell
    with very many versions spreads over many tasks.
    """
    written = versions.groupBy(*CELL_KEY, TS).agg(F.max(VALUE).alias(VALUE))
    placed = ordered_parts(written, [*CELL_KEY, TS], parts)
    compared = with_neighbour(placed, CELL_KEY, [TS, VALUE], "_before")
    starts = compared.where(~F.col(f"_before.{VALUE}").eqNullSafe(F.col(VALUE)) | F.col("_before").isNull())
    return with_neighbour(starts, CELL_KEY, [TS], "_next", ahead=True).select(
        *CELL_KEY, VALUE, F.col(TS).alias("valid_from"), F.col(f"_next.{TS}").alias("valid_to")
    )


def encode_cells(cells: DataFrame) -> DataFrame:
    """Key, family, qualifier and value as UTF-8 bytes; ``ts`` unchanged."""
    return cells.select(
        utf8_bytes(F.col(ROWKEY)).alias(ROWKEY),
        utf8_bytes(F.col(FAMILY)).alias(FAMILY),
        utf8_bytes(F.col(QUALIFIER)).alias(QUALIFIER),
        utf8_bytes(F.col(VALUE)).alias(VALUE),
        F.col(TS),
    )


def key_range(cells: DataFrame, start: str | None, stop: str | None) -> DataFrame:
    """Rows with ``start <= rowkey < stop`` by UTF-8 bytes; either bound may be open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(ROWKEY) >= F.lit(start))
    if stop is not None:
        cond = cond & (F.col(ROWKEY) < F.lit(stop))
    return cells.where(cond)


def key_prefix(cells: DataFrame, prefix: str) -> DataFrame:
    """Rows whose key begins with ``prefix``, byte for byte (pushed to Parquet)."""
    return cells.where(F.col(ROWKEY).startswith(prefix))


def rows_changed_since(current: DataFrame, since) -> DataFrame:
    """Keys with a current cell at or after ``since``: how many, and the latest time."""
    return (
        current.where(F.col(TS) >= to_column(since))
        .groupBy(ROWKEY)
        .agg(F.count(F.lit(1)).alias("changed_cells"), F.max(TS).alias("last_ts"))
    )
