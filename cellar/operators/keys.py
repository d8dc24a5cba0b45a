"""Row key checks, deduplication and key-level reports.

All of these are aggregations with a map-side (partial) phase, so a key that
holds a large share of the rows is collapsed in the tasks that read it before
anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellar.functions.keys import composite_key, first_null_name, separator_count
from cellar.functions.text import as_text
from cellar.schema import KEY_PARTS, KEY_SEPARATOR, ROWKEY, utf8_sorted

_BLANK = "^[ \\t\\r\\n]*\\z"


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def composite_row_key(df: DataFrame, parts: Sequence[str] = KEY_PARTS, sep: str = KEY_SEPARATOR, key: str = ROWKEY) -> DataFrame:
    """``df`` with ``key`` set to its ``parts`` joined by ``sep``, exactly as stored.

    A null part makes the key null; nothing is trimmed, changed or escaped.
    """
    return df.withColumn(key, composite_key(parts, sep))


def check_row_keys(df: DataFrame, key: str = ROWKEY) -> DataFrame:
    """One row: ``total_rows``, ``null_keys``, ``empty_keys`` and ``valid_keys``.

    Empty means the zero-length string; white space is a usable key.
    """
    k = _q(key)
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(k.isNull()).alias("null_keys"),
        F.count_if(k == "").alias("empty_keys"),
        F.count_if(k != "").alias("valid_keys"),
    )


def quarantine_bad_keys(feed: DataFrame, parts: Sequence[str] = KEY_PARTS) -> DataFrame:
    """Feed rows with a null key part, with ``missing_part`` naming the first one.

    Empty or blank parts make a (strange but) usable key and are not set aside.
    """
    missing = first_null_name(parts)
    return feed.where(missing.isNotNull()).withColumn("missing_part", missing)


def dedup_by_row_key(df: DataFrame, key: str = ROWKEY, order_by: Sequence[str] = ()) -> DataFrame:
    """One row per non-null ``key``, the survivor chosen deterministically.

    The survivor is the first row when ordered by ``order_by`` and then by the
    other columns in name order, each compared as text by UTF-8 bytes,
    ascending, nulls last.  Rows that tie on all of these are identical, so the
    result does not depend on input order or partitioning.

    This is a ``min`` over a struct of the ordering fields, grouped by key: the
    partial aggregate keeps one candidate per key in each task, so a key that
    holds a third of all rows never lands whole on one reducer.
    """
    others = [c for c in df.columns if c != key]
    ordering = list(order_by) + [c for c in utf8_sorted(others) if c not in order_by]
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    fields: list[Column] = []
    slot: dict[str, str] = {}
    for i, c in enumerate(ordering):
        fields.append(_q(c).isNull().alias(f"n{i}"))
        fields.append(as_text(_q(c), types[c]).alias(f"v{i}"))
        if isinstance(types[c], T.StringType):
            slot[c] = f"v{i}"
    keyed = df.where(_q(key).isNotNull()).groupBy(_q(key).alias(key))
    if len(slot) < len(others):
        # Values of other types are carried beside the ordering fields, not compared: maps have no order.
        best = keyed.agg(F.min_by(F.struct(*[_q(c) for c in others]), F.struct(*fields)).alias("_best"))
        return best.select(_q(key), *[F.col("_best").getField(c).alias(c) for c in others])
    if not others:
        return keyed.agg(F.count(F.lit(1)).alias("_n")).select(_q(key))
    # A string column's ordering field is its value, so nothing travels twice.
    best = keyed.agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(_q(key), *[F.col("_best").getField(slot[c]).alias(c) for c in others])


def duplicate_key_report(df: DataFrame, key: str = ROWKEY) -> DataFrame:
    """Keys that arrive more than once, and the columns whose values disagree.

    ``rows`` counts repeats, ``distinct_rows`` counts distinct full rows (nulls
    equal) and ``differing_columns`` lists, by name, the columns holding more
    than one distinct value among the key's rows, a null counting as a value.
    """
    others = [c for c in df.columns if c != key]
    distinct = df.where(_q(key).isNotNull()).groupBy(*[_q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    aggs = [F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")]
    for i, c in enumerate(others):
        aggs += [
            F.min(_q(c)).alias(f"_min{i}"),
            F.max(_q(c)).alias(f"_max{i}"),
            F.max(_q(c).isNull()).alias(f"_null{i}"),
            F.max(_q(c).isNotNull()).alias(f"_some{i}"),
        ]
    grouped = distinct.groupBy(_q(key)).agg(*aggs).where(F.col("rows") > 1)
    index = {c: i for i, c in enumerate(others)}
    flags = []
    for c in utf8_sorted(others):
        i = index[c]
        differs = F.coalesce(F.col(f"_min{i}") != F.col(f"_max{i}"), F.lit(False)) | (
            F.col(f"_null{i}") & F.col(f"_some{i}")
        )
        flags.append(F.when(differs, F.lit(c)))
    return grouped.select(
        _q(key),
        "rows",
        "distinct_rows",
        F.filter(F.array(*flags), lambda x: x.isNotNull()).alias("differing_columns"),
    )


def ambiguous_row_keys(keyed: DataFrame, key: str = ROWKEY, parts: Sequence[str] = KEY_PARTS) -> DataFrame:
    """Keys with more separators than parts allow, and how many part tuples make each."""
    pipes = separator_count(_q(key), KEY_SEPARATOR)
    tuples = (
        keyed.where(_q(key).isNotNull() & (pipes > len(parts) - 1))
        .groupBy(_q(key), *[_q(p) for p in parts])
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return tuples.groupBy(_q(key)).agg(F.count(F.lit(1)).alias("part_tuples")).select(
        _q(key), separator_count(_q(key), KEY_SEPARATOR).alias("pipes"), "part_tuples"
    )


def superseded_rows(df: DataFrame, time_col: str, key: str = ROWKEY) -> DataFrame:
    """Rows whose ``time_col`` is older than the newest ``time_col`` of their key.

    The newest time per key is an aggregation with a partial phase, joined back
    to the rows; a key holding a large share of the rows makes that join
    skewed, which adaptive execution splits (or broadcasts the per-key side
    when it is measured small).  Rows with a null key or time are not judged.
    """
    judged = df.where(_q(key).isNotNull() & _q(time_col).isNotNull())
    newest = judged.groupBy(_q(key).alias(key)).agg(F.max(_q(time_col)).alias("newest"))
    return judged.join(newest, key).where(_q(time_col) < F.col("newest"))


def source_row_count(df: DataFrame) -> DataFrame:
    """One row with ``source_rows``, every row counted."""
    return df.agg(F.count(F.lit(1)).alias("source_rows"))


def preview_order(df: DataFrame, key: str = ROWKEY) -> list[Column]:
    """Key ascending with null keys last, then the other columns by name."""
    others = utf8_sorted([c for c in df.columns if c != key])
    return [_q(key).asc_nulls_last()] + [_q(c).asc_nulls_last() for c in others]


def preview_rows(df: DataFrame, key: str = ROWKEY, n: int = 10) -> DataFrame:
    """The first ``n`` rows by key, numbered from 1 in ``rank``.

    ``orderBy`` followed by ``limit`` plans as a distributed top-k: each task
    keeps its own first ``n`` rows and only those are merged.
    """
    order = preview_order(df, key)
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *[_q(c) for c in df.columns])


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, blanks, distinct values and the longest value.

    Blanks are non-null values that are empty or only spaces, tabs or line
    breaks.  Distinct values compare exactly.  Length is in code points.  The
    table is unpivoted to ``(column_name, value)`` in one pass, so every column
    is profiled by a single aggregation.
    """
    cols = df.columns
    texts = df.select([as_text(_q(f.name), f.dataType).alias(f.name) for f in df.schema.fields])
    long = texts.unpivot([], [_q(c) for c in cols], "column_name", "value")
    v = F.col("value")
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(v.rlike(_BLANK)).alias("blanks"),
        F.count_distinct(v).alias("distinct_values"),
        F.max(F.length(v)).cast("int").alias("max_length"),
    )
