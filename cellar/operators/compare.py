"""Comparing a load source with a table: new keys, stale keys, changes, reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.operators.cells import cells_to_rows
from cellar.operators.sequences import ordered_parts, with_latest
from cellar.schema import DEFAULT_FAMILY, FAMILY, QUALIFIER, ROWKEY, TS, VALUE


def _keys(df: DataFrame, key: str = ROWKEY) -> DataFrame:
    return df.where(F.col(key).isNotNull()).select(F.col(key).alias(ROWKEY)).distinct()


def new_keys(source: DataFrame, table_versions: DataFrame, key: str = ROWKEY) -> DataFrame:
    """Distinct non-null source keys that the table holds no cell for."""
    return _keys(source, key).join(_keys(table_versions), ROWKEY, "left_anti")


def stale_keys(table_versions: DataFrame, source: DataFrame, key: str = ROWKEY) -> DataFrame:
    """Table keys that the source no longer carries: the rows a replace drops."""
    return _keys(table_versions).join(_keys(source, key), ROWKEY, "left_anti")


def change_set(incoming: DataFrame, current: DataFrame, family: str = DEFAULT_FAMILY) -> DataFrame:
    """Per incoming cell: the stored value of the family, the new one and the kind of change."""
    stored = current.where(F.col(FAMILY) == family).select(ROWKEY, QUALIFIER, F.col(VALUE).alias("old_value"))
    new = incoming.where(F.col(FAMILY) == family).select(ROWKEY, QUALIFIER, F.col(VALUE).alias("new_value"))
    change = (
        F.when(F.col("old_value").isNull(), F.lit("insert"))
        .when(F.col("old_value") == F.col("new_value"), F.lit("same"))
        .otherwise(F.lit("update"))
    )
    return new.join(stored, [ROWKEY, QUALIFIER], "left").select(
        ROWKEY, QUALIFIER, "old_value", "new_value", change.alias("change")
    )


def reconcile(source_rows: DataFrame, stored_rows: DataFrame, qualifiers: Sequence[str], key: str = ROWKEY) -> DataFrame:
    """Every (key, qualifier) whose stored value differs from the source value.

    A null source value counts as the empty string (the bulk method writes it
    so); a stored value is null when the cell is missing.  Whole rows are joined
    by key, and only the values that differ become rows.
    """
    wanted = [F.coalesce(F.col(f"`{q}`").cast("string"), F.lit("")).alias(f"v{i}") for i, q in enumerate(qualifiers)]
    held = [F.col(f"`{q}`").alias(f"v{i}") for i, q in enumerate(qualifiers)]
    joined = source_rows.select(F.col(key).alias(ROWKEY), F.struct(*wanted).alias("source")).join(
        stored_rows.select(ROWKEY, F.struct(*held).alias("stored")), ROWKEY, "left"
    )
    values = F.array(
        *[
            F.struct(F.lit(q).alias(QUALIFIER), F.col(f"source.v{i}").alias("source_value"), F.col(f"stored.v{i}").alias("stored_value"))
            for i, q in enumerate(qualifiers)
        ]
    )
    return joined.select(ROWKEY, F.inline(F.filter(values, lambda v: ~v["stored_value"].eqNullSafe(v["source_value"]))))


def stored_before(moments: DataFrame, versions: DataFrame, parts: int | None = None) -> DataFrame:
    """What a cell held just before given moments: (rowkey, moment, value, ts), each (rowkey, moment) once.

    ``moments`` has ``rowkey`` and ``moment``; ``versions`` are those of one
    cell per row key.  The latest version with ``ts`` before the moment counts,
    of tied ones the greatest value; without one, value and ts are null.
    Moments and versions are merged in time order and the latest version is
    carried along, so neither a key with very many versions nor one with very
    many moments needs to fit into a task.
    """
    written = versions.groupBy(ROWKEY, TS).agg(F.max(VALUE).alias(VALUE))
    seen = written.select(ROWKEY, F.col(TS).alias("moment"), F.lit(1).alias("_kind"), F.struct(VALUE, TS).alias("_seen"))
    asked = moments.where(F.col(ROWKEY).isNotNull() & F.col("moment").isNotNull()).select(ROWKEY, "moment").distinct()
    # At one time, moments come first: a version written then is not before them.
    both = asked.select("*", F.lit(0).alias("_kind"), F.lit(None).cast(seen.schema["_seen"].dataType).alias("_seen")).unionByName(seen)
    order = ["moment", "_kind"]
    held = with_latest(ordered_parts(both, [ROWKEY, *order], parts), [ROWKEY], order, "_seen", "_held")
    return held.where("_kind = 0").select(ROWKEY, "moment", F.col(f"_held.{VALUE}").alias(VALUE), F.col(f"_held.{TS}").alias(TS))


def records_of(keys: DataFrame, versions: DataFrame, qualifiers: Sequence[str], family: str = DEFAULT_FAMILY) -> DataFrame:
    """One row per distinct key of ``keys``: ``found`` and the record that the table holds, else nulls.

    Versions of other keys are dropped before any is resolved; where that pays,
    Spark filters them by a Bloom filter of the keys while it reads.
    """
    wanted = _keys(keys)
    held = cells_to_rows(versions.join(wanted, ROWKEY, "left_semi"), qualifiers, family).withColumn("found", F.lit(True))
    return wanted.join(held, ROWKEY, "left").select(ROWKEY, F.coalesce("found", F.lit(False)).alias("found"), *[F.col(f"`{q}`") for q in qualifiers])
