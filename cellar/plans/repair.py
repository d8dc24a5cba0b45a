"""Repairs of a stored table: taking a load back, deleting rows, changing keys.

Each repair writes the new contents beside the old ones and publishes them with
one rename, so the table reads as before until the repair is complete, and
still does if it fails.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.functions.time import to_column
from cellar.operators.cells import current_cells
from cellar.operators.ranges import range_id_column
from cellar.schema import CELL_COLUMNS, CELL_KEY, QUALIFIER, RANGE_ID, ROWKEY, TS, VALUE
from cellar.session import new_work_path
from cellar.sinks.table import CellTable

log = logging.getLogger("cellar.repair")


def _range_ids(keyed: DataFrame) -> list[int]:
    """The key ranges that occur: as many numbers as the table has ranges, at most."""
    return [r[0] for r in keyed.select(RANGE_ID).distinct().collect()]


def latest_load(versions: DataFrame, before: dt.datetime) -> dt.datetime | None:
    """Time of the last load strictly before an instant."""
    return versions.where(F.col(TS) < to_column(before)).agg(F.max(TS)).first()[0]


def undo_load(table: CellTable, load_ts: dt.datetime) -> str | None:
    """Take the load with this time out of the table; the new generation, or None if it has no such load.

    Values that the load overwrote show again, with their own times, and cells
    that only it wrote are gone.  All other loads stay.  Only key ranges that
    hold the load are rewritten.  What a truncate or purge removed before the
    load wrote is not brought back.
    """
    versions = table.versions()
    loaded = F.col(TS) == to_column(load_ts)
    touched = _range_ids(versions.where(loaded))
    if not touched:
        return None
    log.info("undoing the load of %s in %d key ranges", load_ts, len(touched))
    return table.replace_ranges(versions.where(F.col(RANGE_ID).isin(touched) & ~loaded), touched)


def delete_rows(table: CellTable, keys: DataFrame) -> str | None:
    """Delete all cells of the row keys in ``keys`` (column ``rowkey``); None if there are none to delete.

    Only key ranges that hold such a row are rewritten; other rows keep all
    their versions.  Null keys and keys that the table lacks are ignored.
    """
    path = new_work_path(table.spark, "deleted-keys")
    keys.where(F.col(ROWKEY).isNotNull()).select(ROWKEY).distinct().write.parquet(path)
    doomed = table.spark.read.schema("rowkey string").parquet(path)
    touched = _range_ids(doomed.select(range_id_column(F.col(ROWKEY), table.splits()).alias(RANGE_ID)))
    if not touched:
        return None
    log.info("deleting rows in %d key ranges", len(touched))
    kept = table.versions().where(F.col(RANGE_ID).isin(touched)).join(doomed, ROWKEY, "left_anti")
    return table.replace_ranges(kept, touched)


def keys_holding(current: DataFrame, qualifier: str, values: DataFrame) -> DataFrame:
    """Row keys with a current cell of ``qualifier``, in any family, whose value is in the first column of ``values``."""
    wanted = values.select(F.col(values.columns[0]).alias(VALUE)).distinct()
    return current.where(F.col(QUALIFIER) == qualifier).join(wanted, VALUE, "left_semi").select(ROWKEY).distinct()


def rekey_table(table: CellTable, clean: Callable[[Column], Column]) -> str | None:
    """Move every cell to the key that ``clean`` makes of its own; None if all keys are clean.

    Cells that store the key itself, those of qualifier ``rowkey``, follow.
    Rows whose keys become equal are merged: of each cell the newest version
    counts, as in any table.  The table is written anew in its key ranges.
    """
    versions = table.versions().withColumn("_clean", clean(F.col(ROWKEY)))
    is_key = F.col(QUALIFIER) == ROWKEY
    unclean = (F.col(ROWKEY) != F.col("_clean")) | (is_key & (F.col(VALUE) != F.col("_clean")))
    if versions.where(unclean).isEmpty():
        return None
    moved = versions.select(
        F.col("_clean").alias(ROWKEY), "family", QUALIFIER, F.when(is_key, F.col("_clean")).otherwise(F.col(VALUE)).alias(VALUE), TS
    )
    return table.replace(current_cells(moved).select(*CELL_COLUMNS), unique=True)


def sync_table(table: CellTable, cells: DataFrame) -> str | None:
    """Make the table hold exactly ``cells``; None if it does already.

    Cells that are stored with the same value keep their write time, all others
    take the ``ts`` of ``cells``, and stored cells that are not in ``cells`` go.
    Only key ranges with a difference are written.
    """
    stored = current_cells(table.versions()).select(*CELL_KEY, F.col(VALUE).alias("_value"), F.col(TS).alias("_ts"))
    incoming = cells.select(*CELL_COLUMNS).withColumn("_new", F.lit(True))
    path = new_work_path(table.spark, "synced")
    # Compared once, since the ranges to write are only known when all cells have been.
    same = F.col(VALUE).eqNullSafe(F.col("_value")) & F.col("_ts").isNotNull()
    both = incoming.join(stored, CELL_KEY, "full").select(
        *CELL_KEY, VALUE, F.when(same, F.col("_ts")).otherwise(F.col(TS)).alias(TS), F.coalesce("_new", F.lit(False)).alias("kept"), (~same | F.col("_new").isNull()).alias("differs"),
        range_id_column(F.col(ROWKEY), table.splits()).alias(RANGE_ID),
    )
    both.write.parquet(path)
    compared = table.spark.read.schema(both.schema).parquet(path)
    touched = _range_ids(compared.where("differs"))
    if not touched:
        return None
    log.info("writing %d key ranges that differ", len(touched))
    return table.replace_ranges(compared.where(F.col(RANGE_ID).isin(touched) & F.col("kept")).select(*CELL_COLUMNS), touched)
