"""Load modes as DataFrame transformations of cell versions.

These state what a table contains after a load, without writing anything:
``CellTable`` and ``run_load`` persist the same results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.functions.time import retention_cutoff
from cellar.operators.cells import current_cells
from cellar.operators.retention import purge_expired_rows, validate_days
from cellar.schema import CELL_COLUMNS


def load_append(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Current cells after adding ``incoming`` versions: an upsert per cell."""
    return current_cells(existing.select(*CELL_COLUMNS).unionByName(incoming.select(*CELL_COLUMNS)))


def load_truncate(incoming: DataFrame) -> DataFrame:
    """Current cells after replacing the table with ``incoming``."""
    return current_cells(incoming.select(*CELL_COLUMNS))


def load_purge(existing: DataFrame, incoming: DataFrame, as_of, days: int) -> DataFrame:
    """Current cells after purging rows older than the cutoff, then upserting ``incoming``.

    A purged key that is loaded again has only its new cells.
    """
    cutoff = retention_cutoff(as_of, F.lit(validate_days(days)))
    kept = purge_expired_rows(existing, cutoff)
    return current_cells(kept.unionByName(incoming.select(*CELL_COLUMNS)))
