"""Sinks by name: a sorted cell export, and the row method's keyed-row write."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from cellar.operators.ranges import sorted_splits
from cellar.plans.load import LoadOptions, LoadReport, run_load
from cellar.schema import DEFAULT_FAMILY, ROWKEY
from cellar.sinks.table import CellTable


def bulk_write_cells(cells: DataFrame, path: str, splits: Sequence[str] = (), n: int | None = None, spread: bool = True) -> DataFrame:
    """Write cells as a sorted, range-partitioned export at ``path`` and read it back.

    An export that is already there is replaced once the new one is complete,
    and stays as it is if the write fails.  Its key ranges cannot change.
    ``spread=False`` when ``cells`` are already range-partitioned by key.
    """
    spark = cells.sparkSession
    export = CellTable.open(spark, path) if CellTable.exists(spark, path) else CellTable.create(spark, path, splits)
    if export.splits() != sorted_splits(splits):
        raise ValueError(f"the export at {path} has other key ranges")
    export.publish(export.stage(cells, n, spread), "base")
    return export.versions()


def write_keyed_rows(
    df: DataFrame,
    table: CellTable,
    key: str = ROWKEY,
    family: str = DEFAULT_FAMILY,
    n: int | None = None,
    load_ts: dt.datetime | None = None,
    mode: str = "append",
) -> LoadReport:
    """The row method: each row under its key, one cell per non-null column, no key cell."""
    return run_load(df, table, LoadOptions(mode=mode, method="rows", key=key, family=family, num_partitions=n, load_ts=load_ts))
