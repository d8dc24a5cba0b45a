"""Retention: which rows a purge deletes, and the purge itself.

A purge removes a *whole row* as soon as one of its current cells is older than
the cutoff, newer cells included; it is not a per-cell age limit.  Only current
cells are judged: an old version that a later load overwrote does not condemn
its row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.functions.time import retention_cutoff, to_column
from cellar.operators.cells import current_cells
from cellar.schema import CELL_KEY, CELL_COLUMNS, ROWKEY, TS


def validate_days(days) -> int:
    """A purge needs a whole, non-negative number of days."""
    if days is None or isinstance(days, bool) or not isinstance(days, int):
        raise ValueError(f"purge days must be a non-negative integer, got {days!r}")
    if days < 0:
        raise ValueError(f"purge days must be a non-negative integer, got {days!r}")
    return days


def expired_row_keys(versions: DataFrame, cutoff) -> DataFrame:
    """Keys with at least one current cell whose ``ts`` is strictly before ``cutoff``.

    A cell's current ``ts`` is the greatest ``ts`` among its versions, so only
    that maximum is needed (the values are never read).  Both aggregations have
    a partial phase; after the first one a key has at most one row per cell.
    """
    newest = versions.groupBy(*CELL_KEY).agg(F.max(TS).alias("_ts"))
    return newest.where(F.col("_ts") < to_column(cutoff)).select(ROWKEY).distinct()


def purge_expired_rows(versions: DataFrame, cutoff) -> DataFrame:
    """Current cells of every key that :func:`expired_row_keys` does not return.

    The expired keys come from :func:`expired_row_keys` (a hash aggregate of
    ``max(ts)`` per cell that never reads the values), and a left anti join
    drops their rows from the current cells.  Unlike a window per key, the
    join never needs a whole key in one task: adaptive execution broadcasts
    the key set when it is small and otherwise splits the partitions of a
    very wide row.
    """
    return current_cells(versions).join(expired_row_keys(versions, cutoff), ROWKEY, "left_anti").select(*CELL_COLUMNS)


def purge_dry_run(versions: DataFrame, as_of, days_list: Sequence[int]) -> DataFrame:
    """What purges of several lengths would remove, in one pass over the table.

    Per key, the oldest current ``ts`` and the number of current cells; a key
    expires under a cutoff exactly when its oldest current cell is before it.
    One aggregate then counts, for every length at once, the keys and cells
    removed and kept, and the result is unpivoted to one row per length.
    """
    for d in days_list:
        validate_days(d)
    per_key = current_cells(versions).groupBy(ROWKEY).agg(F.min(TS).alias("_oldest"), F.count(F.lit(1)).alias("_cells"))
    aggs = []
    for i, d in enumerate(days_list):
        expired = F.col("_oldest") < retention_cutoff(as_of, F.lit(d))
        aggs += [
            F.count_if(expired).alias(f"ek{i}"),
            F.coalesce(F.sum(F.when(expired, F.col("_cells"))), F.lit(0)).alias(f"pc{i}"),
            F.count_if(~expired).alias(f"kk{i}"),
            F.coalesce(F.sum(F.when(~expired, F.col("_cells"))), F.lit(0)).alias(f"kc{i}"),
        ]
    totals = per_key.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(d).cast("int").alias("days"),
                retention_cutoff(as_of, F.lit(d)).alias("cutoff"),
                F.col(f"ek{i}").cast("long").alias("expired_keys"),
                F.col(f"pc{i}").cast("long").alias("purged_cells"),
                F.col(f"kk{i}").cast("long").alias("kept_keys"),
                F.col(f"kc{i}").cast("long").alias("kept_cells"),
            )
            for i, d in enumerate(days_list)
        ]
    )
    return totals.select(F.inline(rows))
