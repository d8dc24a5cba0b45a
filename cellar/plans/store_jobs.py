"""Jobs over a stored cell table: reading it back, scans, reports, retention
and maintenance.  The stored versions are read as a DataFrame; jobs that
rewrite the table adopt it as the first generation of a cell table (without
copying it) and publish the rewrite as a new generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.time import retention_cutoff
from cellar.operators import cells as cell_ops
from cellar.operators import ranges as range_ops
from cellar.operators import reports
from cellar.operators import retention
from cellar.schema import CELL_COLUMNS, QUALIFIERS
from cellar.session import new_work_path
from cellar.sinks.table import CellTable
from cellar.sources.tables import read_table

# Parameters of the standard retention jobs: the purge counts back from the
# end of the data's time span.
PURGE_AS_OF = dt.date(2024, 6, 30)
PURGE_DAYS = 30
DRY_RUN_DAYS = (0, 7, 30, 90)


def store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cell_store")


def store_splits(spark: SparkSession, tables_dir: str) -> list[str]:
    return range_ops.collect_splits(read_table(spark, tables_dir, "key_splits"))


def adopt_store(spark: SparkSession, tables_dir: str, name: str) -> CellTable:
    """A cell table whose first generation is the stored cell versions."""
    base = f"{tables_dir.rstrip('/')}/cell_store.parquet"
    return CellTable.create(spark, new_work_path(spark, name), store_splits(spark, tables_dir), base=base)


CURRENT_CELLS_SQL = """
SELECT rowkey, family, qualifier, arg_max(value, (ts, value)) AS value, max(ts) AS ts
FROM cell_store GROUP BY rowkey, family, qualifier
"""


def current_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest value of each cell: latest ts, ties to the greater value."""
    return cell_ops.current_cells(store(spark, tables_dir))


ENCODE_CELLS_SQL = """
SELECT encode(rowkey) AS rowkey, encode(family) AS family, encode(qualifier) AS qualifier, encode(value) AS value, ts
FROM cell_store
"""


def encode_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored cells as UTF-8 bytes."""
    return cell_ops.encode_cells(store(spark, tables_dir))


CELLS_TO_ROWS_SQL = f"""
WITH c AS ({CURRENT_CELLS_SQL})
SELECT rowkey, {", ".join(f"max(value) FILTER (WHERE qualifier = '{q}') AS {q}" for q in QUALIFIERS)}
FROM c WHERE family = 'd' GROUP BY rowkey
"""


def cells_to_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table read back as one record per key with a column per qualifier."""
    return cell_ops.cells_to_rows(store(spark, tables_dir), QUALIFIERS)


SCAN_TIME_RANGE_SQL = """
SELECT * FROM cell_store WHERE ts >= TIMESTAMP '2024-03-01 00:00:00' AND ts < TIMESTAMP '2024-04-01 00:00:00'
"""


def scan_time_range(spark: SparkSession, tables_dir: str, start=dt.datetime(2024, 3, 1), stop=dt.datetime(2024, 4, 1)) -> DataFrame:
    """Stored versions written in ``[start, stop)``."""
    return cell_ops.scan_time_range(store(spark, tables_dir), start, stop)


SNAPSHOT_AS_OF_SQL = """
SELECT rowkey, family, qualifier, arg_max(value, (ts, value)) AS value, max(ts) AS ts
FROM cell_store WHERE ts <= TIMESTAMP '2024-03-31 23:59:59.999999' GROUP BY rowkey, family, qualifier
"""


def snapshot_as_of(spark: SparkSession, tables_dir: str, as_of=dt.datetime(2024, 3, 31, 23, 59, 59, 999999)) -> DataFrame:
    """The table as it was at ``as_of``."""
    return cell_ops.snapshot_as_of(store(spark, tables_dir), as_of)


CELL_VERSION_HISTORY_SQL = """
SELECT rowkey, family, qualifier,
       CAST(row_number() OVER (PARTITION BY rowkey, family, qualifier ORDER BY ts DESC, value DESC) AS INTEGER) AS version,
       value, ts
FROM (SELECT DISTINCT * FROM cell_store)
"""


def cell_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored version of each cell, newest first, numbered."""
    return cell_ops.cell_version_history(store(spark, tables_dir))


CELL_VALUE_PERIODS_SQL = """
WITH v AS (SELECT rowkey, family, qualifier, ts, max(value) AS value FROM cell_store GROUP BY ALL),
s AS (SELECT *, lag(value) OVER w IS DISTINCT FROM value AS starts FROM v WINDOW w AS (PARTITION BY rowkey, family, qualifier ORDER BY ts))
SELECT rowkey, family, qualifier, value, ts AS valid_from,
       lead(ts) OVER (PARTITION BY rowkey, family, qualifier ORDER BY ts) AS valid_to
FROM s WHERE starts
"""


def cell_value_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cell's history as periods in which it held one value."""
    return cell_ops.cell_value_periods(store(spark, tables_dir))


KEY_RANGE_SCAN_SQL = f"""
WITH r AS ({CELLS_TO_ROWS_SQL}) SELECT * FROM r WHERE rowkey >= 'NXT' AND rowkey < 'PRM'
"""


def key_range_scan(spark: SparkSession, tables_dir: str, start: str = "NXT", stop: str = "PRM") -> DataFrame:
    """Records of keys in ``[start, stop)``; the bounds are applied before resolution."""
    return cell_ops.cells_to_rows(cell_ops.key_range(store(spark, tables_dir), start, stop), QUALIFIERS)


KEY_PREFIX_SCAN_SQL = f"""
WITH c AS ({CURRENT_CELLS_SQL}) SELECT * FROM c WHERE starts_with(rowkey, 'CRB|0')
"""


def key_prefix_scan(spark: SparkSession, tables_dir: str, prefix: str = "CRB|0") -> DataFrame:
    """Current cells of keys beginning with ``prefix``."""
    return cell_ops.current_cells(cell_ops.key_prefix(store(spark, tables_dir), prefix))


ROWS_CHANGED_SINCE_SQL = f"""
WITH c AS ({CURRENT_CELLS_SQL})
SELECT rowkey, count(*) AS changed_cells, max(ts) AS last_ts FROM c
WHERE ts >= TIMESTAMP '2024-06-01 00:00:00' GROUP BY rowkey
"""


def rows_changed_since(spark: SparkSession, tables_dir: str, since=dt.datetime(2024, 6, 1)) -> DataFrame:
    """Keys whose current contents changed at or after ``since``."""
    return cell_ops.rows_changed_since(cell_ops.current_cells(store(spark, tables_dir)), since)


QUALIFIER_COVERAGE_SQL = f"""
WITH c AS ({CURRENT_CELLS_SQL})
SELECT family, qualifier, count(*) AS row_count, count(*) FILTER (WHERE value = '') AS empty_values,
       count(DISTINCT value) AS distinct_values
FROM c GROUP BY family, qualifier
"""


def qualifier_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of the table: keys having it, empty values, distinct values."""
    return reports.qualifier_coverage(cell_ops.current_cells(store(spark, tables_dir)))


HOT_ROW_KEYS_SQL = """
WITH g AS (SELECT rowkey, count(*) AS stored_rows, count(DISTINCT (family, qualifier)) AS current_cells
           FROM cell_store GROUP BY rowkey)
SELECT CAST(row_number() OVER (ORDER BY stored_rows DESC, rowkey ASC) AS INTEGER) AS rank, *
FROM g ORDER BY stored_rows DESC, rowkey ASC LIMIT 20
"""


def hot_row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty keys with the most stored versions."""
    return reports.hot_row_keys(store(spark, tables_dir), 20)


EXPIRED_ROW_KEYS_SQL = """
SELECT DISTINCT rowkey FROM (SELECT rowkey, max(ts) AS ts FROM cell_store GROUP BY rowkey, family, qualifier)
WHERE ts < TIMESTAMP '2024-05-31 23:59:59'
"""


def expired_row_keys(spark: SparkSession, tables_dir: str, as_of=PURGE_AS_OF, days: int = PURGE_DAYS) -> DataFrame:
    """Keys a purge would delete: those with a current cell older than the cutoff."""
    return retention.expired_row_keys(store(spark, tables_dir), retention_cutoff(as_of, F.lit(retention.validate_days(days))))


PURGE_EXPIRED_ROWS_SQL = f"""
WITH c AS ({CURRENT_CELLS_SQL})
SELECT * FROM c WHERE rowkey NOT IN ({EXPIRED_ROW_KEYS_SQL})
"""


def purge_expired_rows(spark: SparkSession, tables_dir: str, as_of=PURGE_AS_OF, days: int = PURGE_DAYS) -> DataFrame:
    """Rewrite the table without the expired rows; returns the rewritten table."""
    table = adopt_store(spark, tables_dir, "purged")
    cutoff = retention_cutoff(as_of, F.lit(retention.validate_days(days)))
    table.replace(retention.purge_expired_rows(table.versions(), cutoff), unique=True)
    return table.versions().select(*CELL_COLUMNS)


def _dry_run_row(days: int) -> str:
    cutoff = f"(CAST(DATE '2024-06-30' - {days} AS TIMESTAMP) + INTERVAL '23:59:59')"
    return f"""SELECT CAST({days} AS INTEGER) AS days, {cutoff} AS cutoff,
       count(*) FILTER (WHERE oldest < {cutoff}) AS expired_keys,
       coalesce(sum(cells) FILTER (WHERE oldest < {cutoff}), 0) AS purged_cells,
       count(*) FILTER (WHERE oldest >= {cutoff}) AS kept_keys,
       coalesce(sum(cells) FILTER (WHERE oldest >= {cutoff}), 0) AS kept_cells
FROM k"""


PURGE_DRY_RUN_SQL = (
    f"WITH k AS (SELECT rowkey, min(ts) AS oldest, count(*) AS cells FROM ({CURRENT_CELLS_SQL}) GROUP BY rowkey)\n"
    + "\nUNION ALL\n".join(_dry_run_row(d) for d in DRY_RUN_DAYS)
)


def purge_dry_run(spark: SparkSession, tables_dir: str, as_of=PURGE_AS_OF, days=DRY_RUN_DAYS) -> DataFrame:
    """What purges of 0, 7, 30 and 90 days would remove."""
    return retention.purge_dry_run(store(spark, tables_dir), as_of, list(days))


DATE_STAMPS_SQL = """
SELECT ts, strftime(ts, '%Y%m%d') AS day_stamp, strftime(ts, '%Y%m') AS month_stamp, count(*) AS cells
FROM cell_store GROUP BY ts
"""


def date_stamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each load time with its day and month stamps and its cell count."""
    return reports.date_stamps(store(spark, tables_dir))


LOAD_CHURN_SQL = """
WITH v AS (SELECT DISTINCT * FROM cell_store),
k AS (SELECT rowkey, ts,
             CASE WHEN row_number() OVER w = 1 THEN 'new' WHEN lag(value) OVER w = value THEN 'same' ELSE 'changed' END AS kind
      FROM v WINDOW w AS (PARTITION BY rowkey, family, qualifier ORDER BY ts, value))
SELECT ts, count(*) AS versions, count(*) FILTER (WHERE kind = 'new') AS new_cells,
       count(*) FILTER (WHERE kind = 'changed') AS changed_cells, count(*) FILTER (WHERE kind = 'same') AS unchanged_cells,
       count(DISTINCT rowkey) AS keys
FROM k GROUP BY ts
"""


def load_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load time: versions that created, changed or only rewrote a cell."""
    return reports.load_churn(store(spark, tables_dir))


COMPACT_STORE_SQL = CURRENT_CELLS_SQL


def compact_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the table with its current cells only; returns the rewritten table."""
    table = adopt_store(spark, tables_dir, "compacted")
    table.compact()
    return table.versions().select(*CELL_COLUMNS)


BLANK_ROWS_SQL = f"""
WITH c AS ({CURRENT_CELLS_SQL})
SELECT rowkey, bool_or(qualifier = 'rowkey') AS has_key_cell,
       count(*) FILTER (WHERE qualifier <> 'rowkey' AND value = '') AS empty_cells
FROM c WHERE family = 'd' GROUP BY rowkey
HAVING count(*) FILTER (WHERE qualifier <> 'rowkey' AND value <> '') = 0
"""


def blank_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows that carry no information."""
    return reports.blank_rows(cell_ops.current_cells(store(spark, tables_dir)))


ASSIGN_KEY_RANGES_SQL = """
SELECT k.rowkey, CAST((SELECT count(*) FROM key_splits s WHERE s.split_key <= k.rowkey) AS INTEGER) AS range_id
FROM (SELECT DISTINCT rowkey FROM cell_store) k
"""


def assign_key_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct stored key with its key range."""
    keys = store(spark, tables_dir).select("rowkey").distinct()
    return range_ops.assign_key_ranges(keys, store_splits(spark, tables_dir))


ROWS_PER_KEY_RANGE_SQL = f"""
WITH c AS (SELECT *, CAST((SELECT count(*) FROM key_splits s WHERE s.split_key <= rowkey) AS INTEGER) AS range_id
           FROM ({CURRENT_CELLS_SQL})),
r AS (SELECT CAST(range AS INTEGER) AS range_id FROM range((SELECT count(*) + 1 FROM key_splits)))
SELECT r.range_id, count(DISTINCT c.rowkey) AS keys, count(c.rowkey) AS cells, min(c.rowkey) AS min_key, max(c.rowkey) AS max_key
FROM r LEFT JOIN c USING (range_id) GROUP BY r.range_id
"""


def rows_per_key_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys, current cells and key bounds per key range."""
    return range_ops.rows_per_key_range(cell_ops.current_cells(store(spark, tables_dir)), store_splits(spark, tables_dir))


CHOOSE_SPLIT_POINTS_SQL = """
WITH k AS (SELECT rowkey, row_number() OVER (ORDER BY rowkey) - 1 AS pos FROM (SELECT DISTINCT rowkey FROM cell_store)),
n AS (SELECT count(*) AS n FROM k),
t AS (SELECT CAST(i AS INTEGER) AS split_no, (i * n) // 5 AS pos FROM n, range(1, 5) r(i))
SELECT t.split_no, k.rowkey AS split_key FROM t JOIN k USING (pos)
"""


def choose_split_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four split keys that cut the stored keys into five nearly equal ranges."""
    return range_ops.choose_split_points(store(spark, tables_dir), 5)
