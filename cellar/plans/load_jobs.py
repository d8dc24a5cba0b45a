"""Jobs that load the feed (or a typed source) into a cell table, and the
reports that compare a load with the table.

The target of the standard loads is the stored cell table with its key
splits: it is adopted as a table's first generation (not copied), the load is
run with :func:`cellar.plans.load.run_load`, and the job returns the table's
current cells afterwards.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.operators import cells as cell_ops
from cellar.operators import compare
from cellar.operators.ranges import collect_splits
from cellar.plans import feed_jobs, store_jobs
from cellar.plans.load import LoadOptions, LoadRejected, load_sql, run_load
from cellar.schema import FEED_COLUMNS, QUALIFIERS, ROWKEY
from cellar.session import new_work_path
from cellar.sinks.table import CellTable
from cellar.sources.csv import land_csv_lines
from cellar.sources.feed import segment_extract
from cellar.sources.tables import read_table

log = logging.getLogger("cellar.jobs")

LOAD_TS = feed_jobs.LOAD_TS


def _current_of(versions_sql: str) -> str:
    """DuckDB: current cells of a set of versions."""
    return f"""
SELECT rowkey, family, qualifier, arg_max(value, (ts, value)) AS value, max(ts) AS ts
FROM ({versions_sql}) GROUP BY rowkey, family, qualifier
"""


LOAD_BULK_APPEND_SQL = _current_of(f"SELECT * FROM cell_store UNION ALL ({feed_jobs.ROWS_TO_CELLS_BULK_SQL})")
LOAD_ROWS_APPEND_SQL = _current_of(f"SELECT * FROM cell_store UNION ALL ({feed_jobs.ROWS_TO_CELLS_ROWMETHOD_SQL})")
LOAD_BULK_TRUNCATE_SQL = _current_of(feed_jobs.ROWS_TO_CELLS_BULK_SQL)
LOAD_ROWS_TRUNCATE_SQL = _current_of(feed_jobs.ROWS_TO_CELLS_ROWMETHOD_SQL)
LOAD_PURGE_THEN_BULK_SQL = _current_of(
    f"SELECT * FROM ({store_jobs.PURGE_EXPIRED_ROWS_SQL}) UNION ALL ({feed_jobs.ROWS_TO_CELLS_BULK_SQL})"
)
LOAD_PURGE_THEN_ROWS_SQL = _current_of(
    f"SELECT * FROM ({store_jobs.PURGE_EXPIRED_ROWS_SQL}) UNION ALL ({feed_jobs.ROWS_TO_CELLS_ROWMETHOD_SQL})"
)
STRICT_LOAD_REJECTS_BAD_KEYS_SQL = store_jobs.CURRENT_CELLS_SQL
LOAD_CSV_EXPORT_SQL = _current_of(
    f"SELECT * FROM cell_store UNION ALL ({feed_jobs.bulk_cells_sql(f'({feed_jobs.CSV_SOURCE_SQL})')})"
)

LOAD_AUDIT_COUNTS_SQL = f"""
WITH x AS ({feed_jobs.SEGMENT_EXTRACT_SQL}),
k AS (SELECT count(*) AS source_rows, count(*) FILTER (WHERE rowkey IS NULL) AS null_keys,
             count(*) FILTER (WHERE rowkey = '') AS empty_keys, count(*) FILTER (WHERE rowkey <> '') AS usable,
             count(DISTINCT rowkey) FILTER (WHERE rowkey <> '') AS loaded_rows FROM x),
t AS (SELECT count(DISTINCT rowkey) AS table_keys, count(*) AS table_cells FROM ({LOAD_BULK_APPEND_SQL}))
SELECT source_rows, null_keys, empty_keys, usable - loaded_rows AS dropped_duplicates, loaded_rows,
       12 * loaded_rows AS cells_written, (SELECT table_keys FROM t) AS table_keys, (SELECT table_cells FROM t) AS table_cells
FROM k
"""

LOAD_CHANGE_SET_SQL = f"""
WITH i AS ({feed_jobs.ROWS_TO_CELLS_BULK_SQL}), c AS ({store_jobs.CURRENT_CELLS_SQL})
SELECT i.rowkey, i.qualifier, c.value AS old_value, i.value AS new_value,
       CASE WHEN c.value IS NULL THEN 'insert' WHEN c.value = i.value THEN 'same' ELSE 'update' END AS change
FROM i LEFT JOIN c ON c.family = 'd' AND c.rowkey = i.rowkey AND c.qualifier = i.qualifier
"""

VERIFY_LOAD_ROUNDTRIP_SQL = f"""
WITH src AS (UNPIVOT ({feed_jobs.DEDUP_BY_ROW_KEY_SQL}) ON COLUMNS(* EXCLUDE (rowkey)) INTO NAME qualifier VALUE source_value),
stored AS (SELECT rowkey, qualifier, value AS stored_value FROM ({LOAD_BULK_TRUNCATE_SQL}) WHERE family = 'd' AND qualifier <> 'rowkey')
SELECT s.rowkey, s.qualifier, coalesce(s.source_value, '') AS source_value, t.stored_value
FROM src s LEFT JOIN stored t ON s.rowkey = t.rowkey AND s.qualifier = t.qualifier
WHERE t.stored_value IS DISTINCT FROM coalesce(s.source_value, '')
"""


def load_extract(spark: SparkSession, tables_dir: str, name: str, source: DataFrame | None = None, **options) -> tuple[CellTable, object]:
    """Load the segment-2 extract (or ``source``) into the adopted stored table."""
    table = store_jobs.adopt_store(spark, tables_dir, name)
    src = feed_jobs.extract_rows(spark, tables_dir) if source is None else source
    opts = LoadOptions(load_ts=LOAD_TS, quarantine_path=f"{table.path}_quarantine", **options)
    report = run_load(src, table, opts)
    return table, report


def load_rows_truncate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the table with the extract, written by the row method."""
    table, _ = load_extract(spark, tables_dir, "rows_truncate", mode="truncate", method="rows")
    return table.current()


def load_rows_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the extract by the row method: nulls leave stored values alone."""
    table, _ = load_extract(spark, tables_dir, "rows_append", mode="append", method="rows")
    return table.current()


def load_bulk_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the extract by the bulk method, key cell included, nulls blanking."""
    table, _ = load_extract(spark, tables_dir, "bulk_append", mode="append", method="bulk")
    return table.current()


def load_bulk_truncate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the table with the extract written by the bulk method."""
    table, _ = load_extract(spark, tables_dir, "bulk_truncate", mode="truncate", method="bulk")
    return table.current()


def load_purge_then_bulk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purge rows older than 30 days before 2024-06-30, then upsert by the bulk method."""
    table, _ = load_extract(
        spark, tables_dir, "purge_bulk", mode="purge", method="bulk", as_of=store_jobs.PURGE_AS_OF, days=store_jobs.PURGE_DAYS
    )
    return table.current()


def load_purge_then_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purge rows older than 30 days before 2024-06-30, then upsert by the row method."""
    table, _ = load_extract(
        spark, tables_dir, "purge_rows", mode="purge", method="rows", as_of=store_jobs.PURGE_AS_OF, days=store_jobs.PURGE_DAYS
    )
    return table.current()


def load_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the feed's CSV exports and upsert their segment-2 rows by the bulk method.

    The exports are parsed once into a landing folder beside the table, good
    rows and malformed lines (with file name, line number and reason) apart;
    the load then reads the good rows from there.
    """
    table = store_jobs.adopt_store(spark, tables_dir, "csv_append")
    parsed = land_csv_lines(read_table(spark, tables_dir, "feed_csv_lines"), FEED_COLUMNS, f"{table.path}_landed")
    opts = LoadOptions(load_ts=LOAD_TS, quarantine_path=f"{table.path}_quarantine", mode="append", method="bulk")
    run_load(segment_extract(parsed.rows.select(*FEED_COLUMNS)), table, opts)
    return table.current()


def strict_load_rejects_bad_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A strict bulk append of the whole extract: refused when any key is null or empty.

    The refusal happens in the key check, before anything is written, so the
    table's current cells afterwards are those it had before.
    """
    table = store_jobs.adopt_store(spark, tables_dir, "strict_append")
    try:
        run_load(feed_jobs.extract_rows(spark, tables_dir), table, LoadOptions(load_ts=LOAD_TS, strict_keys=True))
    except LoadRejected as refused:
        log.info("%s", refused)
    return table.current()


# Lines and monthly fee of each contract of segment 2.
CONTRACT_LINES_QUERY = """
SELECT f.contrato, f.linhas, p.mensalidade
FROM (SELECT cod_conta_contrato_dl AS contrato, count(DISTINCT num_ntc) AS linhas
      FROM segment_feed WHERE cod_segmentacao_im = '2' GROUP BY cod_conta_contrato_dl) f
LEFT JOIN (SELECT cod_conta_contrato_dl AS contrato, sum(monthly_fee) AS mensalidade
           FROM contract_profile GROUP BY cod_conta_contrato_dl) p ON f.contrato = p.contrato
"""

LOAD_FROM_SQL_SQL = "\nUNION ALL\n".join(
    f"SELECT contrato AS rowkey, 'd' AS family, '{c}' AS qualifier, coalesce(CAST({c} AS VARCHAR), '') AS value, TIMESTAMP '2024-07-01' AS ts "
    f"FROM ({CONTRACT_LINES_QUERY}) WHERE contrato <> ''"
    for c in ("contrato", "linhas", "mensalidade")
)


def load_from_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the result of a SQL text, lines and fee per contract, into a new table."""
    for name in ("segment_feed", "contract_profile"):
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    target = new_work_path(spark, "contract_lines")
    load_sql(spark, CONTRACT_LINES_QUERY, target, key="contrato", load_ts=LOAD_TS)
    return CellTable.open(spark, target).current()


def load_profile_bulk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load contract profiles keyed by id, by the bulk method, into an empty table."""
    splits = collect_splits(read_table(spark, tables_dir, "key_splits"))
    table = CellTable.create(spark, new_work_path(spark, "profiles"), splits)
    run_load(read_table(spark, tables_dir, "contract_profile"), table, LoadOptions(load_ts=LOAD_TS, key="profile_id"))
    return table.versions().select("rowkey", "family", "qualifier", "value", "ts")


def load_audit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account for one bulk append: rows read, rejected, deduplicated, loaded, written."""
    table, report = load_extract(spark, tables_dir, "audited_append", mode="append", method="bulk")
    after = table.current().agg(F.count_distinct(ROWKEY).alias("table_keys"), F.count(F.lit(1)).alias("table_cells"))
    return after.select(
        F.lit(report.source_rows).cast("long").alias("source_rows"),
        F.lit(report.null_keys).cast("long").alias("null_keys"),
        F.lit(report.empty_keys).cast("long").alias("empty_keys"),
        F.lit(report.dropped_duplicates).cast("long").alias("dropped_duplicates"),
        F.lit(report.loaded_rows).cast("long").alias("loaded_rows"),
        F.lit(report.cells_written).cast("long").alias("cells_written"),
        "table_keys",
        "table_cells",
    )


def verify_load_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After a bulk truncate load, every stored value that differs from the source."""
    table, _ = load_extract(spark, tables_dir, "verified_truncate", mode="truncate", method="bulk")
    return compare.reconcile(feed_jobs.deduped_rows(spark, tables_dir), table.rows(QUALIFIERS), QUALIFIERS)


STALE_STORE_ROWS_SQL = f"""
SELECT DISTINCT rowkey FROM cell_store
WHERE rowkey NOT IN (SELECT rowkey FROM ({feed_jobs.SEGMENT_EXTRACT_SQL}) WHERE rowkey IS NOT NULL)
"""


def stale_store_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored keys the latest extract no longer carries."""
    return compare.stale_keys(store_jobs.store(spark, tables_dir), feed_jobs.extract_rows(spark, tables_dir))


NEW_FEED_KEYS_SQL = f"""
SELECT DISTINCT rowkey FROM ({feed_jobs.SEGMENT_EXTRACT_SQL})
WHERE rowkey IS NOT NULL AND rowkey NOT IN (SELECT rowkey FROM cell_store)
"""


def new_feed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract keys the table does not hold yet."""
    return compare.new_keys(feed_jobs.extract_rows(spark, tables_dir), store_jobs.store(spark, tables_dir))


def load_change_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a bulk append of the extract would change, cell by cell."""
    incoming = feed_jobs.bulk_cells(spark, tables_dir)
    return compare.change_set(incoming, cell_ops.current_cells(store_jobs.store(spark, tables_dir)))
