"""Jobs that repair the stored cell table, and the index over it.

Each adopts the stored versions as the first generation of a table (without
copying them), repairs the table and returns its current cells.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.keys import clean_document, clean_feed_key
from cellar.operators.cells import current_cells
from cellar.plans import feed_jobs, repair, store_jobs
from cellar.schema import QUALIFIER, ROWKEY, VALUE
from cellar.session import new_work_path
from cellar.sinks.index import ValueIndex
from cellar.sources.tables import read_table

UNDO_BEFORE = dt.datetime(2024, 5, 1)

UNDO_LOAD_SQL = """
SELECT rowkey, family, qualifier, arg_max(value, (ts, value)) AS value, max(ts) AS ts FROM cell_store
WHERE ts IS DISTINCT FROM (SELECT max(ts) FROM cell_store WHERE ts < TIMESTAMP '2024-05-01 00:00:00')
GROUP BY rowkey, family, qualifier
"""


def undo_load(spark: SparkSession, tables_dir: str, before: dt.datetime = UNDO_BEFORE) -> DataFrame:
    """Take the last load before an instant out of the table."""
    table = store_jobs.adopt_store(spark, tables_dir, "undone")
    load_ts = repair.latest_load(table.versions(), before)
    if load_ts is not None:
        repair.undo_load(table, load_ts)
    return table.current()


DELETE_CLOSED_CONTRACTS_SQL = f"""
WITH c AS ({store_jobs.CURRENT_CELLS_SQL}),
closed AS (SELECT cod_conta_contrato_dl AS contract FROM contract_profile WHERE cod_conta_contrato_dl <> ''
           GROUP BY 1 HAVING bool_and(coalesce(NOT is_active, false)))
SELECT * FROM c WHERE rowkey NOT IN (SELECT rowkey FROM c WHERE qualifier = 'contractNumber' AND value IN (SELECT contract FROM closed))
"""


def closed_contracts(profiles: DataFrame) -> DataFrame:
    """Contract numbers that only inactive profiles carry; a profile of unknown state keeps its contract open."""
    number = F.col("cod_conta_contrato_dl")
    maybe_open = F.coalesce(F.col("is_active"), F.lit(True))
    return profiles.where(number != "").groupBy(number).agg(F.max(maybe_open).alias("open")).where(~F.col("open")).select(number)


def delete_closed_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete the rows whose current contract number is closed, whatever their age."""
    table = store_jobs.adopt_store(spark, tables_dir, "without_closed")
    closed = closed_contracts(read_table(spark, tables_dir, "contract_profile"))
    numbers = current_cells(table.versions().where(F.col(QUALIFIER) == "contractNumber"))
    repair.delete_rows(table, repair.keys_holding(numbers, "contractNumber", closed))
    return table.current()


SYNC_TABLE_SQL = f"""
SELECT s.rowkey, s.family, s.qualifier, s.value, CASE WHEN c.value = s.value THEN c.ts ELSE s.ts END AS ts
FROM ({feed_jobs.ROWS_TO_CELLS_BULK_SQL}) s LEFT JOIN ({store_jobs.CURRENT_CELLS_SQL}) c USING (rowkey, family, qualifier)
"""


def sync_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Make the table equal to the segment-2 extract; cells that have not changed keep their write time."""
    table = store_jobs.adopt_store(spark, tables_dir, "synced_table")
    repair.sync_table(table, feed_jobs.bulk_cells(spark, tables_dir))
    return table.current()


_UPPER = "translate(trim(p[1], ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
_DOCUMENT = "replace(replace(replace(replace({0}, '.', ''), '-', ''), '/', ''), ' ', '')"

REKEY_TABLE_SQL = f"""
WITH s AS (SELECT *, string_split(rowkey, '|') AS p FROM cell_store),
k AS (SELECT CASE WHEN len(p) = 4 THEN {_UPPER} || '|' || {_DOCUMENT.format("p[2]")} || '|' || trim(p[3], ' ') || '|' || trim(p[4], ' ')
                  ELSE rowkey END AS clean, * FROM s),
m AS (SELECT clean AS rowkey, family, qualifier, CASE WHEN qualifier = 'rowkey' THEN clean ELSE value END AS value, ts FROM k)
SELECT rowkey, family, qualifier, arg_max(value, (ts, value)) AS value, max(ts) AS ts FROM m GROUP BY rowkey, family, qualifier
"""


def rekey_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give every row its clean key, merging rows that differed only in the spelling of their keys."""
    table = store_jobs.adopt_store(spark, tables_dir, "rekeyed")
    repair.rekey_table(table, clean_feed_key)
    return table.current()


BUILD_DOCUMENT_INDEX_SQL = f"""
SELECT DISTINCT {_DOCUMENT.format("value")} AS document, rowkey FROM ({store_jobs.CURRENT_CELLS_SQL})
WHERE qualifier = 'numCpf' AND {_DOCUMENT.format("value")} <> ''
"""


def document_entries(versions: DataFrame) -> DataFrame:
    """(document, rowkey) of all current documents, in one spelling each."""
    current = current_cells(versions.where(F.col(QUALIFIER) == "numCpf"))
    return current.select(clean_document(F.col(VALUE)).alias("document"), ROWKEY).where(F.col("document") != "")


def build_document_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the index from customer document to row keys and return its entries."""
    index = ValueIndex(spark, new_work_path(spark, "document_index"), "document")
    index.build(document_entries(store_jobs.store(spark, tables_dir)))
    return index.entries()
