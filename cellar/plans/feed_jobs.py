"""Jobs over the load sources: the segmentation feed, its CSV exports and the
typed contract profiles.  Each job takes the session and the folder holding
the input tables and returns a DataFrame; nothing is collected.

SQL constants beside the jobs state the same results for DuckDB over the same
tables (registered as views under their names); the tests compare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.text import stringify_columns as stringify
from cellar.functions.time import reference_day
from cellar.operators import cells as cell_ops
from cellar.operators import keys as key_ops
from cellar.operators.ranges import collect_splits
from cellar.operators.ranges import repartition_sorted as spread_sorted
from cellar.operators.reports import hot_values
from cellar.operators.rows import map_columns as wide_form
from cellar.schema import FEED_COLUMNS, KEY_PARTS, QUALIFIERS, ROWKEY
from cellar.session import new_work_path
from cellar.sinks.export import bulk_write_cells as write_export
from cellar.sinks.table import spread_by_key
from cellar.sources.csv import parse_csv_lines
from cellar.sources.feed import segment_extract as extract
from cellar.sources.feed import with_composite_key
from cellar.sources.tables import read_table

# Load time stamped on the cells of the standard loads.
LOAD_TS = dt.datetime(2024, 7, 1)


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "segment_feed")


def extract_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract(feed(spark, tables_dir))


def deduped_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_ops.dedup_by_row_key(extract_rows(spark, tables_dir))


# -- the example load query ---------------------------------------------------

def extract_sql(source: str) -> str:
    """DuckDB: the segment-2 extract of a relation with the feed's columns."""
    return f"""
SELECT cod_sistema_origem || '|' || num_cpf_cnpj_contrato || '|' || cod_operadora || '|' || cod_conta_contrato_dl AS rowkey,
       num_ntc AS cellPhone, cod_cluster_im AS codCluster, cod_segmentacao_im AS codDefault,
       cod_conta_contrato_dl AS contractNumber, dat_reference AS datReferenc, dsc_cluster_im AS descCluster,
       dsc_cluster_complementar_im AS descClusterCompl, dsc_nome_segmentacao_im AS dscDefault,
       num_cpf_cnpj_contrato AS numCpf, cod_operadora AS operatorCode, cod_sistema_origem AS origin
FROM {source} WHERE cod_segmentacao_im = '2'
"""


SEGMENT_EXTRACT_SQL = extract_sql("segment_feed")


def segment_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows of segment code '2', keyed by the composite key, renamed to qualifiers."""
    return extract_rows(spark, tables_dir)


COMPOSITE_ROW_KEY_SQL = """
SELECT cod_sistema_origem, num_cpf_cnpj_contrato, cod_operadora, cod_conta_contrato_dl,
       cod_sistema_origem || '|' || num_cpf_cnpj_contrato || '|' || cod_operadora || '|' || cod_conta_contrato_dl AS rowkey
FROM segment_feed
"""


def composite_row_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The composite key of every feed row, all segments, with its parts."""
    return with_composite_key(feed(spark, tables_dir)).select(*KEY_PARTS, ROWKEY)


CHECK_ROW_KEYS_SQL = f"""
WITH x AS ({SEGMENT_EXTRACT_SQL})
SELECT count(*) AS total_rows, count(*) FILTER (WHERE rowkey IS NULL) AS null_keys,
       count(*) FILTER (WHERE rowkey = '') AS empty_keys, count(*) FILTER (WHERE rowkey <> '') AS valid_keys
FROM x
"""


def check_row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null, empty and usable keys of the extract, before any write."""
    return key_ops.check_row_keys(extract_rows(spark, tables_dir))


QUARANTINE_BAD_KEYS_SQL = """
SELECT *, CASE WHEN cod_sistema_origem IS NULL THEN 'cod_sistema_origem'
               WHEN num_cpf_cnpj_contrato IS NULL THEN 'num_cpf_cnpj_contrato'
               WHEN cod_operadora IS NULL THEN 'cod_operadora'
               ELSE 'cod_conta_contrato_dl' END AS missing_part
FROM segment_feed
WHERE cod_sistema_origem IS NULL OR num_cpf_cnpj_contrato IS NULL OR cod_operadora IS NULL OR cod_conta_contrato_dl IS NULL
"""


def quarantine_bad_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows that cannot be keyed, naming the first missing key part."""
    return key_ops.quarantine_bad_keys(feed(spark, tables_dir))


_QUALIFIER_ORDER = ", ".join(f"{q} ASC NULLS LAST" for q in QUALIFIERS)


def dedup_sql(source: str) -> str:
    """DuckDB: one extract row per key, the first by qualifier values."""
    return f"""
WITH x AS ({extract_sql(source)})
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY rowkey ORDER BY {_QUALIFIER_ORDER}) AS rn
  FROM x WHERE rowkey IS NOT NULL)
WHERE rn = 1
"""


DEDUP_BY_ROW_KEY_SQL = dedup_sql("segment_feed")


def dedup_by_row_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One extract row per key; the survivor is the first by qualifier values."""
    return deduped_rows(spark, tables_dir)


DUPLICATE_KEY_REPORT_SQL = f"""
WITH x AS ({SEGMENT_EXTRACT_SQL})
SELECT rowkey, count(*) AS rows,
       count(DISTINCT (cellPhone, codCluster, codDefault, contractNumber, datReferenc, descCluster, descClusterCompl,
                       dscDefault, numCpf, operatorCode, origin)) AS distinct_rows,
       list_filter([{", ".join(f"CASE WHEN count(DISTINCT {q}) + max(CASE WHEN {q} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{q}' END" for q in QUALIFIERS)}],
                   lambda x: x IS NOT NULL) AS differing_columns
FROM x WHERE rowkey IS NOT NULL GROUP BY rowkey HAVING count(*) > 1
"""


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the extract that arrive more than once, and which columns disagree."""
    return key_ops.duplicate_key_report(extract_rows(spark, tables_dir))


AMBIGUOUS_ROW_KEYS_SQL = """
WITH k AS (
  SELECT cod_sistema_origem || '|' || num_cpf_cnpj_contrato || '|' || cod_operadora || '|' || cod_conta_contrato_dl AS rowkey,
         cod_sistema_origem, num_cpf_cnpj_contrato, cod_operadora, cod_conta_contrato_dl FROM segment_feed)
SELECT rowkey, CAST(length(rowkey) - length(replace(rowkey, '|', '')) AS INTEGER) AS pipes,
       count(DISTINCT (cod_sistema_origem, num_cpf_cnpj_contrato, cod_operadora, cod_conta_contrato_dl)) AS part_tuples
FROM k WHERE rowkey IS NOT NULL AND length(rowkey) - length(replace(rowkey, '|', '')) > 3
GROUP BY rowkey
"""


def ambiguous_row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that cannot be split back into parts because a part holds '|'."""
    return key_ops.ambiguous_row_keys(with_composite_key(feed(spark, tables_dir)))


SOURCE_ROW_COUNT_SQL = "SELECT count(*) AS source_rows FROM segment_feed WHERE cod_segmentacao_im = '2'"


def source_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the load source before deduplication."""
    return key_ops.source_row_count(extract_rows(spark, tables_dir))


PREVIEW_ROWS_SQL = f"""
WITH x AS ({SEGMENT_EXTRACT_SQL})
SELECT CAST(row_number() OVER (ORDER BY rowkey ASC NULLS LAST, {_QUALIFIER_ORDER}) AS INTEGER) AS rank, *
FROM x ORDER BY rowkey ASC NULLS LAST, {_QUALIFIER_ORDER} LIMIT 10
"""


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten extract rows by key, as a load previews its input."""
    return key_ops.preview_rows(extract_rows(spark, tables_dir))


PROFILE_SOURCE_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match({c}, '[ \\t\\r\\n]*')) AS blanks,
       count(DISTINCT {c}) AS distinct_values, CAST(max(length({c})) AS INTEGER) AS max_length FROM segment_feed"""
    for c in FEED_COLUMNS
)


def profile_source_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed column: rows, nulls, blanks, distinct values and longest value."""
    return key_ops.profile_columns(feed(spark, tables_dir))


FEED_HOT_DOCUMENTS_SQL = """
WITH k AS (SELECT num_cpf_cnpj_contrato AS doc,
  cod_sistema_origem || '|' || num_cpf_cnpj_contrato || '|' || cod_operadora || '|' || cod_conta_contrato_dl AS rowkey FROM segment_feed),
g AS (SELECT doc, count(*) AS rows, count(DISTINCT rowkey) AS distinct_keys FROM k WHERE doc IS NOT NULL GROUP BY doc)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, doc ASC) AS INTEGER) AS rank, doc AS num_cpf_cnpj_contrato, rows,
       rows / (SELECT count(*) FROM segment_feed) AS share, distinct_keys
FROM g ORDER BY rows DESC, doc ASC LIMIT 10
"""


def feed_hot_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customer documents holding the most feed rows."""
    return hot_values(with_composite_key(feed(spark, tables_dir)), "num_cpf_cnpj_contrato", ROWKEY, 10)


SUPERSEDED_FEED_ROWS_SQL = f"""
WITH x AS (SELECT *, CAST(CASE WHEN regexp_full_match(datReferenc, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(datReferenc, '%Y-%m-%d')
                          WHEN regexp_full_match(datReferenc, '[0-9]{{8}}') THEN try_strptime(datReferenc, '%Y%m%d') END AS TIMESTAMP) AS reference_day
           FROM ({SEGMENT_EXTRACT_SQL})),
j AS (SELECT *, max(reference_day) OVER (PARTITION BY rowkey) AS newest_day FROM x WHERE rowkey IS NOT NULL AND reference_day IS NOT NULL)
SELECT rowkey, datReferenc, reference_day, newest_day FROM j WHERE reference_day < newest_day
"""


def superseded_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract rows whose reference month is older than the newest one of their key.

    These are the late rows a month-ordered upsert must not apply: the table
    already holds a newer month for the key.  Repeats are kept.
    """
    rows = extract_rows(spark, tables_dir).withColumn("reference_day", reference_day(F.col("datReferenc")))
    late = key_ops.superseded_rows(rows, "reference_day")
    return late.select(ROWKEY, "datReferenc", "reference_day", F.col("newest").alias("newest_day"))


FEED_MONTH_SUMMARY_SQL = """
WITH x AS (SELECT cod_segmentacao_im,
                  cod_sistema_origem || '|' || num_cpf_cnpj_contrato || '|' || cod_operadora || '|' || cod_conta_contrato_dl AS rowkey,
                  CAST(CASE WHEN regexp_full_match(dat_reference, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(dat_reference, '%Y-%m-%d')
                            WHEN regexp_full_match(dat_reference, '[0-9]{8}') THEN try_strptime(dat_reference, '%Y%m%d') END AS TIMESTAMP) AS reference_day
           FROM segment_feed)
SELECT reference_day, cod_segmentacao_im, count(*) AS rows, count(*) FILTER (WHERE rowkey IS NULL) AS null_keys,
       count(DISTINCT rowkey) AS distinct_keys
FROM x GROUP BY reference_day, cod_segmentacao_im
"""


def feed_month_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reference day and segment code: rows, rows without a key, distinct keys.

    A check of the monthly snapshot before a load: a missing or thin month, a
    segment that vanished, or a jump in unusable keys shows here.  Reference
    dates that are neither ``yyyy-MM-dd`` nor ``yyyyMMdd`` group under a null
    day.  Distinct keys are counted in two aggregation steps with partial
    phases, so one dominant key does not land whole on one task.
    """
    rows = with_composite_key(feed(spark, tables_dir)).select(
        reference_day(F.col("dat_reference")).alias("reference_day"), "cod_segmentacao_im", ROWKEY
    )
    per_key = rows.groupBy("reference_day", "cod_segmentacao_im", ROWKEY).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy("reference_day", "cod_segmentacao_im").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col(ROWKEY).isNull(), F.col("_n")).otherwise(0)).alias("null_keys"),
        F.count(ROWKEY).alias("distinct_keys"),
    )


def approx_distinct_row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An estimate of the distinct non-null keys of the whole feed (HyperLogLog++).

    A relative standard deviation of 0.5% keeps the estimate well within 2% of
    the true count; the sketch is merged from partial sketches, never from keys.
    """
    keyed = with_composite_key(feed(spark, tables_dir))
    return keyed.agg(F.approx_count_distinct(ROWKEY, rsd=0.005).alias("distinct_keys"))


# -- rows to cells ------------------------------------------------------------




def bulk_cells_sql(source: str) -> str:
    """DuckDB: the bulk cells of the deduplicated extract of ``source``."""
    return f"""
WITH r AS ({dedup_sql(source)})
SELECT rowkey, 'd' AS family, 'rowkey' AS qualifier, rowkey AS value, TIMESTAMP '2024-07-01 00:00:00' AS ts FROM r
""" + "".join(
        f"UNION ALL SELECT rowkey, 'd', '{q}', coalesce({q}, ''), TIMESTAMP '2024-07-01 00:00:00' FROM r\n"
        for q in QUALIFIERS
    )


ROWS_TO_CELLS_BULK_SQL = bulk_cells_sql("segment_feed")

ROWS_TO_CELLS_ROWMETHOD_SQL = (
    f"WITH r AS ({DEDUP_BY_ROW_KEY_SQL})\n"
    + "UNION ALL\n".join(
        f"SELECT rowkey, 'd' AS family, '{q}' AS qualifier, {q} AS value, TIMESTAMP '2024-07-01 00:00:00' AS ts FROM r WHERE {q} IS NOT NULL\n"
        for q in QUALIFIERS
    )
)


def bulk_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cell_ops.rows_to_cells(deduped_rows(spark, tables_dir), ROWKEY, "d", LOAD_TS, key_as_cell=True, null_policy="empty")


def rows_to_cells_bulk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated extract as cells, bulk way: twelve per key, nulls as ''."""
    return bulk_cells(spark, tables_dir)


def rows_to_cells_rowmethod(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated extract as cells, row way: no key cell, no cell for a null."""
    return cell_ops.rows_to_cells(deduped_rows(spark, tables_dir), ROWKEY, "d", LOAD_TS, key_as_cell=False, null_policy="skip")


MAP_COLUMNS_SQL = f"SELECT rowkey, {', '.join(f'{q} AS "d:{q}"' for q in QUALIFIERS if q != ROWKEY)} FROM ({DEDUP_BY_ROW_KEY_SQL})"


def map_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated extract in wide form: one record per key, columns named ``family:qualifier``."""
    return wide_form(deduped_rows(spark, tables_dir), ROWKEY, "d")


def repartition_sorted(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Deduplicated rows in ``n`` key-range parts, each sorted by key."""
    return spread_sorted(deduped_rows(spark, tables_dir), ROWKEY, n)


BULK_WRITE_CELLS_SQL = f"""
SELECT c.*, CAST((SELECT count(*) FROM key_splits s WHERE s.split_key <= c.rowkey) AS INTEGER) AS range_id
FROM ({ROWS_TO_CELLS_BULK_SQL}) c
"""

REPARTITION_SORTED_SQL = DEDUP_BY_ROW_KEY_SQL


def bulk_write_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the bulk cells as a fresh sorted, range-partitioned export; read it back.

    The deduplicated rows (one per key) are range-partitioned by key before
    they are unpivoted, so the shuffle moves rows rather than cells.
    """
    splits = collect_splits(read_table(spark, tables_dir, "key_splits"))
    path = new_work_path(spark, "export")
    rows = spread_by_key(deduped_rows(spark, tables_dir), [ROWKEY])
    cells = cell_ops.rows_to_cells(rows, ROWKEY, "d", LOAD_TS, key_as_cell=True, null_policy="empty")
    return write_export(cells, path, splits, spread=False)


# -- typed source -------------------------------------------------------------


def profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "contract_profile")


def stringify_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract profiles with every value rendered as cell text (id kept as is)."""
    return stringify(profiles(spark, tables_dir), keep=("profile_id",))


def typed_source_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract profiles as text cells the bulk way, keyed by the id's decimal text."""
    return cell_ops.rows_to_cells(profiles(spark, tables_dir), "profile_id", "d", LOAD_TS, key_as_cell=True, null_policy="empty")


# -- CSV exports --------------------------------------------------------------


# DuckDB's parse of the export lines with the same field pattern (RE2 needs
# no possessive quantifiers): everything up to a comma outside quotes.
_CSV_FIELD = '(?:[^",]|"[^"]*")*'
_CSV_UNQUOTE = """lambda x: nullif(CASE WHEN regexp_full_match(x, '"(?:[^"]|"")*"') THEN replace(x[2:-2], '""', '"') ELSE x END, '')"""
_CSV_PARSED_SQL = f"""
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS t FROM feed_csv_lines),
h AS (SELECT file_name, list_transform(regexp_extract_all(',' || regexp_replace(t, '^\\x{{FEFF}}', ''), ',({_CSV_FIELD})', 1), {_CSV_UNQUOTE}) AS header
      FROM l WHERE line_no = 1),
p AS (SELECT l.file_name, l.line_no, h.header,
             (length(t) - length(replace(t, '"', ''))) % 2 = 1 AS unclosed,
             len(string_split(regexp_replace(t, '"[^"]*"', '', 'g'), ',')) AS nfields,
             list_transform(regexp_extract_all(',' || t, ',({_CSV_FIELD})', 1), {_CSV_UNQUOTE}) AS vals
      FROM l LEFT JOIN h USING (file_name) WHERE l.line_no > 1 AND t <> '')
"""

CSV_SOURCE_SQL = (
    _CSV_PARSED_SQL
    + "SELECT file_name, line_no, "
    + ", ".join(f"vals[list_position(header, '{c}')] AS {c}" for c in FEED_COLUMNS)
    + " FROM p WHERE NOT unclosed AND nfields = len(header)"
)

CSV_BAD_LINES_SQL = (
    _CSV_PARSED_SQL
    + """SELECT file_name, line_no,
       CASE WHEN unclosed THEN 'unclosed_quote' ELSE 'field_count' END AS reason,
       CAST(CASE WHEN NOT unclosed THEN nfields END AS INTEGER) AS fields
FROM p WHERE unclosed OR nfields <> coalesce(len(header), 0)"""
)


def parsed_exports(spark: SparkSession, tables_dir: str):
    return parse_csv_lines(read_table(spark, tables_dir, "feed_csv_lines"), FEED_COLUMNS)


def csv_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the feed's CSV exports that parse against their file's header."""
    return parsed_exports(spark, tables_dir).rows


def csv_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the CSV exports that do not parse, with the reason."""
    return parsed_exports(spark, tables_dir).bad_lines
