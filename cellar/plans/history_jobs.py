"""Jobs that set the feed beside the stored table, and counts kept per month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.time import reference_day
from cellar.operators import compare, counts
from cellar.operators.cells import cell_value_periods
from cellar.plans import feed_jobs, store_jobs
from cellar.schema import DEFAULT_FAMILY, FAMILY, QUALIFIER, QUALIFIERS, ROWKEY, TS, VALUE
from cellar.session import new_work_path
from cellar.sources.feed import with_composite_key

_KEY = "cod_sistema_origem || '|' || num_cpf_cnpj_contrato || '|' || cod_operadora || '|' || cod_conta_contrato_dl"
_DAY = """CAST(CASE WHEN regexp_full_match(dat_reference, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(dat_reference, '%Y-%m-%d')
                WHEN regexp_full_match(dat_reference, '[0-9]{8}') THEN try_strptime(dat_reference, '%Y%m%d') END AS DATE)"""

FEED_WITH_STORED_SEGMENT_SQL = f"""
WITH f AS (SELECT {_KEY} AS rowkey, {_DAY} AS reference_day, cod_segmentacao_im AS feed_segment FROM segment_feed),
v AS (SELECT rowkey, ts, max(value) AS value FROM cell_store WHERE family = 'd' AND qualifier = 'codDefault' GROUP BY rowkey, ts)
SELECT f.rowkey, f.reference_day, f.feed_segment, v.value AS stored_segment, v.ts AS stored_at
FROM f ASOF LEFT JOIN v ON f.rowkey = v.rowkey AND CAST(f.reference_day + 1 AS TIMESTAMP) > v.ts
"""


def feed_with_stored_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed row with the segment that the table held at the end of the row's reference day."""
    day = reference_day(F.col("dat_reference")).cast("date")
    rows = with_composite_key(feed_jobs.feed(spark, tables_dir)).select(
        ROWKEY, day.alias("reference_day"), F.date_add(day, 1).cast("timestamp_ntz").alias("moment"), F.col("cod_segmentacao_im").alias("feed_segment")
    )
    segments = store_jobs.store(spark, tables_dir).where((F.col(FAMILY) == DEFAULT_FAMILY) & (F.col(QUALIFIER) == "codDefault"))
    held = compare.stored_before(rows, segments)
    return rows.join(held, [ROWKEY, "moment"], "left").select(
        ROWKEY, "reference_day", "feed_segment", F.col(VALUE).alias("stored_segment"), F.col(TS).alias("stored_at")
    )


RECORDS_FOR_KEY_LIST_SQL = f"""
WITH k AS (SELECT DISTINCT {_KEY} AS rowkey FROM segment_feed WHERE cod_segmentacao_im = '5'),
r AS ({store_jobs.CELLS_TO_ROWS_SQL})
SELECT k.rowkey, r.rowkey IS NOT NULL AS found, r.* EXCLUDE (rowkey) FROM k LEFT JOIN r ON k.rowkey = r.rowkey WHERE k.rowkey IS NOT NULL
"""


def records_for_key_list(spark: SparkSession, tables_dir: str, segment: str = "5") -> DataFrame:
    """The stored records of all contracts that the feed lists in one segment, legal collection by default."""
    listed = with_composite_key(feed_jobs.feed(spark, tables_dir).where(F.col("cod_segmentacao_im") == segment))
    return compare.records_of(listed, store_jobs.store(spark, tables_dir), QUALIFIERS)


def distinct_keys_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct row keys per origin, operator and month with all subtotals, from sketches stored per month."""
    rows = with_composite_key(feed_jobs.feed(spark, tables_dir)).select(
        ROWKEY,
        F.col("cod_sistema_origem").alias("origin"),
        F.col("cod_operadora").alias("operator"),
        F.date_format(reference_day(F.col("dat_reference")), "yyyy-MM").alias("month"),
    )
    path = new_work_path(spark, "keys_per_month")
    counts.store_key_sketches(rows.where("rowkey is not null and month is not null"), ROWKEY, ["origin", "operator"], "month", path)
    return counts.distinct_keys_cube(spark, ["origin", "operator"], "month", path)


SEGMENT_MIGRATION_SQL = """
WITH m AS (SELECT CAST(range AS TIMESTAMP) AS month_end FROM range(TIMESTAMP '2024-02-01', TIMESTAMP '2024-07-02', INTERVAL 1 MONTH)),
s AS (SELECT m.month_end, rowkey, arg_max(value, (ts, value)) AS segment FROM cell_store JOIN m ON ts < m.month_end
      WHERE family = 'd' AND qualifier = 'codDefault' GROUP BY ALL)
SELECT strftime(a.month_end - INTERVAL 1 DAY, '%Y-%m') AS month, b.segment AS from_segment, a.segment AS to_segment, count(*) AS keys
FROM s a LEFT JOIN s b ON a.rowkey = b.rowkey AND b.month_end = a.month_end - INTERVAL 1 MONTH
WHERE a.month_end > TIMESTAMP '2024-02-01' GROUP BY ALL
"""


def segment_migration(spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2024, 1, 1), months: int = 6) -> DataFrame:
    """How many contracts moved between which segments from one month end to the next.

    A contract's segments come from the periods in which its segment cell held
    one value, so it has one row per month at most, however often it was written.
    """
    segments = store_jobs.store(spark, tables_dir).where((F.col(FAMILY) == DEFAULT_FAMILY) & (F.col(QUALIFIER) == "codDefault"))
    ends = [F.add_months(F.lit(first), i + 1).cast("timestamp_ntz") for i in range(months)]
    held = [(F.col("valid_from") < end) & (F.col("valid_to").isNull() | (F.col("valid_to") >= end)) for end in ends]
    at = cell_value_periods(segments).groupBy(ROWKEY).agg(*[F.max(F.when(h, F.col(VALUE))).alias(f"m{i}") for i, h in enumerate(held)])
    moves = F.array(
        *[
            F.struct(F.date_format(F.add_months(F.lit(first), i), "yyyy-MM").alias("month"), F.col(f"m{i - 1}").alias("from_segment"), F.col(f"m{i}").alias("to_segment"))
            for i in range(1, months)
        ]
    )
    moved = at.select(F.inline(moves)).where("to_segment is not null")
    return moved.groupBy("month", "from_segment", "to_segment").agg(F.count("*").alias("keys"))
