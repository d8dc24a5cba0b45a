"""Distinct counts that are kept per month and merged later.

A sketch of the keys seen, some kilobytes at most, is stored for each month and
combination of dimensions.  Sketches can be merged, so totals over any dimension
or over months come from the stored ones, and a new month needs no old rows.
Storing the same rows again changes no count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Sketches have 2 to this power buckets.  With 14, two of three estimates are within 0.8 percent.
PRECISION = 14
SKETCH = "keys_seen"


def store_key_sketches(rows: DataFrame, key: str, dimensions: Sequence[str], month: str, path: str) -> None:
    """Add sketches of the distinct ``key`` values of ``rows`` to those at ``path``, one per month and combination."""
    seen = rows.groupBy(*dimensions, month).agg(F.hll_sketch_agg(key, PRECISION).alias(SKETCH))
    seen.write.mode("append").partitionBy(month).parquet(path)


def distinct_keys_cube(spark: SparkSession, dimensions: Sequence[str], month: str, path: str) -> DataFrame:
    """``distinct_keys`` of each stored combination and of all subtotals, whose totalled columns are null."""
    schema = ", ".join(f"`{c}` string" for c in dimensions) + f", {SKETCH} binary, `{month}` string"
    stored = spark.read.schema(schema).parquet(path)
    merged = stored.cube(*dimensions, month).agg(F.hll_union_agg(SKETCH).alias(SKETCH))
    return merged.select(*dimensions, month, F.hll_sketch_estimate(SKETCH).alias("distinct_keys"))
