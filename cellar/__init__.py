"""cellar: keyed wide-column cell tables built and maintained with Spark.

A load takes the result of any Spark SQL query (or DataFrame), builds and
checks a row key, deduplicates rows, reshapes them into
``(rowkey, family, qualifier, value, ts)`` cells and writes them as sorted,
range-partitioned Parquet.  Tables can be upserted, replaced, purged by age,
compacted and read back as rows.  Every step is a DataFrame transformation, so
the work is planned by Catalyst and spread over the cluster.
"""

from cellar.plans.load import LoadOptions, LoadReport, load_sql, run_load
from cellar.sinks.table import CellTable

__all__ = ["CellTable", "LoadOptions", "LoadReport", "load_sql", "run_load"]
