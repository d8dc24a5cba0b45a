"""Reading the input tables of a load, and running the load's SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def sql_source(spark: SparkSession, sql: str) -> DataFrame:
    """Any Spark SQL query against the session catalog, as the load source."""
    if not sql or not sql.strip():
        raise ValueError("the source query is empty")
    return spark.sql(sql)


def register_tables(spark: SparkSession, tables_dir: str, names, prefix: str = "") -> None:
    """Expose tables as temporary views so a load's SQL can name them."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(prefix + name)
