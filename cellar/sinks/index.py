"""An index of a table: row keys by the value of one of their columns.

Row keys start with the origin, so a table can be searched by key prefix but not
by customer.  The index turns that around.  Its entries, sorted by value and row
key, lie in files of contiguous value ranges, and a small table beside them
holds the bounds of each file.  A lookup reads the bounds and then only the
files that can hold the value.  Layout::

    generation=00000001/part=N/     entries, sorted by value, rowkey
    generation=00000001/_bounds/    first and last value of each part

An index is built anew beside the one in use and published with one rename.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.schema import ROWKEY
from cellar.sinks import files

_BUILT = re.compile(r"^generation=(\d{8})$")


class ValueIndex:
    """Sorted entries (``by``, ``rowkey``) that can be looked up by value."""

    def __init__(self, spark: SparkSession, path: str, by: str):
        self.spark, self.path, self.by = spark, path.rstrip("/"), by

    def _built(self) -> list[str]:
        return sorted(name for name in files.list_dirs(self.spark, self.path) if _BUILT.match(name))

    def _folder(self) -> str:
        built = self._built()
        if not built:
            raise FileNotFoundError(f"no index has been built at {self.path}")
        return f"{self.path}/{built[-1]}"

    def build(self, entries: DataFrame, parts: int | None = None) -> None:
        """Write ``entries`` (``by``, ``rowkey``), each once, as the new contents.

        A value that very many rows share spreads over several parts.  Adaptive
        execution sizes the parts unless ``parts`` is given.
        """
        staging = f"{self.path}/_staging/{uuid.uuid4().hex}"
        rows = entries.select(self.by, ROWKEY).distinct()
        order = [self.by, ROWKEY]
        spread = rows.repartitionByRange(parts, *order) if parts else rows.repartitionByRange(*order)
        try:
            placed = spread.withColumn("part", F.spark_partition_id()).sortWithinPartitions("part", *order)
            placed.write.partitionBy("part").parquet(staging)
            written = self.spark.read.schema(f"`{self.by}` string, part int").parquet(staging)
            bounds = written.groupBy("part").agg(F.min(self.by).alias("first"), F.max(self.by).alias("last"))
            bounds.coalesce(1).write.parquet(f"{staging}/_bounds")
        except Exception:
            files.remove(self.spark, staging)
            raise
        built = self._built()
        number = int(_BUILT.match(built[-1])[1]) + 1 if built else 1
        files.rename(self.spark, staging, f"{self.path}/generation={number:08d}")

    def entries(self) -> DataFrame:
        """All entries."""
        return self.spark.read.schema(f"`{self.by}` string, rowkey string, part int").parquet(self._folder()).drop("part")

    def lookup(self, values: Sequence[str]) -> DataFrame:
        """Entries of a few values; only files whose bounds include one of them are read."""
        folder = self._folder()
        wanted = F.array(*[F.lit(v) for v in values]).cast("array<string>")
        held = F.exists(wanted, lambda v: (F.col("first") <= v) & (v <= F.col("last")))
        bounds = self.spark.read.schema("part int, first string, last string").parquet(f"{folder}/_bounds")
        parts = [r[0] for r in bounds.where(held).select("part").collect()]
        # Part folders, not a filter on them, so that a lookup does not list the others.
        paths = [f"{folder}/part={p}" for p in parts]
        schema = f"`{self.by}` string, rowkey string"
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths).where(F.col(self.by).isin(list(values)))
