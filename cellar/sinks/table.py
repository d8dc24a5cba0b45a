"""A cell table on plain Parquet, upserted by appending and replaced atomically.

Layout under the table folder::

    _table.json                                  split keys, and an adopted base dataset if any
    _staging/<attempt>/                          a load being written (ignored by readers)
    _quarantine/<load>/                          rows that loads set aside (ignored by readers)
    _readers/<reader>.json                       generations that an open reader needs
    generation=00000001-snapshot/range_id=N/     replaces everything before it; one version per cell
    generation=00000002-append/range_id=N/       cells added on top of it
    generation=00000003-base/range_id=N/         replaces everything before it; may hold several
                                                 versions of a cell
    generation=00000004-ranges/range_id=N/       replaces the key ranges that its _ranges.json lists

Every load is first written completely into its own staging folder by one
Spark job (sorted by ``rowkey, family, qualifier`` and split into the key
ranges), and only then published with a single folder rename.  A load that
fails or is stopped therefore never shows: readers see the latest base and the
appends after it.  Appends add cell versions; reads resolve them into current
cells, which is what makes an append an upsert.  Truncate, purge and compaction
publish a new base or snapshot; older generations stay on disk untouched (they
are the previous table, readable until the new one is complete) and are
ignored by readers.  A table that is a single snapshot is read without any
version resolution (no shuffle).  Repairs that concern few key ranges rewrite
only those: readers then skip the older folders of these ranges.  One writer at
a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellar.operators.cells import cells_to_rows, current_cells
from cellar.operators.ranges import range_bounds, range_id_column, sorted_splits
from cellar.schema import CELL_COLUMNS, CELL_SCHEMA, DEFAULT_FAMILY, FAMILY, QUALIFIER, RANGE_ID, ROWKEY, STORED_SCHEMA
from cellar.sinks import files

GENERATION = "generation"
ADOPTED = "adopted"
REPLACING = ("base", "snapshot")
_GENERATION = re.compile(r"^generation=((\d{8})-(base|snapshot|append|ranges)(?:-([A-Za-z0-9_.]+))?)$")
META = "_table.json"
RANGES = "_ranges.json"
STAGING = "_staging"
QUARANTINE = "_quarantine"
READERS = "_readers"


def spread_by_key(df: DataFrame, columns: Sequence[str], n: int | None = None) -> DataFrame:
    """Range-partition ``df`` on ``columns``: each task gets a contiguous key interval.

    Without ``n`` adaptive execution sizes the tasks: it starts from
    ``spark.sql.adaptive.coalescePartitions.initialPartitionNum`` ranges and
    merges small neighbours.  An explicit ``n`` is kept as it is.
    """
    return df.repartitionByRange(n, *columns) if n else df.repartitionByRange(*columns)


def write_sorted_cells(
    cells: DataFrame,
    path: str,
    splits: Sequence[str],
    n: int | None = None,
    mode: str = "errorifexists",
    spread: bool = True,
) -> None:
    """Write cells sorted by key into folders per key range.

    Range partitioning on ``(rowkey, family, qualifier)`` gives each task a
    contiguous key interval (no task holds a whole hot key's history, and files
    of one range never overlap); the sort inside each task starts with
    ``range_id`` so Spark's partitioned writer needs no extra sort.  With
    ``spread=False`` the caller has already range-partitioned the data by key
    (for instance as rows, before unpivoting them, which moves fewer bytes).
    """
    keyed = cells.select(*CELL_COLUMNS).withColumn(RANGE_ID, range_id_column(F.col(ROWKEY), splits))
    spread_cells = spread_by_key(keyed, [ROWKEY, FAMILY, QUALIFIER], n) if spread else keyed
    (
        spread_cells.sortWithinPartitions(RANGE_ID, ROWKEY, FAMILY, QUALIFIER)
        .write.mode(mode)
        .partitionBy(RANGE_ID)
        .parquet(path)
    )


def read_sorted_cells(spark: SparkSession, path: str) -> DataFrame:
    """Cells written by :func:`write_sorted_cells`, with their ``range_id``."""
    return spark.read.schema(STORED_SCHEMA).parquet(path)


class CellTable:
    """A keyed wide-column table of cell versions stored as Parquet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._meta = None
        self._published: set[str] = set()

    # -- creation -------------------------------------------------------
    @classmethod
    def create(cls, spark: SparkSession, path: str, splits: Sequence[str] = (), base: str | None = None) -> "CellTable":
        """A new, empty table with the given key range splits.

        ``base`` adopts an existing Parquet dataset of cell versions
        (``rowkey, family, qualifier, value, ts``) as the table's first
        generation without copying it.
        """
        if files.exists(spark, f"{path}/{META}"):
            raise FileExistsError(f"a table already exists at {path}")
        files.mkdirs(spark, path)
        files.write_json(spark, f"{path}/{META}", {"splits": sorted_splits(splits), "base": base})
        return cls(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "CellTable":
        table = cls(spark, path)
        table.meta()
        return table

    @classmethod
    def exists(cls, spark: SparkSession, path: str) -> bool:
        return files.exists(spark, f"{path.rstrip('/')}/{META}")

    def meta(self) -> dict:
        if self._meta is None:
            self._meta = files.read_json(self.spark, f"{self.path}/{META}")
        return self._meta

    def splits(self) -> list[str]:
        return list(self.meta()["splits"])

    # -- generations ----------------------------------------------------
    def generations(self) -> list[tuple[int, str, str | None, str]]:
        """Published generations as ``(seq, kind, tag, folder)``, oldest first."""
        out = []
        for name in files.list_dirs(self.spark, self.path):
            m = _GENERATION.match(name)
            if m:
                out.append((int(m.group(2)), m.group(3), m.group(4), name))
        return sorted(out)

    def visible(self) -> list[str]:
        """Folders that make up the table now: the latest base or snapshot and later appends."""
        return [f"{self.path}/{g[3]}" for g in self._visible_generations()]

    def _visible_generations(self) -> list[tuple[int, str, str | None, str]]:
        gens = self.generations()
        bases = [i for i, g in enumerate(gens) if g[1] in REPLACING]
        start = bases[-1] if bases else 0
        return gens[start:]

    def has_tag(self, tag: str) -> bool:
        """Whether a published generation carries ``tag`` (used for idempotent reruns)."""
        return any(g[2] == tag for g in self.generations())

    # -- reading --------------------------------------------------------
    def _scan(self) -> DataFrame:
        """Every visible cell version with its ``generation`` folder and ``range_id``.

        The generation folders are partitions of the table folder, so all of
        them are read by one scan, and key ranges that a later generation
        replaced are pruned from it by their folder names.
        """
        visible = self._visible_generations()
        schema = T.StructType(CELL_SCHEMA.fields + [T.StructField(GENERATION, T.StringType()), T.StructField(RANGE_ID, T.IntegerType())])
        parts: list[DataFrame] = []
        adopted = self.meta().get("base")
        if adopted and not any(g[1] in REPLACING for g in visible):
            base = self.spark.read.schema(CELL_SCHEMA).parquet(adopted)
            parts.append(base.select("*", F.lit(ADOPTED).alias(GENERATION), range_id_column(F.col(ROWKEY), self.splits()).alias(RANGE_ID)))
        if visible:
            paths = [f"{self.path}/{g[3]}" for g in visible]
            parts.append(self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths))
        if not parts:
            return self.spark.createDataFrame([], schema)
        replaced = F.lit(False)
        for _, kind, _, folder in visible:
            if kind == "ranges":
                ids = files.read_json(self.spark, f"{self.path}/{folder}/{RANGES}")
                # Folder names start with the generation's number, so they sort by age.
                older = (F.col(GENERATION) < F.lit(folder.removeprefix(f"{GENERATION}="))) | (F.col(GENERATION) == ADOPTED)
                replaced = replaced | (older & F.col(RANGE_ID).isin(ids))
        return reduce(DataFrame.unionByName, [p.where(~replaced) for p in parts])

    def versions(self) -> DataFrame:
        """Every visible cell version, with its ``range_id``."""
        return self._scan().select(*STORED_SCHEMA.fieldNames())

    def current(self) -> DataFrame:
        """The table's contents: the newest version of each cell.

        A table that is one snapshot already holds one version per cell and is
        returned as read; otherwise versions are resolved per cell.
        """
        visible = self._visible_generations()
        if len(visible) == 1 and visible[0][1] == "snapshot":
            return self.versions().select(*CELL_COLUMNS)
        return current_cells(self.versions())

    def scan(self, start: str | None = None, stop: str | None = None) -> DataFrame:
        """Versions of keys in ``[start, stop)``; the key ranges outside are pruned."""
        lo, hi = range_bounds(self.splits(), start, stop)
        v = self.versions().where(F.col(RANGE_ID).between(lo, hi))
        if start is not None:
            v = v.where(F.col(ROWKEY) >= F.lit(start))
        if stop is not None:
            v = v.where(F.col(ROWKEY) < F.lit(stop))
        return v

    def rows(self, qualifiers: Sequence[str], family: str = DEFAULT_FAMILY) -> DataFrame:
        """The table read back as one record per key of ``family``."""
        return cells_to_rows(self.versions(), qualifiers, family)

    # -- writing --------------------------------------------------------
    @property
    def quarantine(self) -> str:
        """Folder for rows that loads set aside, unless they name another."""
        return f"{self.path}/{QUARANTINE}"

    def stage(self, cells: DataFrame, n: int | None = None, spread: bool = True, beside: DataFrame | None = None) -> str:
        """Write ``cells`` into a fresh staging folder; returns its path.

        ``spread=False`` when ``cells`` are already range-partitioned by key.
        ``beside``: more cells for the same folder, already range-partitioned.
        If the write fails, its folder is removed.
        """
        staging = f"{self.path}/{STAGING}/{uuid.uuid4().hex}"
        try:
            write_sorted_cells(cells, staging, self.splits(), n, spread=spread)
            if beside is not None:
                write_sorted_cells(beside, staging, self.splits(), mode="append", spread=False)
        except Exception:
            files.remove(self.spark, staging)
            raise
        return staging

    def publish(self, staging: str, kind: str, tag: str | None = None) -> str:
        """Make a fully written staging folder the next generation (one rename)."""
        if kind not in REPLACING + ("append", "ranges"):
            raise ValueError(kind)
        if tag is not None and not re.fullmatch(r"[A-Za-z0-9_.]+", tag):
            raise ValueError(f"bad generation tag {tag!r}")
        seq = max((g[0] for g in self.generations()), default=0) + 1
        name = f"{GENERATION}={seq:08d}-{kind}" + (f"-{tag}" if tag else "")
        files.rename(self.spark, staging, f"{self.path}/{name}")
        self._published.add(name)
        return name

    def append(self, cells: DataFrame, n: int | None = None, tag: str | None = None) -> str:
        """Add cell versions on top of the table."""
        return self.publish(self.stage(cells, n), "append", tag)

    def replace(self, cells: DataFrame, n: int | None = None, tag: str | None = None, unique: bool = False) -> str:
        """Replace the whole table with ``cells``, keeping its key ranges.

        ``unique`` declares that ``cells`` hold one version per cell, so the
        new generation is a snapshot that readers need not resolve.
        """
        return self.publish(self.stage(cells, n), "snapshot" if unique else "base", tag)

    def replace_ranges(self, cells: DataFrame, range_ids: Sequence[int], n: int | None = None, tag: str | None = None) -> str:
        """Replace the given key ranges with ``cells``, whose keys all lie in them.

        The rest of the table is neither read nor written.
        """
        staging = self.stage(cells, n)
        files.write_json(self.spark, f"{staging}/{RANGES}", sorted(range_ids))
        return self.publish(staging, "ranges", tag)

    def compact(self, n: int | None = None, tag: str | None = None) -> str:
        """Rewrite the table with its current cells only, as a snapshot."""
        return self.replace(self.current(), n, tag=tag, unique=True)

    def open_reader(self) -> "TableReader":
        """The table as it is now.  Later writes don't change it, and :meth:`expire` spares its data until it is closed."""
        return TableReader(self)

    def expire(self) -> list[str]:
        """Delete generations that neither the table nor an open reader needs; returns their names.

        Only generations that this object has published are deleted, so a job
        that writes a table again and again can clean up after itself, while
        those of other jobs are left to whoever runs them.
        """
        needed = {g[3] for g in self._visible_generations()}
        for name in files.list_files(self.spark, f"{self.path}/{READERS}"):
            needed |= set(files.read_json(self.spark, f"{self.path}/{READERS}/{name}"))
        expired = sorted(self._published & {g[3] for g in self.generations()} - needed)
        for name in expired:
            files.remove(self.spark, f"{self.path}/{name}")
        self._published -= set(expired)
        return expired

    def generation_stats(self) -> DataFrame:
        """Per visible generation: kind, cells, distinct keys and time span.

        One scan of the visible folders keeps the generation partition
        column; cells and keys are counted in two aggregation steps with
        partial phases.  An adopted base shows as generation ``adopted``.
        The numbers tell when the appends on top of a base call for
        compaction.
        """
        cells = self._scan()
        per_key = cells.groupBy(GENERATION, ROWKEY).agg(F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_lo"), F.max("ts").alias("_hi"))
        kind = F.coalesce(F.nullif(F.regexp_extract(GENERATION, "-(base|snapshot|append|ranges)", 1), F.lit("")), F.lit(ADOPTED))
        return per_key.groupBy(GENERATION).agg(
            F.sum("_n").alias("cells"), F.count(F.lit(1)).alias("keys"), F.min("_lo").alias("first_ts"), F.max("_hi").alias("last_ts")
        ).select(GENERATION, kind.alias("kind"), "cells", "keys", "first_ts", "last_ts")

    def qualifiers(self, family: str = DEFAULT_FAMILY) -> list[str]:
        """Qualifier names present in ``family`` (a small distinct list)."""
        rows = self.versions().where(F.col(FAMILY) == family).select(QUALIFIER).distinct().collect()
        return sorted((r[0] for r in rows), key=lambda s: s.encode("utf-8"))


class TableReader(CellTable):
    """A table's contents at one moment, kept readable until :meth:`close`.

    The generations it needs are listed in a small file that :meth:`CellTable.expire`
    respects, also from another process.
    """

    def __init__(self, table: CellTable):
        super().__init__(table.spark, table.path)
        self._held = table._visible_generations()
        self._note = f"{self.path}/{READERS}/{uuid.uuid4().hex}.json"
        files.write_json(self.spark, self._note, [g[3] for g in self._held])

    def generations(self) -> list[tuple[int, str, str | None, str]]:
        return list(self._held)

    def publish(self, staging: str, kind: str, tag: str | None = None) -> str:
        raise TypeError("a reader does not write")

    def close(self) -> None:
        files.remove(self.spark, self._note)
