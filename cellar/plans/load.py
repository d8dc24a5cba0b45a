"""``run_load``: one call that loads a query result into a cell table.

The route, for every mode and method:

1. count rows and null and empty keys in one pass over the source, which also
   writes the rows with a null or empty key, as text, to the quarantine folder
   (beside the table unless another is named); log the count and a ten-row preview;
2. when strict, refuse a source with any null or empty key before anything is
   written; otherwise load only the rows with a usable key;
3. keep one row per key, deterministically;
4. render values as text and unpivot rows into cells: the *bulk* method stores
   every column, the key too, and writes a null as an empty cell; the *row*
   method stores no key cell and writes no cell for a null;
5. write the cells sorted and range-partitioned into a staging folder and
   publish them: ``append`` adds them on top of the table (an upsert),
   ``truncate`` replaces the table, ``purge`` first drops every row with a
   current cell older than the cutoff and then upserts, as one new generation.

The table is never modified in place, so a failed or stopped run leaves the old
contents readable.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cellar.functions.text import as_text, stringify_columns
from cellar.functions.time import retention_cutoff
from cellar.operators.cells import rows_to_cells
from cellar.operators.keys import dedup_by_row_key
from cellar.operators.retention import purge_expired_rows, validate_days
from cellar.schema import DEFAULT_FAMILY, ROWKEY
from cellar.sinks.table import CellTable, spread_by_key
from cellar.sources.tables import sql_source

log = logging.getLogger("cellar.load")

MODES = ("append", "truncate", "purge")
METHODS = ("bulk", "rows")


class LoadRejected(ValueError):
    """The source has null or empty keys and the load is strict."""

    def __init__(self, null_keys: int, empty_keys: int):
        super().__init__(f"load refused before writing: {null_keys} null keys and {empty_keys} empty keys")
        self.null_keys = null_keys
        self.empty_keys = empty_keys


@dataclass
class LoadOptions:
    """How to load.  ``load_ts`` stamps the written cells; ``as_of`` and
    ``days`` set the purge cutoff (23:59:59 on the day ``days`` before
    ``as_of``).  ``null_policy`` defaults to ``empty`` for the bulk method and
    ``skip`` for the row method.  ``num_partitions`` is the number of write
    tasks (default: sized by adaptive execution).  ``persist_source`` keeps
    the source (memory, then local disk) between the key check and the write,
    for a source that is costly to compute or not deterministic; a plain table
    scan is cheaper to read twice.  Rows with a null or empty key go to
    ``quarantine_path``, by default a fresh folder under the table's own."""

    mode: str = "append"
    method: str = "bulk"
    key: str = ROWKEY
    family: str = DEFAULT_FAMILY
    load_ts: dt.datetime | None = None
    as_of: dt.date | dt.datetime | None = None
    days: int | None = None
    num_partitions: int | None = None
    null_policy: str | None = None
    order_by: tuple[str, ...] = ()
    strict_keys: bool = False
    quarantine_path: str | None = None
    preview: int = 10
    persist_source: bool = False

    def validate(self) -> "LoadOptions":
        mode = (self.mode or "").lower()
        if mode not in MODES:
            raise ValueError(f"unknown load mode {self.mode!r}; expected one of {MODES}")
        method = (self.method or "").lower()
        if method not in METHODS:
            raise ValueError(f"unknown load method {self.method!r}; expected one of {METHODS}")
        if mode == "purge":
            validate_days(self.days)
            if self.as_of is None:
                raise ValueError("a purge needs as_of, the date the cutoff counts back from")
        if self.num_partitions is not None and self.num_partitions < 1:
            raise ValueError("num_partitions must be positive")
        self.mode, self.method = mode, method
        return self

    @property
    def key_as_cell(self) -> bool:
        return self.method == "bulk"

    @property
    def nulls(self) -> str:
        return self.null_policy or ("empty" if self.method == "bulk" else "skip")


@dataclass
class LoadReport:
    """What a load read, set aside, deduplicated and wrote."""

    source_rows: int = 0
    null_keys: int = 0
    empty_keys: int = 0
    valid_rows: int = 0
    loaded_rows: int = 0
    cells_written: int = 0
    generation: str | None = None
    quarantine: str | None = None
    preview: list = field(default_factory=list)
    seconds: dict = field(default_factory=dict)

    @property
    def dropped_duplicates(self) -> int:
        return self.valid_rows - self.loaded_rows


def _keyed_source(source: DataFrame, key: str) -> DataFrame:
    if key not in source.columns:
        raise ValueError(f"the source has no key column {key!r}")
    dtype = source.schema[key].dataType
    return source.withColumn(key, as_text(F.col(f"`{key}`"), dtype))


def _key_counts(key: str) -> list:
    k = F.col(f"`{key}`")
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(k.isNull()).alias("null_keys"),
        F.count_if(k == "").alias("empty_keys"),
    ]


def _usable(key: str) -> Column:
    k = F.col(f"`{key}`")
    return k.isNotNull() & (k != "")


def check_keys(source: DataFrame, key: str, quarantine_path: str | None = None) -> tuple[int, int, int]:
    """(rows, null keys, empty keys) of ``source`` in one pass.

    With ``quarantine_path`` the same pass writes the rows with a null or empty
    key there: the counts are observed on every row before the filter, so the
    source is read once for both.
    """
    if quarantine_path is None:
        row = source.agg(*_key_counts(key)).first()
        return int(row["rows"]), int(row["null_keys"]), int(row["empty_keys"])
    # Observations are matched to their query by name; a unique name keeps
    # loads running side by side in one session apart.
    seen = Observation(f"key_check_{uuid.uuid4().hex}")
    source.observe(seen, *_key_counts(key)).where(~_usable(key)).transform(stringify_columns).write.mode("errorifexists").parquet(quarantine_path)
    row = seen.get
    return int(row["rows"]), int(row["null_keys"]), int(row["empty_keys"])


class WriteCounts:
    """Rows and cells of a load, counted by the tasks that write them.

    Only for rows that no later step shuffles: sampling for a range partitioning
    would count them again.
    """

    def __init__(self) -> None:
        self.rows, self.cells = (Observation(f"written_{what}_{uuid.uuid4().hex}") for what in ("rows", "cells"))


def source_cells(source: DataFrame, opts: LoadOptions, spread: bool = False, counts: WriteCounts | None = None) -> DataFrame:
    """The cells a load writes for ``source``, after the key filter and dedup.

    Values become text first, so that columns of any type can be compared.

    With ``spread`` the deduplicated rows are range-partitioned by key before
    they are unpivoted: each key is unique by then, so the partitions are
    balanced, each holds whole rows of a contiguous key interval, and the
    shuffle moves rows rather than the several times larger cells.  ``counts``
    then tells how many rows and cells passed.
    """
    key = opts.key
    rows = dedup_by_row_key(stringify_columns(source.where(_usable(key))), key, opts.order_by)
    if spread:
        rows = spread_by_key(rows, [key], opts.num_partitions)
    if counts is not None:
        rows = rows.observe(counts.rows, F.count(F.lit(1)).alias("n"))
    cells = rows_to_cells(rows, key, opts.family, opts.load_ts, opts.key_as_cell, opts.nulls)
    return cells if counts is None else cells.observe(counts.cells, F.count(F.lit(1)).alias("n"))


def run_load(source: DataFrame, table: CellTable, options: LoadOptions | None = None, **kwargs) -> LoadReport:
    """Load ``source`` into ``table``; see the module docstring for the route."""
    opts = (options or LoadOptions(**kwargs)).validate()
    if opts.load_ts is None:
        opts.load_ts = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    source = _keyed_source(source, opts.key)
    if not opts.persist_source:
        return _load(source, table, opts)
    source = source.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _load(source, table, opts)
    finally:
        source.unpersist()


def _load(source: DataFrame, table: CellTable, opts: LoadOptions) -> LoadReport:
    report = LoadReport()
    t0 = time.monotonic()

    if not opts.strict_keys:
        report.quarantine = opts.quarantine_path or f"{table.quarantine}/{uuid.uuid4().hex}"
    rows, nulls, empties = check_keys(source, opts.key, report.quarantine)
    report.source_rows, report.null_keys, report.empty_keys = rows, nulls, empties
    report.valid_rows = rows - nulls - empties
    log.info("source rows: %d (null keys %d, empty keys %d)", rows, nulls, empties)
    if opts.preview:
        # Any ten rows: a limit stops reading once they are found, where an
        # ordered preview would scan and sort the whole source.
        report.preview = [r.asDict() for r in source.limit(opts.preview).collect()]
        for r in report.preview:
            log.info("preview: %s", r)
    report.seconds["check"] = time.monotonic() - t0

    if nulls or empties:
        if opts.strict_keys:
            raise LoadRejected(nulls, empties)
        log.warning("set aside %d rows with a null key and %d with an empty key in %s", nulls, empties, report.quarantine)

    t1 = time.monotonic()
    counts = WriteCounts()
    cells = source_cells(source, opts, spread=True, counts=counts)
    if opts.mode in ("append", "truncate"):
        staged = table.stage(cells, spread=False)
        kind = "append" if opts.mode == "append" else "snapshot"
    else:
        # The kept rows' current cells and the incoming cells form the new
        # base together; a cell in both is resolved when the table is read,
        # which spares a second resolution shuffle here.
        cutoff = retention_cutoff(opts.as_of, F.lit(opts.days))
        kept = purge_expired_rows(table.versions(), cutoff)
        staged = table.stage(kept, opts.num_partitions, beside=cells)
        kind = "base"
    report.seconds["write"] = time.monotonic() - t1
    report.cells_written, report.loaded_rows = counts.cells.get["n"], counts.rows.get["n"]
    report.generation = table.publish(staged, kind)
    report.seconds["total"] = time.monotonic() - t0
    log.info(
        "loaded %d rows as %d cells into %s (%s, %s method) in %.1fs",
        report.loaded_rows,
        report.cells_written,
        report.generation,
        opts.mode,
        opts.method,
        report.seconds["total"],
    )
    return report


def load_sql(spark: SparkSession, sql: str, target: str, splits: Sequence[str] = (), **options) -> LoadReport:
    """Run ``sql`` and load its result into the cell table at ``target``.

    The table is created with ``splits`` when it does not exist yet; an
    existing table keeps its own key ranges.  ``options`` are those of
    :class:`LoadOptions` (``mode``, ``method``, ``key``, ``family``, ...).
    """
    table = CellTable.open(spark, target) if CellTable.exists(spark, target) else CellTable.create(spark, target, splits)
    return run_load(sql_source(spark, sql), table, LoadOptions(**options))
