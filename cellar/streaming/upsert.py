"""Streaming upsert: keep a cell table current from a feed read as a stream.

Each micro-batch of feed rows becomes cells stamped with the row's own
reference day and is appended to the table as one generation.  Because a
table's contents are resolved per cell as the latest ``ts`` (ties to the
greater value), the result does not depend on arrival order or on how the
stream is cut into batches: a late row of an older month never replaces a
newer value, and a repeated row changes nothing.  That is why no watermark is
needed and late rows are accepted at any delay.

Exactly-once: the query's progress is checkpointed, and each batch's
generation is tagged with the batch id, so a batch that is run again after a
restart and was already published is skipped.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellar.functions.time import reference_day
from cellar.operators.cells import current_cells, rows_to_cells
from cellar.schema import DEFAULT_FAMILY, ROWKEY
from cellar.sinks import files
from cellar.sinks.table import CellTable
from cellar.sources.feed import segment_extract

log = logging.getLogger("cellar.streaming")


def feed_rows_with_day(feed: DataFrame, segment: str = "2") -> DataFrame:
    """Extract rows with ``_day``, midnight of their reference date (null if unparsable)."""
    return segment_extract(feed, segment).withColumn("_day", reference_day(F.col("datReferenc")))


def upsert_batch(
    batch: DataFrame,
    batch_id: int,
    table: CellTable,
    quarantine_path: str | None,
    segment: str = "2",
    family: str = DEFAULT_FAMILY,
    compact_after: int | None = None,
) -> None:
    """Merge one micro-batch into ``table``; skipped if it was already published.

    Rows without a usable key or day go to a folder of the batch's own under
    ``quarantine_path``, by default the table's quarantine.

    With ``compact_after``, once more than that many generations make up the
    table it is rewritten as one snapshot, so reads do not slow down as
    batches pile up.
    """
    # Batch numbers start from 0 in each stream, so the tag names the stream too.
    stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or ""
    tag = f"{stream.replace('-', '')}.batch{batch_id}"
    if table.has_tag(tag):
        log.info("batch %d already published; skipped", batch_id)
        return
    _append_batch(batch, table, quarantine_path or table.quarantine, segment, family, tag)
    if compact_after is not None and len(table.visible()) > compact_after:
        table.compact(tag=tag)


def _append_batch(batch, table, quarantine_path, segment, family, tag) -> None:
    # The batch feeds two writes (quarantine and cells).  A micro-batch is
    # replayable, and reading its files twice (only the columns each write
    # needs) costs less than caching the whole batch first.
    rows = feed_rows_with_day(batch, segment)
    bad = F.col(ROWKEY).isNull() | F.col("_day").isNull()
    # Published by a rename, like the cells: a batch that runs again finds its rows set aside already.
    aside = f"{quarantine_path}/{tag.strip('.')}"
    if not files.exists(table.spark, aside):
        attempt = f"{quarantine_path}/_attempts/{uuid.uuid4().hex}"
        rows.where(bad).write.parquet(attempt)
        files.rename(table.spark, attempt, aside)
    good = rows.where(~bad)
    cells = rows_to_cells(good, ROWKEY, family, key_as_cell=False, null_policy="skip", ts_col="_day")
    table.append(current_cells(cells), tag=tag)


def start_upsert_stream(
    feed_stream: DataFrame,
    table: CellTable,
    checkpoint_location: str,
    quarantine_path: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    compact_after: int | None = None,
) -> StreamingQuery:
    """Start the upsert; ``available_now`` drains what is there and stops."""
    writer = feed_stream.writeStream.option("checkpointLocation", checkpoint_location).foreachBatch(
        lambda df, batch_id: upsert_batch(df, batch_id, table, quarantine_path, compact_after=compact_after)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
