import os

import pytest
from pyspark.sql import functions as F

from cellar import CellTable
from cellar.operators.cells import current_cells, rows_to_cells
from cellar.schema import FEED_COLUMNS
from cellar.streaming import feed_rows_with_day, start_upsert_stream, upsert_batch

FEED_SCHEMA = ", ".join(f"{c} string" for c in FEED_COLUMNS)


def row(parts, month, phone, segment="2"):
    values = dict(zip(FEED_COLUMNS, list(parts) + [phone, segment, "nome", month, "C01", "cl", "txt"]))
    return tuple(values[c] for c in FEED_COLUMNS)


K = ("SGV", "1", "2", "3")
ROWS = [
    row(K, "2024-03-31", "new"),
    row(K, "20240131", "old"),
    row(K, "2024-02-29", "mid"),
    row(K, "2024-03-31", "new"),
    row(("SGV", "9", "9", "9"), "2024-01-31", None),
    row((None, "1", "1", "1"), "2024-01-31", "no key"),
    row(("PRM", "1", "1", "1"), "31/01/2024", "bad date"),
    row(("PRM", "2", "2", "2"), "2024-01-31", "other segment", segment="1"),
]


def expected(spark):
    rows = feed_rows_with_day(spark.createDataFrame(ROWS, FEED_SCHEMA))
    good = rows.where(F.col("rowkey").isNotNull() & F.col("_day").isNotNull())
    cells = rows_to_cells(good, key_as_cell=False, null_policy="skip", ts_col="_day")
    return sorted(tuple(r) for r in current_cells(cells).collect())


def run_stream(spark, workdir, order, name):
    src = os.path.join(workdir, f"{name}_src")
    for i, idx in enumerate(order):
        spark.createDataFrame([ROWS[j] for j in idx], FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
    schema = spark.createDataFrame([], FEED_SCHEMA).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(src)
    table = CellTable.create(spark, os.path.join(workdir, f"{name}_table"), [])
    ckpt = os.path.join(workdir, f"{name}_ckpt")
    start_upsert_stream(stream, table, ckpt, os.path.join(workdir, f"{name}_q")).awaitTermination()
    return table, stream, ckpt


def test_result_independent_of_order_and_batches(spark, workdir):
    want = expected(spark)
    assert ("SGV|1|2|3", "d", "cellPhone", "new") in [w[:4] for w in want]
    assert not any(w[0].startswith("PRM") for w in want)
    one, _, _ = run_stream(spark, workdir, [list(range(len(ROWS)))], "one")
    assert sorted(tuple(r) for r in one.current().collect()) == want
    late, _, _ = run_stream(spark, workdir, [[0, 3, 4], [1, 5], [2, 6, 7]], "late")
    assert len(late.generations()) == 3
    assert sorted(tuple(r) for r in late.current().collect()) == want


def test_restart_has_no_double_effect(spark, workdir):
    table, stream, ckpt = run_stream(spark, workdir, [[0, 1], [2, 3]], "restart")
    before = (table.generations(), sorted(tuple(r) for r in table.current().collect()))
    start_upsert_stream(stream, table, ckpt).awaitTermination()
    assert (table.generations(), sorted(tuple(r) for r in table.current().collect())) == before


def test_replayed_batch_is_skipped(spark, workdir):
    table = CellTable.create(spark, os.path.join(workdir, "t"), [])
    batch = spark.createDataFrame(ROWS, FEED_SCHEMA)
    upsert_batch(batch, 0, table, None)
    upsert_batch(batch, 0, table, None)
    assert len(table.generations()) == 1


def test_batch_that_failed_after_its_quarantine_sets_no_row_aside_twice(spark, workdir, monkeypatch):
    table = CellTable.create(spark, os.path.join(workdir, "t"), [])
    batch = spark.createDataFrame(ROWS, FEED_SCHEMA)
    with monkeypatch.context() as patched:
        patched.setattr(CellTable, "append", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upsert_batch(batch, 0, table, None)
    upsert_batch(batch, 0, table, None)
    assert [d for d in os.listdir(table.quarantine) if d != "_attempts"] == ["batch0"]
    assert len(table.generations()) == 1


def test_stream_compacts_as_batches_pile_up(spark, workdir):
    want = expected(spark)
    src = os.path.join(workdir, "many_src")
    for i, idx in enumerate([[0], [1], [2], [3, 4], [5, 6, 7]]):
        spark.createDataFrame([ROWS[j] for j in idx], FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
    schema = spark.createDataFrame([], FEED_SCHEMA).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(src)
    table = CellTable.create(spark, os.path.join(workdir, "many_table"), [])
    start_upsert_stream(stream, table, os.path.join(workdir, "many_ckpt"), compact_after=2).awaitTermination()
    assert any(g[1] == "snapshot" for g in table.generations())
    assert len(table.visible()) <= 3
    assert sorted(tuple(r) for r in table.current().collect()) == want
