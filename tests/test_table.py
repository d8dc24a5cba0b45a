import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellar import CellTable, LoadOptions, run_load
from cellar.operators.cells import rows_to_cells
from cellar.plans.load import LoadRejected, source_cells
from cellar.sinks.table import write_sorted_cells

T1 = dt.datetime(2024, 7, 1)
T2 = dt.datetime(2024, 7, 2)


def contents(table, family="d"):
    out = {}
    for r in table.current().where(F.col("family") == family).collect():
        out.setdefault(r["rowkey"], {})[r["qualifier"]] = r["value"]
    return out


def seeded(spark, workdir, method="rows"):
    table = CellTable.create(spark, os.path.join(workdir, "t"), ["k2"])
    first = spark.createDataFrame([("k1", "1", "2"), ("k2", "3", None)], "rowkey string, a string, b string")
    run_load(first, table, LoadOptions(load_ts=T1, method=method))
    return table


def later(spark):
    return spark.createDataFrame([("k1", "9", None), ("k3", "5", "6")], "rowkey string, a string, b string")


def test_append_is_an_upsert(spark, workdir):
    table = seeded(spark, workdir)
    run_load(later(spark), table, LoadOptions(load_ts=T2, method="rows"))
    assert contents(table) == {"k1": {"a": "9", "b": "2"}, "k2": {"a": "3"}, "k3": {"a": "5", "b": "6"}}


def test_append_with_empty_null_policy_blanks(spark, workdir):
    table = seeded(spark, workdir)
    run_load(later(spark), table, LoadOptions(load_ts=T2, method="rows", null_policy="empty"))
    assert contents(table)["k1"] == {"a": "9", "b": ""}


def test_truncate_replaces(spark, workdir):
    table = seeded(spark, workdir)
    run_load(later(spark), table, LoadOptions(load_ts=T2, method="rows", mode="truncate"))
    assert contents(table) == {"k1": {"a": "9"}, "k3": {"a": "5", "b": "6"}}
    assert table.splits() == ["k2"]


def test_bulk_method_stores_key_cell(spark, workdir):
    table = seeded(spark, workdir, method="bulk")
    assert contents(table) == {"k1": {"a": "1", "b": "2", "rowkey": "k1"}, "k2": {"a": "3", "b": "", "rowkey": "k2"}}


def test_purge_then_load(spark, workdir):
    table = CellTable.create(spark, os.path.join(workdir, "t"), [])
    old = spark.createDataFrame([("k1", "1"), ("k2", "2")], "rowkey string, a string")
    run_load(old, table, LoadOptions(load_ts=dt.datetime(2024, 1, 1), method="rows"))
    fresh = spark.createDataFrame([("k2", "x")], "rowkey string, b string")
    run_load(fresh, table, LoadOptions(load_ts=T1, method="rows", mode="purge", as_of=dt.date(2024, 6, 30), days=30))
    assert contents(table) == {"k2": {"b": "x"}}


@pytest.mark.parametrize("opts", [dict(mode="merge"), dict(mode="purge", days=-1, as_of=dt.date(2024, 1, 1)), dict(mode="purge", as_of=dt.date(2024, 1, 1)), dict(method="api")])
def test_bad_options_change_nothing(spark, workdir, opts):
    table = seeded(spark, workdir)
    before = contents(table)
    with pytest.raises(ValueError):
        run_load(later(spark), table, LoadOptions(load_ts=T2, **opts))
    assert contents(table) == before


@pytest.mark.parametrize("bad_key", [None, ""])
def test_strict_load_refuses_bad_keys_before_writing(spark, workdir, bad_key):
    table = seeded(spark, workdir)
    before = (contents(table), table.generations())
    src = spark.createDataFrame([("k9", "1"), (bad_key, "2")], "rowkey string, a string")
    with pytest.raises(LoadRejected) as err:
        run_load(src, table, LoadOptions(load_ts=T2, strict_keys=True))
    assert ("1 null keys" in str(err.value)) == (bad_key is None)
    assert (contents(table), table.generations()) == before


def test_bad_keys_are_quarantined(spark, workdir):
    table = seeded(spark, workdir)
    src = spark.createDataFrame([("k9", "1"), (None, "2"), ("", "3")], "rowkey string, a string")
    q = os.path.join(workdir, "quarantine")
    report = run_load(src, table, LoadOptions(load_ts=T2, quarantine_path=q, method="rows"))
    assert (report.source_rows, report.null_keys, report.empty_keys, report.loaded_rows) == (3, 1, 1, 1)
    assert sorted(r["a"] for r in spark.read.parquet(q).collect()) == ["2", "3"]
    assert contents(table)["k9"] == {"a": "1"}


def test_missing_key_column(spark, workdir):
    table = seeded(spark, workdir)
    with pytest.raises(ValueError):
        run_load(spark.createDataFrame([("x",)], "id string"), table, LoadOptions(load_ts=T2))


def test_integer_key_is_text(spark, workdir):
    table = CellTable.create(spark, os.path.join(workdir, "t"), [])
    run_load(spark.createDataFrame([(7, "a")], "rowkey int, v string"), table, LoadOptions(load_ts=T1))
    assert contents(table) == {"7": {"rowkey": "7", "v": "a"}}


def test_failed_write_leaves_table_readable(spark, workdir):
    table = seeded(spark, workdir)
    before = contents(table)
    # The value column fails while the cells are being written.
    broken = later(spark).withColumn("a", F.when(F.col("rowkey") == "k3", F.raise_error(F.lit("boom"))).otherwise(F.col("a")))
    with pytest.raises(Exception):
        run_load(broken, table, LoadOptions(load_ts=T2, mode="truncate", preview=0))
    assert contents(table) == before


def test_unpublished_staging_is_invisible(spark, workdir):
    table = seeded(spark, workdir)
    before = contents(table)
    opts = LoadOptions(load_ts=T2, mode="truncate").validate()
    table.stage(source_cells(later(spark), opts))
    assert contents(table) == before


def test_empty_source(spark, workdir):
    table = seeded(spark, workdir)
    before = contents(table)
    empty = spark.createDataFrame([], "rowkey string, a string")
    run_load(empty, table, LoadOptions(load_ts=T2))
    assert contents(table) == before
    run_load(empty, table, LoadOptions(load_ts=T2, mode="truncate"))
    assert table.current().count() == 0


def test_rerun_with_same_time_adds_no_visible_versions(spark, workdir):
    table = seeded(spark, workdir)
    run_load(later(spark), table, LoadOptions(load_ts=T2))
    once = sorted(tuple(r) for r in table.current().collect())
    run_load(later(spark), table, LoadOptions(load_ts=T2))
    assert sorted(tuple(r) for r in table.current().collect()) == once


def test_layout_sorted_and_disjoint(spark, workdir):
    keys = [f"{c}{i:03d}" for c in "ABCDEFGH" for i in range(60)]
    cells = spark.createDataFrame([(k, "d", q, "v", T1) for k in keys for q in ("x", "a")], "rowkey string, family string, qualifier string, value string, ts timestamp_ntz")
    path = os.path.join(workdir, "export")
    write_sorted_cells(cells, path, ["C", "F"], n=4)
    per_range = {}
    for f in glob.glob(os.path.join(path, "range_id=*", "*.parquet")):
        t = pq.read_table(f).to_pylist()
        order = [(r["rowkey"], r["family"], r["qualifier"]) for r in t]
        assert order == sorted(order)
        per_range.setdefault(os.path.basename(os.path.dirname(f)), []).append((order[0][0], order[-1][0]))
    assert sorted(per_range) == ["range_id=0", "range_id=1", "range_id=2"]
    for spans in per_range.values():
        spans.sort()
        for (lo1, hi1), (lo2, hi2) in zip(spans, spans[1:]):
            assert hi1 < lo2
    back = spark.read.parquet(path)
    assert back.count() == len(keys) * 2
    assert back.where("(rowkey < 'C' AND range_id != 0) OR (rowkey >= 'F' AND range_id != 2)").count() == 0


def test_adopted_base_and_shadowing(spark, workdir):
    base = os.path.join(workdir, "base")
    spark.createDataFrame([("k1", "d", "a", "old", T1)], "rowkey string, family string, qualifier string, value string, ts timestamp_ntz").write.parquet(base)
    table = CellTable.create(spark, os.path.join(workdir, "t"), ["k"], base=base)
    assert contents(table) == {"k1": {"a": "old"}}
    run_load(spark.createDataFrame([("k2", "new")], "rowkey string, a string"), table, LoadOptions(load_ts=T2, mode="truncate", method="rows"))
    assert contents(table) == {"k2": {"a": "new"}}
    assert spark.read.parquet(base).count() == 1


def test_snapshot_is_read_without_resolution(spark, workdir):
    table = seeded(spark, workdir)
    run_load(later(spark), table, LoadOptions(load_ts=T2, method="rows", mode="truncate"))
    plan = table.current()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Aggregate" not in plan
    run_load(later(spark), table, LoadOptions(load_ts=T2, method="rows"))
    assert "Aggregate" in table.current()._jdf.queryExecution().executedPlan().toString()
    assert contents(table) == {"k1": {"a": "9"}, "k3": {"a": "5", "b": "6"}}


def test_compaction_keeps_contents(spark, workdir):
    table = seeded(spark, workdir)
    run_load(later(spark), table, LoadOptions(load_ts=T2, method="rows"))
    before = sorted(tuple(r) for r in table.current().collect())
    table.compact()
    assert table.generations()[-1][1] == "snapshot"
    assert sorted(tuple(r) for r in table.current().collect()) == before


def test_failed_purge_leaves_table_readable(spark, workdir):
    table = seeded(spark, workdir)
    before = (contents(table), table.generations())
    # The value column fails while the purge's new base is being written.
    broken = later(spark).withColumn("a", F.when(F.col("rowkey") == "k3", F.raise_error(F.lit("boom"))).otherwise(F.col("a")))
    with pytest.raises(Exception):
        run_load(broken, table, LoadOptions(load_ts=T2, mode="purge", as_of=dt.date(2024, 7, 31), days=1, preview=0))
    assert (contents(table), table.generations()) == before


def test_scan_prunes_ranges_and_keeps_bounds(spark, workdir):
    table = CellTable.create(spark, os.path.join(workdir, "t"), ["C", "F"])
    keys = [f"{c}{i}" for c in "ABCDEFGH" for i in range(3)]
    run_load(spark.createDataFrame([(k, "v") for k in keys], "rowkey string, a string"), table, LoadOptions(load_ts=T1, method="rows"))
    got = sorted(r["rowkey"] for r in table.scan("B1", "D1").collect())
    assert got == ["B1", "B2", "C0", "C1", "C2", "D0"]
    plan = table.scan("D0", "E9")._jdf.queryExecution().executedPlan().toString()
    assert "range_id" in plan and "PartitionFilters" in plan
    assert table.qualifiers() == ["a"]


def test_load_from_a_join_writes_few_files(spark, small, workdir):
    feed = spark.read.parquet(os.path.join(small, "segment_feed.parquet")).where("num_ntc is not null")
    profile = spark.read.parquet(os.path.join(small, "contract_profile.parquet")).select("cod_conta_contrato_dl", "plan_code")
    joined = feed.join(profile, "cod_conta_contrato_dl").select(F.col("num_ntc").alias("rowkey"), F.col("plan_code").cast("string").alias("plan"))
    table = CellTable.create(spark, os.path.join(workdir, "t"), [])
    run_load(joined, table, LoadOptions(load_ts=T1))
    assert len(glob.glob(os.path.join(table.visible()[-1], "**", "*.parquet"), recursive=True)) <= 8


def test_generation_stats(spark, workdir):
    base = os.path.join(workdir, "base")
    spark.createDataFrame([("k1", "d", "a", "old", T1), ("k1", "d", "b", "x", T1)], "rowkey string, family string, qualifier string, value string, ts timestamp_ntz").write.parquet(base)
    table = CellTable.create(spark, os.path.join(workdir, "t"), ["k2"], base=base)
    run_load(later(spark), table, LoadOptions(load_ts=T2, method="rows"))
    got = sorted((r["kind"], r["cells"], r["keys"], r["first_ts"], r["last_ts"]) for r in table.generation_stats().collect())
    assert got == [("adopted", 2, 1, T1, T1), ("append", 3, 2, T2, T2)]
    table.compact()
    assert [(r["kind"], r["cells"], r["keys"]) for r in table.generation_stats().collect()] == [("snapshot", 4, 2)]


def test_persisted_source_is_checked_and_written_alike(spark, workdir):
    table = CellTable.create(spark, os.path.join(workdir, "t"), [])
    # Keys that change on every evaluation unless the source is kept.
    src = spark.range(400).select(
        F.when(F.rand() < 0.5, F.lit(None)).otherwise(F.concat(F.lit("k"), F.col("id").cast("string"))).alias("rowkey"),
        F.lit("v").alias("a"),
    )
    report = run_load(src, table, LoadOptions(load_ts=T1, persist_source=True))
    assert report.null_keys + report.loaded_rows == 400
    assert table.current().where("qualifier = 'rowkey'").count() == report.loaded_rows


def test_loaded_files_are_sorted_and_disjoint(spark, workdir):
    table = CellTable.create(spark, os.path.join(workdir, "t"), ["C", "F"])
    keys = [f"{c}{i:03d}" for c in "ABCDEFGH" for i in range(50)]
    src = spark.createDataFrame([(k, "x", "y") for k in keys], "rowkey string, a string, b string").repartition(7)
    run_load(src, table, LoadOptions(load_ts=T1, num_partitions=5))
    spans = {}
    for f in glob.glob(os.path.join(table.visible()[-1], "range_id=*", "*.parquet")):
        order = [(r["rowkey"], r["family"], r["qualifier"]) for r in pq.read_table(f).to_pylist()]
        assert order == sorted(order)
        spans.setdefault(os.path.basename(os.path.dirname(f)), []).append((order[0][0], order[-1][0]))
    assert sorted(spans) == ["range_id=0", "range_id=1", "range_id=2"]
    for ranges in spans.values():
        ranges.sort()
        for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
            assert hi < lo


def test_any_column_type_loads_with_repeated_keys(spark, workdir):
    table = CellTable.create(spark, os.path.join(workdir, "t"), [])
    src = spark.sql(
        "select * from values ('k', map('a', 2), array(1), named_struct('x', 1), X'6869', null), "
        "('k', map('a', 1), array(1), named_struct('x', 1), X'6869', null), (null, map('b', 1), null, null, null, null) as t(rowkey, m, l, s, b, n)"
    )
    report = run_load(src, table, LoadOptions(load_ts=T1))
    assert (report.valid_rows, report.loaded_rows, report.dropped_duplicates, report.cells_written) == (2, 1, 1, 6)
    assert contents(table) == {"k": {"rowkey": "k", "m": "{a -> 1}", "l": "[1]", "s": "{1}", "b": "aGk=", "n": ""}}
    # Rows without a key are kept beside the table unless a folder is named.
    assert report.quarantine.startswith(table.path)
    assert [r["m"] for r in spark.read.parquet(report.quarantine).collect()] == ["{b -> 1}"]


def test_purge_run_again_counts_the_same(spark, workdir):
    table = seeded(spark, workdir)
    src = spark.createDataFrame([("k8", "1"), ("k9", None)], "rowkey string, a string")
    reports = [
        run_load(src, table, LoadOptions(load_ts=T2, mode="purge", method="rows", as_of=T2.date(), days=1)) for _ in range(2)
    ]
    # A row without any value has no cells, but is no duplicate.
    assert [(r.loaded_rows, r.dropped_duplicates, r.cells_written) for r in reports] == [(2, 0, 1)] * 2


def test_stopped_write_then_rerun(spark, workdir):
    table, other = seeded(spark, os.path.join(workdir, "a")), seeded(spark, os.path.join(workdir, "b"))
    before = contents(table)
    # One task fails after others have written their files.
    cells = rows_to_cells(later(spark), load_ts=T2)
    last = cells.agg(F.max("rowkey")).first()[0]
    broken = F.when(F.col("rowkey") == last, F.raise_error(F.lit("stopped"))).otherwise(F.col("value")).cast("string")
    with pytest.raises(Exception):
        table.append(cells.withColumn("value", broken), n=2)
    assert contents(table) == before
    assert os.listdir(os.path.join(table.path, "_staging")) == []
    run_load(later(spark), table, LoadOptions(load_ts=T2))
    run_load(later(spark), other, LoadOptions(load_ts=T2))
    assert contents(table) == contents(other)
