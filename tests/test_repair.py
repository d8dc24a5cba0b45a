"""Repairs of a table: results, what is rewritten, and tables that survive a failed repair."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from cellar import CellTable
from cellar.functions.keys import clean_feed_key
from cellar.plans import repair, repair_jobs
from cellar.schema import CELL_COLUMNS
from cellar.sinks.index import ValueIndex

SCHEMA = "rowkey string, family string, qualifier string, value string, ts timestamp_ntz"
T1, T2, T3 = (dt.datetime(2024, m, 1) for m in (1, 2, 3))
FIRST = [("a", "d", "v", "1", T1), ("m", "d", "v", "1", T1), ("z", "d", "v", "1", T1), ("z", "h", "w", "", T1)]
SECOND = [("a", "d", "v", "2", T2), ("a", "h", "w", "2", T2), ("b", "d", "v", "2", T2)]


@pytest.fixture()
def table(spark, workdir):
    table = CellTable.create(spark, os.path.join(workdir, "t"), ["h", "p"])
    table.replace(spark.createDataFrame(FIRST, SCHEMA), unique=True)
    table.append(spark.createDataFrame(SECOND, SCHEMA))
    return table


def cells(table):
    return {tuple(r) for r in table.current().select(*CELL_COLUMNS).collect()}


def rewritten(table):
    """Key ranges in the newest generation."""
    return sorted(os.path.basename(p) for p in glob.glob(f"{table.path}/{table.generations()[-1][3]}/range_id=*"))


def test_undone_load_gives_back_what_it_overwrote(spark, table):
    assert repair.latest_load(table.versions(), T2) == T1 and repair.latest_load(table.versions(), T1) is None
    repair.undo_load(table, T1)
    assert cells(table) == set(SECOND)
    assert rewritten(table) == ["range_id=0"], "ranges that are empty now need no files"
    table.append(spark.createDataFrame([("m", "d", "v", "3", T3)], SCHEMA))
    repair.undo_load(table, T2)
    assert cells(table) == {("m", "d", "v", "3", T3)}
    assert repair.undo_load(table, T2) is None


def test_only_ranges_with_the_load_are_rewritten(table):
    repair.undo_load(table, T2)
    assert cells(table) == set(FIRST) and rewritten(table) == ["range_id=0"]
    assert {r["kind"]: r["cells"] for r in table.generation_stats().collect()} == {"snapshot": 3, "ranges": 1}
    table.compact()
    assert cells(table) == set(FIRST)


def test_deleted_rows_lose_every_family_and_others_keep_their_versions(spark, table):
    repair.delete_rows(table, spark.createDataFrame([("z",), (None,), ("z",), ("nowhere",)], "rowkey string"))
    assert {c[0] for c in cells(table)} == {"a", "b", "m"}
    assert table.versions().where("rowkey = 'a' and family = 'd'").count() == 2
    assert repair.delete_rows(table, spark.createDataFrame([], "rowkey string")) is None


def test_contracts_are_closed_only_if_every_profile_says_so(spark):
    rows = [("1", False), ("1", False), ("2", False), ("2", True), ("3", None), ("4", False), ("4", None), ("", False), (None, False)]
    profiles = spark.createDataFrame(rows, "cod_conta_contrato_dl string, is_active boolean")
    assert [r[0] for r in repair_jobs.closed_contracts(profiles).collect()] == ["1"]


def test_rows_under_several_spellings_become_one(spark, workdir):
    table = CellTable.create(spark, os.path.join(workdir, "k"), ["M"])
    rows = [
        (" nx|1.2-3/4|7 | 9", "d", "v", "old", T1),
        (" nx|1.2-3/4|7 | 9", "d", "rowkey", " nx|1.2-3/4|7 | 9", T1),
        ("NX|1234|7|9", "d", "v", "new", T2),
        ("é |1|2|3", "d", "v", "x", T1),
        ("a|b|c|d|e ", "d", "v", "x", T1),
        (" |||", "d", "v", "x", T1),
    ]
    table.append(spark.createDataFrame(rows, SCHEMA))
    assert repair.rekey_table(table, clean_feed_key)
    want = {("NX|1234|7|9", "v", "new"), ("NX|1234|7|9", "rowkey", "NX|1234|7|9"), ("é|1|2|3", "v", "x"), ("a|b|c|d|e ", "v", "x"), ("|||", "v", "x")}
    assert {(r["rowkey"], r["qualifier"], r["value"]) for r in table.current().collect()} == want
    before = table.generations()
    assert repair.rekey_table(table, clean_feed_key) is None and table.generations() == before
    assert table.versions().where((F.col("rowkey") >= "M") != (F.col("range_id") == 1)).count() == 0


@pytest.mark.parametrize("name", ["undo", "delete", "rekey"])
def test_a_failed_repair_leaves_the_table_as_it_was(spark, table, monkeypatch, name):
    before, generations = cells(table), table.generations()
    versions = table.versions
    # The write itself fails, after the repair has found out what to rewrite.
    broken = F.when(F.col("value") == "1", F.raise_error(F.lit("disk full"))).otherwise(F.col("value")).cast("string")
    stage = CellTable.stage
    monkeypatch.setattr(CellTable, "stage", lambda self, df, *a, **k: stage(self, df.withColumn("value", broken), *a, **k))
    run = {
        "undo": lambda: repair.undo_load(table, T2),
        "delete": lambda: repair.delete_rows(table, spark.createDataFrame([("b",)], "rowkey string")),
        "rekey": lambda: repair.rekey_table(table, F.upper),
    }[name]
    with pytest.raises(Exception, match="disk full"):
        run()
    monkeypatch.undo()
    assert cells(table) == before and table.generations() == generations and versions().count() == 7
    assert glob.glob(f"{table.path}/_staging/*") == []


def test_lookup_of_one_value_reads_few_files(spark, workdir):
    # One document holds a third of all row keys.
    doc = F.when(F.col("id") % 3 == 0, F.lit("5000")).otherwise(F.lpad(F.col("id").cast("string"), 4, "0"))
    entries = spark.range(9000).select(doc.alias("document"), F.concat(F.lit("k"), "id").alias("rowkey"))
    index = ValueIndex(spark, os.path.join(workdir, "index"), "document")
    index.build(entries.union(entries.limit(100)), parts=12)
    assert index.entries().count() == 9000
    few = index.lookup(["0001"])
    assert [tuple(r) for r in few.collect()] == [("0001", "k1")] and len(few.inputFiles()) == 1 < len(index.entries().inputFiles())
    hot = index.lookup(["5000", "nobody"])
    assert hot.count() == 3001 and 3 <= len(hot.inputFiles()) <= 6
    assert index.lookup(["~"]).count() == index.lookup([]).count() == 0
    index.build(entries.where("rowkey = 'k1'"))
    assert index.entries().count() == 1


def test_synced_table_writes_only_what_differs(spark, table):
    wanted = spark.createDataFrame([("a", "d", "v", "2", T3), ("m", "d", "v", "9", T3), ("m", "d", "w", "", T3), ("z", "d", "v", "1", T3), ("z", "h", "w", "", T3)], SCHEMA)
    repair.sync_table(table, wanted)
    assert cells(table) == {("a", "d", "v", "2", T2), ("m", "d", "v", "9", T3), ("m", "d", "w", "", T3), ("z", "d", "v", "1", T1), ("z", "h", "w", "", T1)}
    assert rewritten(table) == ["range_id=0", "range_id=1"], "range 2 holds no difference"
    assert repair.sync_table(table, wanted.withColumn("ts", F.lit(T3) + F.expr("interval 1 day"))) is None


def test_expiry_spares_what_a_reader_uses(spark, table):
    reader = table.open_reader()
    pending, before = reader.current(), cells(table)
    table.replace(spark.createDataFrame([("n", "d", "v", "5", T3)], SCHEMA))
    other = CellTable.open(spark, table.path)
    assert table.expire() == [] and {tuple(r) for r in pending.collect()} == before
    reader.close()
    assert other.expire() == [], "generations of another job are left alone"
    assert len(table.expire()) == 2 and len(table.generations()) == 1
    assert cells(table) == {("n", "d", "v", "5", T3)}
    with pytest.raises(TypeError):
        reader.append(spark.createDataFrame([], SCHEMA))
