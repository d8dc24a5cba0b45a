import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cellar import CellTable, LoadOptions, run_load
from cellar.operators import filter_rows, load_append, load_purge, load_truncate, map_columns, project_rename
from cellar.operators.cells import rows_to_cells
from cellar.sinks.export import bulk_write_cells, write_keyed_rows

CELL = "rowkey string, family string, qualifier string, value string, ts timestamp_ntz"
OLD, T1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 7, 1)


def test_project_rename_and_filter(spark):
    df = spark.createDataFrame([("1", "2", "x"), ("3", "2", "y"), ("5", "1", "z")], "a string, seg string, b string")
    out = project_rename(filter_rows(df, F.col("seg") == "2"), {"b": "renamed", "a": "key"})
    assert out.columns == ["renamed", "key"]
    assert sorted(tuple(r) for r in out.collect()) == [("x", "1"), ("y", "3")]
    with pytest.raises(ValueError):
        project_rename(df, {"nope": "x"})


def test_map_columns_wide_form(spark):
    df = spark.createDataFrame([(7, "a", 1.5, None)], "id int, name string, score double, note string")
    out = map_columns(df, "id", "d")
    assert out.columns == ["rowkey", "d:name", "d:score", "d:note"]
    assert tuple(out.first()) == ("7", "a", "1.5", None)


def versions(spark):
    rows = [("k1", "d", "a", "1", OLD), ("k1", "d", "b", "2", OLD), ("k2", "d", "a", "3", T1 - dt.timedelta(days=1))]
    return spark.createDataFrame(rows, CELL)


def incoming(spark):
    src = spark.createDataFrame([("k1", "9", None), ("k3", "5", "6")], "rowkey string, a string, b string")
    return rows_to_cells(src, load_ts=T1, key_as_cell=False, null_policy="skip")


def cells_of(df):
    return sorted(tuple(r)[:4] for r in df.collect())


@pytest.mark.parametrize("mode", ["append", "truncate", "purge"])
def test_modes_match_what_a_load_persists(spark, workdir, mode):
    base = os.path.join(workdir, "base")
    versions(spark).write.parquet(base)
    table = CellTable.create(spark, os.path.join(workdir, "t"), ["k2"], base=base)
    src = spark.createDataFrame([("k1", "9", None), ("k3", "5", "6")], "rowkey string, a string, b string")
    run_load(src, table, LoadOptions(load_ts=T1, method="rows", mode=mode, as_of=dt.date(2024, 6, 30), days=30))
    if mode == "append":
        want = load_append(versions(spark), incoming(spark))
    elif mode == "truncate":
        want = load_truncate(incoming(spark))
    else:
        want = load_purge(versions(spark), incoming(spark), dt.date(2024, 6, 30), 30)
    assert cells_of(table.current()) == cells_of(want)


def test_purge_mode_expected_rows(spark):
    got = cells_of(load_purge(versions(spark), incoming(spark), dt.date(2024, 6, 30), 30))
    assert got == [("k1", "d", "a", "9"), ("k2", "d", "a", "3"), ("k3", "d", "a", "5"), ("k3", "d", "b", "6")]


def test_bulk_write_cells_reads_back(spark, workdir):
    path = os.path.join(workdir, "export")
    back = bulk_write_cells(incoming(spark), path, ["k2"])
    assert sorted((r["rowkey"], r["range_id"]) for r in back.collect()) == [("k1", 0), ("k3", 1), ("k3", 1)]
    with pytest.raises(Exception):
        bulk_write_cells(incoming(spark).withColumn("value", F.raise_error(F.lit("stopped")).cast("string")), path, ["k2"])
    assert CellTable.open(spark, path).versions().count() == 3
    assert os.listdir(os.path.join(path, "_staging")) == []
    again = bulk_write_cells(incoming(spark).where("rowkey = 'k3'").withColumn("value", F.lit("new")), path, ["k2"])
    assert [(r["rowkey"], r["value"]) for r in again.collect()] == [("k3", "new")] * 2


def test_load_sql_creates_then_reuses_the_table(spark, workdir):
    from cellar import load_sql

    spark.createDataFrame([("k1", "a"), ("k2", "b")], "id string, v string").createOrReplaceTempView("load_sql_src")
    target = os.path.join(workdir, "t")
    first = load_sql(spark, "select id as rowkey, v from load_sql_src", target, ["k2"], load_ts=OLD)
    assert (first.source_rows, first.loaded_rows, first.cells_written) == (2, 2, 4)
    load_sql(spark, "select id as rowkey, upper(v) as v from load_sql_src where id = 'k2'", target, ["zzz"], load_ts=T1, method="rows")
    table = CellTable.open(spark, target)
    assert table.splits() == ["k2"]
    assert cells_of(table.current().where("qualifier = 'v'")) == [("k1", "d", "v", "a"), ("k2", "d", "v", "B")]


def test_write_keyed_rows_is_the_row_method(spark, workdir):
    table = CellTable.create(spark, os.path.join(workdir, "t"), [])
    src = spark.createDataFrame([("k1", "x", None)], "rowkey string, a string, b string")
    report = write_keyed_rows(src, table, load_ts=T1)
    assert report.cells_written == 1
    assert cells_of(table.current()) == [("k1", "d", "a", "x")]
