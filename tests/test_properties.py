"""Properties of loads: idempotence and independence from partitioning and input order."""

import datetime as dt
import os
import random

import pytest

from cellar import CellTable, LoadOptions, run_load

T1, T2 = dt.datetime(2024, 7, 1), dt.datetime(2024, 7, 2)
AS_OF = dt.date(2024, 7, 31)
SRC = "rowkey string, a string, b string"


def random_rows(seed, n=120):
    rnd = random.Random(seed)
    return [(rnd.choice([f"k{i}" for i in range(40)] + [None, ""]), rnd.choice(["x", "y", None, ""]), rnd.choice(["1", "2", None])) for _ in range(n)]


def current(table):
    return sorted(tuple(r) for r in table.current().collect())


def fresh(spark, workdir, name, splits=("k2", "k5")):
    return CellTable.create(spark, os.path.join(workdir, name), list(splits))


@pytest.mark.parametrize("method", ["bulk", "rows"])
def test_append_twice_equals_once(spark, workdir, method):
    rows = random_rows(1)
    table = fresh(spark, workdir, "t")
    run_load(spark.createDataFrame(random_rows(2), SRC), table, LoadOptions(load_ts=T1, method=method))
    run_load(spark.createDataFrame(rows, SRC), table, LoadOptions(load_ts=T2, method=method))
    once = current(table)
    run_load(spark.createDataFrame(rows, SRC), table, LoadOptions(load_ts=T2, method=method))
    assert current(table) == once


def test_purge_twice_equals_once(spark, workdir):
    table = fresh(spark, workdir, "t")
    run_load(spark.createDataFrame(random_rows(3), SRC), table, LoadOptions(load_ts=dt.datetime(2024, 6, 1)))
    run_load(spark.createDataFrame(random_rows(4), SRC), table, LoadOptions(load_ts=dt.datetime(2024, 7, 20)))
    new = spark.createDataFrame(random_rows(5, 30), SRC)
    opts = dict(load_ts=dt.datetime(2024, 7, 30), mode="purge", as_of=AS_OF, days=30)
    run_load(new, table, LoadOptions(**opts))
    once = current(table)
    run_load(new, table, LoadOptions(**opts))
    assert current(table) == once


@pytest.mark.parametrize("mode", ["append", "truncate", "purge"])
def test_result_does_not_depend_on_partitions_or_order(spark, workdir, mode):
    base_rows, rows = random_rows(6), random_rows(7)
    results = []
    for i, (n, shuffle) in enumerate([(None, 0), (1, 1), (5, 2)]):
        table = fresh(spark, workdir, f"t{i}")
        run_load(spark.createDataFrame(base_rows, SRC), table, LoadOptions(load_ts=dt.datetime(2024, 6, 1)))
        shuffled = rows[:]
        random.Random(shuffle).shuffle(shuffled)
        src = spark.createDataFrame(shuffled, SRC).repartition(3 + shuffle)
        run_load(src, table, LoadOptions(load_ts=T2, mode=mode, num_partitions=n, as_of=AS_OF, days=45))
        results.append(current(table))
    assert results[0] == results[1] == results[2]
