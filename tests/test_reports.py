import datetime as dt

from cellar.operators import cells, compare, keys, reports

CELL = "rowkey string, family string, qualifier string, value string, ts timestamp_ntz"
D1, D2, D3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 12, 30, 5)


def store(spark):
    rows = [
        ("k1", "d", "rowkey", "k1", D1),
        ("k1", "d", "a", "", D1),
        ("k1", "d", "b", "", D2),
        ("k2", "d", "a", "x", D1),
        ("k2", "d", "a", "x", D2),
        ("k2", "d", "a", "y", D3),
        ("k2", "d", "a", "y", D3),
        ("k3", "h", "a", "z", D2),
        ("k4", "d", "rowkey", "k4", D1),
    ]
    return spark.createDataFrame(rows, CELL)


def test_qualifier_coverage(spark):
    got = {(r[0], r[1]): tuple(r)[2:] for r in reports.qualifier_coverage(cells.current_cells(store(spark))).collect()}
    assert got == {("d", "rowkey"): (2, 0, 2), ("d", "a"): (2, 1, 2), ("d", "b"): (1, 1, 1), ("h", "a"): (1, 0, 1)}


def test_hot_row_keys_ties_by_key(spark):
    got = [tuple(r) for r in reports.hot_row_keys(store(spark), 3).collect()]
    assert got == [(1, "k2", 4, 1), (2, "k1", 3, 3), (3, "k3", 1, 1)]


def test_blank_rows(spark):
    got = sorted(tuple(r) for r in reports.blank_rows(cells.current_cells(store(spark))).collect())
    assert got == [("k1", True, 2), ("k4", True, 0)]


def test_date_stamps_use_calendar_year(spark):
    got = {r["ts"]: (r["day_stamp"], r["month_stamp"], r["cells"]) for r in reports.date_stamps(store(spark)).collect()}
    assert got[D3] == ("20241230", "202412", 2) and got[D1] == ("20240101", "202401", 4)


def test_rows_get_date_stamps(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 12, 30, 23, 59),), (None,)], "t timestamp_ntz")
    got = [(r["day_stamp"], r["month_stamp"]) for r in reports.with_date_stamps(df, "t").collect()]
    assert got == [("20241230", "202412"), (None, None)]


def test_load_churn(spark):
    got = {r["ts"]: tuple(r)[1:] for r in reports.load_churn(store(spark)).collect()}
    assert got[D1] == (4, 4, 0, 0, 3)
    assert got[D2] == (3, 2, 0, 1, 3)
    assert got[D3] == (1, 0, 1, 0, 1)


def test_rows_changed_since(spark):
    got = sorted(tuple(r) for r in cells.rows_changed_since(cells.current_cells(store(spark)), D2).collect())
    assert got == [("k1", 1, D2), ("k2", 1, D3), ("k3", 1, D2)]


def test_hot_values_with_null_values_and_ties(spark):
    rows = [("d1", "k1"), ("d1", "k2"), ("d2", "k3"), ("d2", None), (None, "k4"), (None, "k5"), ("d0", "k6")]
    df = spark.createDataFrame(rows, "doc string, rowkey string")
    got = [tuple(r) for r in reports.hot_values(df, "doc", n=2).collect()]
    assert got == [(1, "d1", 2, 2 / 7, 2), (2, "d2", 2, 2 / 7, 1)]


def test_superseded_rows_skip_unjudged(spark):
    rows = [("k", D1), ("k", D2), ("k", D2), ("k", None), (None, D1), ("j", D1)]
    df = spark.createDataFrame(rows, "rowkey string, day timestamp_ntz")
    got = [tuple(r) for r in keys.superseded_rows(df, "day").collect()]
    assert got == [("k", D1, D2)]


def test_change_set_and_key_comparisons(spark):
    current = cells.current_cells(store(spark))
    incoming = spark.createDataFrame([("k2", "d", "a", "y", D3), ("k1", "d", "a", "new", D3), ("k9", "d", "a", "n", D3)], CELL)
    got = sorted(tuple(r) for r in compare.change_set(incoming, current).collect())
    assert got == [("k1", "a", "", "new", "update"), ("k2", "a", "y", "y", "same"), ("k9", "a", None, "n", "insert")]
    src = spark.createDataFrame([("k1",), ("k9",), (None,), ("k9",)], "rowkey string")
    assert [r[0] for r in compare.new_keys(src, store(spark)).collect()] == ["k9"]
    assert sorted(r[0] for r in compare.stale_keys(store(spark), src).collect()) == ["k2", "k3", "k4"]


def test_reconcile_reports_every_difference(spark):
    source = spark.createDataFrame([("k1", None, "2"), ("k2", "x", "y")], "rowkey string, a string, b string")
    stored = spark.createDataFrame([("k1", "", "9"), ("k2", "x", None)], "rowkey string, a string, b string")
    got = sorted(tuple(r) for r in compare.reconcile(source, stored, ["a", "b"]).collect())
    assert got == [("k1", "b", "2", "9"), ("k2", "b", "y", None)]
