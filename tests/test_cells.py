import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cellar.operators import cells

T1 = dt.datetime(2024, 7, 1)
CELL = "rowkey string, family string, qualifier string, value string, ts timestamp_ntz"


def test_bulk_cells_include_key_and_blank_nulls(spark):
    df = spark.createDataFrame([("k1", "x", "2"), ("k2", "z", None)], "rowkey string, a string, b string")
    got = sorted(tuple(r) for r in cells.rows_to_cells(df, load_ts=T1).collect())
    assert got == [
        ("k1", "d", "a", "x", T1),
        ("k1", "d", "b", "2", T1),
        ("k1", "d", "rowkey", "k1", T1),
        ("k2", "d", "a", "z", T1),
        ("k2", "d", "b", "", T1),
        ("k2", "d", "rowkey", "k2", T1),
    ]


def test_row_method_cells_skip_nulls_and_key(spark):
    df = spark.createDataFrame([("k1", "x", "2"), ("k2", "z", None), ("k3", None, None), ("k4", "", None)], "rowkey string, a string, b string")
    got = sorted(tuple(r)[:4] for r in cells.rows_to_cells(df, load_ts=T1, key_as_cell=False, null_policy="skip").collect())
    assert got == [("k1", "d", "a", "x"), ("k1", "d", "b", "2"), ("k2", "d", "a", "z"), ("k4", "d", "a", "")]


def test_awkward_column_names(spark):
    df = spark.createDataFrame([(7, "v", "t", "f", "dot")], "rowkey int, value string, ts string, family string, `a.b` string")
    got = sorted((r["rowkey"], r["qualifier"], r["value"]) for r in cells.rows_to_cells(df, load_ts=T1).collect())
    assert got == [("7", "a.b", "dot"), ("7", "family", "f"), ("7", "rowkey", "7"), ("7", "ts", "t"), ("7", "value", "v")]


def test_key_only_source(spark):
    df = spark.createDataFrame([("k1",), ("k2",)], "rowkey string")
    assert cells.rows_to_cells(df, load_ts=T1).count() == 2
    assert cells.rows_to_cells(df, load_ts=T1, key_as_cell=False).count() == 0


def test_current_cells_latest_then_greater_value(spark):
    t0, t9 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 9)
    rows = [
        ("k", "d", "a", "old", t0),
        ("k", "d", "a", "new", t9),
        ("k", "d", "b", "x", t9),
        ("k", "d", "b", "y", t9),
        ("k", "d", "b", "y", t9),
        ("k", "d", "c", "", t9),
        ("k", "d", "c", "z", t0),
        ("k", "h", "a", "other family", t0),
    ]
    got = sorted(tuple(r) for r in cells.current_cells(spark.createDataFrame(rows, CELL)).collect())
    assert got == [("k", "d", "a", "new", t9), ("k", "d", "b", "y", t9), ("k", "d", "c", "", t9), ("k", "h", "a", "other family", t0)]


def test_cells_to_rows_reads_back_current_values(spark):
    t0, t9 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 9)
    rows = [("k1", "d", "a", "1", t0), ("k1", "d", "a", "9", t9), ("k1", "d", "rowkey", "k1", t0), ("k2", "d", "rowkey", "k2", t0), ("k3", "h", "a", "h", t0)]
    got = sorted(tuple(r) for r in cells.cells_to_rows(spark.createDataFrame(rows, CELL), ["a", "b"]).collect())
    assert got == [("k1", "9", None), ("k2", None, None)]


def test_version_history_numbers_distinct_versions(spark):
    t0, t9 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 9)
    rows = [("k", "d", "a", "1", t0), ("k", "d", "a", "1", t0), ("k", "d", "a", "2", t9), ("k", "d", "a", "3", t9)]
    got = [tuple(r)[3:5] for r in cells.cell_version_history(spark.createDataFrame(rows, CELL)).orderBy("version").collect()]
    assert got == [(1, "3"), (2, "2"), (3, "1")]


def test_scan_and_snapshot(spark):
    t = [dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 31, 23, 59, 59, 999999), dt.datetime(2024, 4, 1)]
    rows = [("k", "d", "a", str(i), x) for i, x in enumerate(t)]
    df = spark.createDataFrame(rows, CELL)
    assert sorted(r["value"] for r in cells.scan_time_range(df, t[0], t[2]).collect()) == ["0", "1"]
    assert [r["value"] for r in cells.snapshot_as_of(df, t[1]).collect()] == ["1"]


def test_encode_round_trip(spark):
    rows = [("ké", "d", "q", "😀 | ,", T1), ("k", "d", "q", "", T1)]
    enc = cells.encode_cells(spark.createDataFrame(rows, CELL)).collect()
    assert sorted((bytes(r["rowkey"]).decode("utf-8"), bytes(r["value"]).decode("utf-8")) for r in enc) == [("k", ""), ("ké", "😀 | ,")]
    assert [len(bytes(r["value"])) for r in enc if bytes(r["rowkey"]) == b"k"] == [0]


texts = st.one_of(st.none(), st.text(max_size=6))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.text(min_size=1, max_size=5), st.tuples(texts, texts), max_size=8))
def test_rows_to_cells_to_rows_is_identity(spark, data):
    """Bulk cells read back give the source with nulls as ''; row-method cells give it unchanged."""
    rows = [(k, a, b) for k, (a, b) in data.items()]
    df = spark.createDataFrame(rows, "rowkey string, a string, b string")
    bulk = cells.cells_to_rows(cells.rows_to_cells(df, load_ts=T1), ["a", "b"]).collect()
    assert sorted(tuple(r) for r in bulk) == sorted((k, a or "", b or "") for k, a, b in rows)
    row_way = cells.cells_to_rows(cells.rows_to_cells(df, load_ts=T1, key_as_cell=False, null_policy="skip"), ["a", "b"]).collect()
    assert sorted(tuple(r) for r in row_way) == sorted((k, a, b) for k, a, b in rows if a is not None or b is not None)
