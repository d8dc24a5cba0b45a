import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellar.operators import ranges


def test_key_order_and_range_ids(spark):
    keys = ["10", "2", "B", "a", "é", "～", "\U0001f600"]
    df = spark.createDataFrame([(k,) for k in reversed(keys)], "rowkey string")
    assert [r[0] for r in df.orderBy("rowkey").collect()] == keys
    got = {r["rowkey"]: r["range_id"] for r in ranges.assign_key_ranges(df, ["2", "a"]).collect()}
    assert [got[k] for k in keys] == [0, 1, 1, 2, 2, 2, 2]


def brute_range(key, splits):
    b = key.encode("utf-8")
    return sum(1 for s in splits if s.encode("utf-8") <= b)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(max_size=4), max_size=40), st.lists(st.text(max_size=4), min_size=1, max_size=40))
def test_range_id_matches_counting(spark, splits, keys):
    df = spark.createDataFrame([(k,) for k in keys], "rowkey string")
    got = [tuple(r) for r in df.select("rowkey", ranges.range_id_column(F.col("rowkey"), splits)).collect()]
    assert got == [(k, brute_range(k, splits)) for k in keys]


def test_range_bounds_cover_scan(spark):
    splits = ["CRB|5", "NXT", "PRM|5", "SGV|5"]
    assert ranges.range_bounds(splits, "NXT", "PRM") == (2, 2)
    assert ranges.range_bounds(splits, None, "CRB|5") == (0, 0)
    assert ranges.range_bounds(splits, "A", None) == (0, 4)


def test_repartition_sorted_parts_are_sorted_and_disjoint(spark):
    rnd = random.Random(1)
    df = spark.createDataFrame([(f"k{rnd.randint(0, 10**6):07d}", i) for i in range(500)], "rowkey string, v int")
    out = ranges.repartition_sorted(df, "rowkey", 3)
    parts = out.rdd.glom().map(lambda rows: [r["rowkey"] for r in rows]).collect()
    assert len(parts) <= 3 and sum(map(len, parts)) == 500
    nonempty = [p for p in parts if p]
    for p in nonempty:
        assert p == sorted(p)
    for a, b in zip(nonempty, nonempty[1:]):
        assert a[-1] <= b[0]


def test_choose_split_points_is_exact(spark):
    rnd = random.Random(5)
    keys = [f"{rnd.choice('ABCabc')}{rnd.randint(0, 9999)}" for _ in range(997)]
    df = spark.createDataFrame([(k,) for k in keys + keys[:50]], "rowkey string")
    got = [r["split_key"] for r in ranges.choose_split_points(df, 5).orderBy("split_no").collect()]
    distinct = sorted(set(keys), key=lambda s: s.encode("utf-8"))
    n = len(distinct)
    assert got == [distinct[(i * n) // 5] for i in range(1, 5)]


def test_rows_per_key_range_lists_empty_ranges(spark):
    import datetime as dt

    rows = [("A", "d", "q", "v", dt.datetime(2024, 1, 1)), ("A", "d", "r", "v", dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "rowkey string, family string, qualifier string, value string, ts timestamp_ntz")
    got = [tuple(r) for r in ranges.rows_per_key_range(df, ["B", "C"]).orderBy("range_id").collect()]
    assert got == [(0, 1, 2, "A", "A"), (1, 0, 0, None, None), (2, 0, 0, None, None)]
