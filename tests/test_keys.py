import random

from cellar.operators import keys
from cellar.schema import FEED_COLUMNS, QUALIFIERS
from cellar.sources.feed import segment_extract, with_composite_key

FEED_SCHEMA = ", ".join(f"{c} string" for c in FEED_COLUMNS)


def feed_row(parts, segment, filler="x"):
    row = {c: filler for c in FEED_COLUMNS}
    row.update(dict(zip(FEED_COLUMNS[:4], parts)))
    row["cod_segmentacao_im"] = segment
    return tuple(row[c] for c in FEED_COLUMNS)


def test_example_query_keeps_segment_two(spark):
    rows = [
        feed_row(("A", "001", "10", "C1"), "2"),
        feed_row(("A", "002", "10", "C2"), "2"),
        feed_row(("A", "003", "10", "C3"), "1"),
        feed_row(("A", "004", "10", "C4"), " 2"),
        feed_row(("A", "005", "10", "C5"), "02"),
        feed_row(("A", "006", "10", "C6"), None),
    ]
    out = segment_extract(spark.createDataFrame(rows, FEED_SCHEMA))
    assert out.columns == ["rowkey"] + QUALIFIERS
    got = sorted(r["rowkey"] for r in out.collect())
    assert got == ["A|001|10|C1", "A|002|10|C2"]
    first = out.where("rowkey = 'A|001|10|C1'").first()
    assert (first["origin"], first["numCpf"], first["operatorCode"], first["contractNumber"]) == ("A", "001", "10", "C1")


def test_key_parts_are_kept_as_stored(spark):
    rows = [feed_row(("sgv ", " 1", "01", "a|b"), "2"), feed_row(("SGV", "", "011", "9"), "2"), feed_row((None, "1", "1", "1"), "2")]
    got = sorted((r["rowkey"] or "<null>") for r in segment_extract(spark.createDataFrame(rows, FEED_SCHEMA)).collect())
    assert got == ["<null>", "SGV||011|9", "sgv | 1|01|a|b"]


def test_check_row_keys_counts(spark):
    df = spark.createDataFrame([("a",), (None,), ("",), (" ",), ("a",)], "rowkey string")
    assert keys.check_row_keys(df).first().asDict() == {"total_rows": 5, "null_keys": 1, "empty_keys": 1, "valid_keys": 3}


def test_dedup_survivor_and_nulls(spark):
    df = spark.createDataFrame([("k1", "y", "1"), ("k1", "x", "2"), ("k1", None, "3"), ("k2", "z", None), (None, "a", "a")], "rowkey string, a string, b string")
    got = sorted(tuple(r) for r in keys.dedup_by_row_key(df).collect())
    assert got == [("k1", "x", "2"), ("k2", "z", None)]


def test_dedup_nulls_last_and_bytes_order(spark):
    # 'B' (0x42) sorts before 'a' (0x61); a null loses to any value.
    df = spark.createDataFrame([("k", None, "1"), ("k", "a", "1"), ("k", "B", "9"), ("k", "B", "10")], "rowkey string, a string, b string")
    assert tuple(keys.dedup_by_row_key(df).first()) == ("k", "B", "10")


def test_dedup_does_not_depend_on_input_order(spark):
    rnd = random.Random(7)
    rows = [(f"k{rnd.randint(0, 5)}", rnd.choice(["a", "b", None, ""]), rnd.choice(["1", "2", None])) for _ in range(200)]
    expect = None
    for seed in range(3):
        rnd.shuffle(rows)
        df = spark.createDataFrame(rows, "rowkey string, a string, b string").repartition(4 + seed)
        got = sorted(tuple(r) for r in keys.dedup_by_row_key(df).collect())
        expect = expect or got
        assert got == expect


def brute_duplicates(rows, cols):
    groups = {}
    for r in rows:
        if r[0] is not None:
            groups.setdefault(r[0], []).append(r)
    out = {}
    for k, rs in groups.items():
        if len(rs) > 1:
            differing = sorted(c for i, c in enumerate(cols) if len({r[i + 1] for r in rs}) > 1)
            out[k] = (len(rs), len(set(rs)), differing)
    return out


def test_duplicate_key_report_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["k1", "k2", "k3", None]), rnd.choice(["x", None]), rnd.choice(["1", "2"])) for _ in range(60)]
    rows += [("solo", "x", "1")]
    df = spark.createDataFrame(rows, "rowkey string, b string, a string")
    got = {r["rowkey"]: (r["rows"], r["distinct_rows"], list(r["differing_columns"])) for r in keys.duplicate_key_report(df).collect()}
    assert got == brute_duplicates(rows, ["b", "a"])


def test_quarantine_names_first_missing_part(spark):
    rows = [feed_row((None, None, "1", "1"), "2"), feed_row(("A", "1", None, None), "2"), feed_row(("A", "", " ", "1"), "2")]
    got = [r["missing_part"] for r in keys.quarantine_bad_keys(spark.createDataFrame(rows, FEED_SCHEMA)).orderBy("missing_part").collect()]
    assert got == ["cod_operadora", "cod_sistema_origem"]


def test_ambiguous_keys(spark):
    rows = [feed_row(("A", "1", "2", "3|4"), "2"), feed_row(("A", "1|2", "3", "4"), "1"), feed_row(("A", "1", "2", "3"), "2")]
    out = keys.ambiguous_row_keys(with_composite_key(spark.createDataFrame(rows, FEED_SCHEMA))).collect()
    assert [(r["rowkey"], r["pipes"], r["part_tuples"]) for r in out] == [("A|1|2|3|4", 4, 2)]


def test_preview_orders_nulls_last_and_ranks(spark):
    df = spark.createDataFrame([(None, "a"), ("b", "z"), ("a", None), ("a", "c"), ("b", "z")], "rowkey string, q string")
    out = [tuple(r) for r in keys.preview_rows(df, n=4).collect()]
    assert out == [(1, "a", "c"), (2, "a", None), (3, "b", "z"), (4, "b", "z")]


def test_profile_columns(spark):
    df = spark.createDataFrame([("a", " \t"), ("a", None), ("é", ""), (None, "x\n")], "c1 string, c2 string")
    got = {r["column_name"]: tuple(r)[1:] for r in keys.profile_columns(df).collect()}
    assert got == {"c1": (4, 1, 0, 2, 1), "c2": (4, 1, 2, 3, 2)}


def test_dedup_order_by_comes_first(spark):
    df = spark.createDataFrame([("k", "a", "9"), ("k", "b", "1"), ("k", "c", None)], "rowkey string, a string, b string")
    assert tuple(keys.dedup_by_row_key(df, order_by=("b",)).first()) == ("k", "b", "1")
    assert tuple(keys.dedup_by_row_key(df).first()) == ("k", "a", "9")


def test_dedup_compares_other_types_as_text(spark):
    df = spark.createDataFrame([("k", 10, 1.5), ("k", 9, 2.5)], "rowkey string, n int, x double")
    # As text '10' sorts before '9'; the values come back in their own types.
    assert tuple(keys.dedup_by_row_key(df).first()) == ("k", 10, 1.5)


def test_profile_columns_of_typed_source(spark):
    import datetime as dt

    df = spark.createDataFrame([(1, 2.5, dt.date(2024, 1, 1), ["a"]), (1, None, None, []), (22, 2.5, dt.date(2024, 1, 2), None)], "i int, x double, d date, arr array<string>")
    got = {r["column_name"]: tuple(r)[1:] for r in keys.profile_columns(df).collect()}
    assert got == {"i": (3, 0, 0, 2, 2), "x": (3, 1, 0, 1, 3), "d": (3, 1, 0, 2, 10), "arr": (3, 1, 0, 2, 3)}


def test_composite_row_key_operator(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None)], "x string, y string")
    assert [r["k"] for r in keys.composite_row_key(df, ["x", "y"], "#", "k").collect()] == ["a#b", None]
