import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cellar.functions import as_text, composite_key, day_stamp, month_stamp, reference_day, retention_cutoff, stringify_columns


def test_composite_key_null_part_makes_null_key(spark):
    df = spark.createDataFrame([("A", "1", "x"), ("A", None, "x"), ("", "", "")], "a string, b string, c string")
    keys = [r[0] for r in df.select(composite_key(["a", "b", "c"])).collect()]
    assert keys == ["A|1|x", None, "||"]


def test_text_of_every_type(spark):
    row = spark.sql(
        """SELECT 1 AS i, true AS b, DATE'2024-01-01' AS d, CAST(1e7 AS DOUBLE) AS big, 12.5D AS half,
                  CAST(12.5 AS DECIMAL(12,2)) AS dec, TIMESTAMP_NTZ'2024-01-01 00:00:00.120' AS ts,
                  TIMESTAMP_NTZ'2024-01-01 00:00:00' AS ts0, array(1, 2) AS arr, array() AS empty_arr,
                  map('a', 1) AS m, named_struct('a', 1, 'b', CAST(NULL AS STRING)) AS s, X'00FF' AS bin,
                  CAST(NULL AS INT) AS nothing"""
    )
    text = stringify_columns(row).first().asDict()
    assert text == {
        "i": "1",
        "b": "true",
        "d": "2024-01-01",
        "big": "1.0E7",
        "half": "12.5",
        "dec": "12.50",
        "ts": "2024-01-01 00:00:00.12",
        "ts0": "2024-01-01 00:00:00",
        "arr": "[1, 2]",
        "empty_arr": "[]",
        "m": "{a -> 1}",
        "s": "{1, null}",
        "bin": "AP8=",
        "nothing": None,
    }


def test_long_binary_has_no_line_breaks(spark):
    df = spark.createDataFrame([(bytes(range(200)),)], "b binary")
    text = df.select(as_text(F.col("b"), df.schema["b"].dataType)).first()[0]
    assert "\n" not in text and "\r" not in text
    import base64

    assert base64.b64decode(text) == bytes(range(200))


def test_retention_cutoff(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 31), 7), (dt.date(2024, 1, 31), 0), (dt.date(2024, 3, 1), 1)], "d date, n int")
    cut = [r[0] for r in df.select(retention_cutoff(F.col("d"), F.col("n"))).collect()]
    assert cut == [dt.datetime(2024, 1, 24, 23, 59, 59), dt.datetime(2024, 1, 31, 23, 59, 59), dt.datetime(2024, 2, 29, 23, 59, 59)]


def test_cutoff_from_a_timestamp_uses_its_date(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 5, 2, 13, 45, 1),)], "t timestamp_ntz")
    assert df.select(retention_cutoff(F.col("t"), F.lit(1))).first()[0] == dt.datetime(2024, 5, 1, 23, 59, 59)


def test_day_stamp_uses_calendar_year(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 12, 30, 8, 0),), (dt.datetime(2021, 1, 1, 0, 0),)], "t timestamp_ntz")
    out = df.select(day_stamp(F.col("t")), month_stamp(F.col("t"))).collect()
    assert [tuple(r) for r in out] == [("20241230", "202412"), ("20210101", "202101")]


def test_reference_day_forms(spark):
    df = spark.createDataFrame([("2024-01-31",), ("20240229",), ("2024-02-30",), ("31/01/2024",), (None,), ("",)], "s string")
    got = [r[0] for r in df.select(reference_day(F.col("s"))).collect()]
    assert got == [dt.datetime(2024, 1, 31), dt.datetime(2024, 2, 29), None, None, None, None]


def test_decimal_keeps_scale(spark):
    df = spark.createDataFrame([(Decimal("3.10"),)], "x decimal(12,2)")
    assert stringify_columns(df).first()[0] == "3.10"


def test_wall_clock_literals_ignore_session_zone(spark):
    from cellar.functions.time import to_column

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        t = dt.datetime(2024, 7, 1, 0, 0, 0, 120000)
        row = spark.range(1).select(to_column(t).alias("t"), retention_cutoff(dt.date(2024, 6, 30), F.lit(30)).alias("c")).first()
        assert (row["t"], row["c"]) == (t, dt.datetime(2024, 5, 31, 23, 59, 59))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
