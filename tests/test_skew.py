"""A key that holds a third of all rows must be collapsed before any shuffle."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellar.functions.time import retention_cutoff
from cellar.operators import cells, keys, reports, retention

T0 = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def hot_source(spark):
    # One key carries a third of the rows, in many distinct versions.
    n = 30000
    return (
        spark.range(n)
        .select(
            F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("k"), F.col("id").cast("string"))).alias("rowkey"),
            (F.col("id") % 97).cast("string").alias("a"),
            (F.col("id") % 13).cast("string").alias("b"),
        )
        .repartition(8)
    )


def executed(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def partial_before_exchange(plan: str, func: str) -> bool:
    return f"partial_{func}" in plan


def test_dedup_collapses_hot_key_before_shuffle(spark, hot_source):
    out = keys.dedup_by_row_key(hot_source)
    plan = executed(out)
    assert partial_before_exchange(plan, "min")
    hot = out.where("rowkey = 'HOT'").collect()
    assert [tuple(r) for r in hot] == [("HOT", "0", "0")]
    assert out.count() == 20001


def test_current_cells_of_hot_key(spark, hot_source):
    versions = hot_source.select(
        "rowkey", F.lit("d").alias("family"), F.lit("a").alias("qualifier"), F.col("a").alias("value"),
        (F.lit(T0).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("b").cast("int"))).alias("ts"),
    )
    out = cells.current_cells(versions)
    assert partial_before_exchange(executed(out), "max")
    row = out.where("rowkey = 'HOT'").first()
    assert (row["value"], row["ts"]) == ("96", T0 + dt.timedelta(minutes=12))


def test_purge_of_a_very_wide_row_needs_no_window(spark, hot_source):
    # The hot key has ten thousand qualifiers: a row as wide as a third of the table.
    versions = hot_source.select(
        "rowkey", F.lit("d").alias("family"), F.concat(F.lit("q"), F.monotonically_increasing_id().cast("string")).alias("qualifier"),
        F.col("a").alias("value"), F.when(F.col("b") == "0", F.lit(T0)).otherwise(F.lit(dt.datetime(2024, 3, 1))).cast("timestamp_ntz").alias("ts"),
    )
    kept = retention.purge_expired_rows(versions, retention_cutoff(dt.date(2024, 2, 1), F.lit(0)))
    plan = executed(kept)
    assert "Window" not in plan and "Join" in plan
    assert kept.where("rowkey = 'HOT'").count() == 0
    old_keys = {r[0] for r in versions.where(F.col("ts") == F.lit(T0)).select("rowkey").distinct().collect()}
    assert kept.count() == versions.where(~F.col("rowkey").isin(list(old_keys))).count()


def test_version_history_of_a_hot_cell(spark):
    # One cell rewritten 3000 times over 300 days, several loads a day, some tied in time.
    rows = [("HOT", "d", "a", f"v{i % 7}", T0 + dt.timedelta(days=i // 10, hours=(i % 10) // 2)) for i in range(3000)]
    rows += [("k", "d", "a", "x", T0), ("k", "d", "a", "y", T0), ("k", "d", "a", "y", T0)]
    versions = spark.createDataFrame(rows, "rowkey string, family string, qualifier string, value string, ts timestamp_ntz")
    out = cells.cell_version_history(versions)
    got = {(r["rowkey"], r["version"]): (r["value"], r["ts"]) for r in out.collect()}
    for key in ("HOT", "k"):
        distinct = sorted({(ts, v) for k, _, _, v, ts in rows if k == key}, reverse=True)
        assert [got[(key, i + 1)] for i in range(len(distinct))] == [(v, ts) for ts, v in distinct]
        assert (key, len(distinct) + 1) not in got


def test_load_churn_of_a_hot_cell(spark):
    # One cell rewritten 2000 times over 200 days, values repeating now and then.
    rows = [("HOT", "d", "a", f"v{(i // 3) % 5}", T0 + dt.timedelta(days=i // 10, hours=i % 10)) for i in range(2000)]
    versions = spark.createDataFrame(rows, "rowkey string, family string, qualifier string, value string, ts timestamp_ntz")
    got = {r["ts"]: (r["versions"], r["new_cells"], r["changed_cells"], r["unchanged_cells"]) for r in reports.load_churn(versions).collect()}
    ordered = sorted({(ts, v) for *_, v, ts in rows})
    want = {}
    for i, (ts, v) in enumerate(ordered):
        kind = 0 if i == 0 else (2 if ordered[i - 1][1] == v else 1)
        counts = list(want.get(ts, (0, 0, 0, 0)))
        counts[0] += 1
        counts[kind + 1] += 1
        want[ts] = tuple(counts)
    assert got == want


def test_expired_keys_and_hot_key_report(spark, hot_source):
    versions = hot_source.select("rowkey", F.lit("d").alias("family"), F.col("b").alias("qualifier"), F.col("a").alias("value"), F.lit(T0).cast("timestamp_ntz").alias("ts"))
    expired = retention.expired_row_keys(versions, retention_cutoff(dt.date(2024, 2, 1), F.lit(1)))
    assert partial_before_exchange(executed(expired), "max")
    top = reports.hot_row_keys(versions, 1).first()
    assert (top["rowkey"], top["stored_rows"], top["current_cells"]) == ("HOT", 10000, 13)
