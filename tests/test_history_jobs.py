"""Lookups in a table's history and merged counts, against plain Python."""

import datetime as dt
import os
import random

import duckdb
import pytest

from cellar.operators import compare, counts
from cellar.plans import history_jobs

DAY = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("parts", [None, 7])
def test_stored_before_with_a_hot_key(spark, parts):
    # One key has a third of all versions and moments; versions tie, some at a moment itself.
    rng = random.Random(5)
    key = lambda: "HOT" if rng.random() < 0.35 else f"k{rng.randrange(40)}"
    at = lambda: DAY + dt.timedelta(hours=rng.randrange(2000))
    versions = [(key(), at(), rng.choice("abc")) for _ in range(3000)] + [("first", DAY, "a")]
    moments = [(key(), at()) for _ in range(3000)] + [("first", DAY), ("never", DAY), (None, DAY), ("HOT", None)]
    got = compare.stored_before(spark.createDataFrame(moments, "rowkey string, moment timestamp_ntz"), spark.createDataFrame(versions, "rowkey string, ts timestamp_ntz, value string"), parts)
    want = set()
    for k, moment in moments:
        if k is not None and moment is not None:
            ts, value = max(((t, v) for name, t, v in versions if name == k and t < moment), default=(None, None))
            want.add((k, moment, value, ts))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_listed_keys_are_filtered_while_reading(spark, small):
    conf = {"spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        plan = history_jobs.records_for_key_list(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert "might_contain" in plan


def test_merged_months_agree_with_a_full_count(spark, small, workdir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW segment_feed AS SELECT * FROM '{os.path.join(small, 'segment_feed.parquet')}'")
    want = con.execute(f"""
        WITH r AS (SELECT {history_jobs._KEY} AS rowkey, cod_sistema_origem AS origin, cod_operadora AS operator, strftime({history_jobs._DAY}, '%Y-%m') AS month FROM segment_feed)
        SELECT origin, operator, month, count(DISTINCT rowkey) FROM r WHERE rowkey IS NOT NULL AND month IS NOT NULL GROUP BY CUBE (origin, operator, month)
    """).fetchall()
    got = {tuple(r)[:3]: r[3] for r in history_jobs.distinct_keys_cube(spark, small).collect()}
    assert set(got) == {w[:3] for w in want}
    assert all(abs(got[w[:3]] - w[3]) <= max(1, 0.05 * w[3]) for w in want)
    # A month that is stored again, or in two goes, counts each key once.
    rows = spark.range(4000).selectExpr("cast(id as string) as k", "'o' as origin", "if(id % 2 = 0, '2024-01', '2024-02') as month")
    for part in (rows.where("month = '2024-01'"), rows.where("month = '2024-02'"), rows.where("month = '2024-02' and k < 3")):
        counts.store_key_sketches(part, "k", ["origin"], "month", workdir + "/s")
    total = counts.distinct_keys_cube(spark, ["origin"], "month", workdir + "/s").where("month is null and origin is null").first()
    assert abs(total["distinct_keys"] - 4000) <= 200
