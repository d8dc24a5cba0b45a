import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellar.functions import retention_cutoff
from cellar.operators import retention

CELL = "rowkey string, family string, qualifier string, value string, ts timestamp_ntz"
AS_OF = dt.date(2024, 1, 31)


def versions(spark):
    d = dt.datetime
    rows = [
        ("old", "d", "a", "1", d(2024, 1, 1)),
        ("mixed", "d", "a", "1", d(2024, 1, 1)),
        ("mixed", "d", "b", "2", d(2024, 1, 30)),
        ("before", "d", "a", "1", d(2024, 1, 24, 23, 59, 58, 999000)),
        ("edge", "d", "a", "1", d(2024, 1, 24, 23, 59, 59)),
        ("rewritten", "d", "a", "1", d(2024, 1, 1)),
        ("rewritten", "d", "a", "2", d(2024, 1, 30)),
        ("new", "d", "a", "1", d(2024, 1, 31, 12)),
        ("other_family", "h", "a", "1", d(2024, 1, 2)),
        ("other_family", "d", "a", "1", d(2024, 1, 30)),
    ]
    return spark.createDataFrame(rows, CELL)


def test_expired_keys_judge_current_cells(spark):
    cutoff = retention_cutoff(AS_OF, F.lit(7))
    got = sorted(r[0] for r in retention.expired_row_keys(versions(spark), cutoff).collect())
    assert got == ["before", "mixed", "old", "other_family"]


def test_purge_removes_whole_rows(spark):
    cutoff = retention_cutoff(AS_OF, F.lit(7))
    kept = retention.purge_expired_rows(versions(spark), cutoff).collect()
    assert sorted((r["rowkey"], r["value"]) for r in kept) == [("edge", "1"), ("new", "1"), ("rewritten", "2")]


def test_zero_days_purges_through_end_of_day(spark):
    cutoff = retention_cutoff(AS_OF, F.lit(0))
    assert retention.purge_expired_rows(versions(spark), cutoff).count() == 0


@pytest.mark.parametrize("bad", [-1, None, 1.5, "7", True])
def test_bad_days_are_refused(bad):
    with pytest.raises(ValueError):
        retention.validate_days(bad)


def test_dry_run_counts_and_monotone(spark):
    out = {r["days"]: r for r in retention.purge_dry_run(versions(spark), AS_OF, [0, 7, 30]).collect()}
    assert out[0]["cutoff"] == dt.datetime(2024, 1, 31, 23, 59, 59)
    assert (out[7]["expired_keys"], out[7]["purged_cells"], out[7]["kept_keys"], out[7]["kept_cells"]) == (4, 6, 3, 3)
    assert out[0]["expired_keys"] == 7 and out[0]["kept_keys"] == 0
    assert out[0]["expired_keys"] >= out[7]["expired_keys"] >= out[30]["expired_keys"]
