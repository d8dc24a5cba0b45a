"""Ordered work on cells that were rewritten very often, against plain Python."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cellar.operators import cells, reports
from cellar.operators.sequences import PART, ordered_parts
from cellar.schema import CELL_KEY, TS, VALUE

SCHEMA = "rowkey string, family string, qualifier string, value string, ts timestamp_ntz"
DAY = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def rows():
    # One cell is rewritten 4000 times within a day, others now and then; times tie and rows repeat.
    rng = random.Random(4)
    hot = [("HOT", "d", "a", f"v{(i // 9) % 4}", DAY + dt.timedelta(seconds=i // 2)) for i in range(4000)]
    cold = [(f"k{rng.randrange(60)}", rng.choice("dh"), "a", rng.choice(["", "x", "é"]), DAY + dt.timedelta(days=rng.randrange(40))) for _ in range(900)]
    return hot + cold + hot[:50] + cold[:50]


@pytest.fixture(scope="module")
def versions(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_a_hot_cell_spreads_over_many_tasks(versions):
    placed = ordered_parts(versions, [*CELL_KEY, TS, VALUE], 8)
    held = {r[PART]: r["count"] for r in placed.where("rowkey = 'HOT'").groupBy(PART).count().collect()}
    assert len(held) >= 6 and max(held.values()) < 0.25 * sum(held.values())


@pytest.mark.parametrize("parts", [None, 1, 9])
def test_value_periods(rows, versions, parts):
    written = defaultdict(dict)
    for key, family, qualifier, value, ts in rows:
        cell = written[key, family, qualifier]
        cell[ts] = max(cell.get(ts, ""), value, key=str.encode)
    want = []
    for cell, values in written.items():
        ordered = sorted(values.items())
        starts = [(ts, v) for i, (ts, v) in enumerate(ordered) if i == 0 or ordered[i - 1][1] != v]
        want += [(*cell, v, ts, end) for (ts, v), end in zip(starts, [s[0] for s in starts[1:]] + [None], strict=True)]
    got = [tuple(r) for r in cells.cell_value_periods(versions, parts).collect()]
    assert Counter(got) == Counter(want)


@pytest.mark.parametrize("parts", [1, 9])
def test_history_and_churn(rows, versions, parts):
    by_cell = defaultdict(set)
    for key, family, qualifier, value, ts in rows:
        by_cell[key, family, qualifier].add((ts, value))
    history, churn = set(), defaultdict(Counter)
    for cell, found in by_cell.items():
        history |= {(*cell, n, v, ts) for n, (ts, v) in enumerate(sorted(found, reverse=True), 1)}
        before = None
        for ts, value in sorted(found):
            churn[ts]["new" if before is None else "same" if before == value else "changed"] += 1
            before = value
    assert Counter(tuple(r) for r in cells.cell_version_history(versions, parts).collect()) == Counter(history)
    got = {r["ts"]: (r["new_cells"], r["changed_cells"], r["unchanged_cells"]) for r in reports.load_churn(versions, parts).collect()}
    assert got == {ts: (c["new"], c["changed"], c["same"]) for ts, c in churn.items()}


def test_no_versions_give_no_periods(versions):
    assert cells.cell_value_periods(versions.where(F.lit(False))).count() == 0
