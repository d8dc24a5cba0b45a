"""Stretches of text that repeat themselves, found by a dictionary of basic factors.

The dictionary names every stretch of 1, 2, 4, 8 ... words so that equal
stretches share a name; each length is built from pairs of the one before.
Where a stretch comes again within its own length, at equal steps, the text
repeats itself there, and the step is its period.  Each proposed period is then
extended to both sides as far as it holds.  Lengths stop at the first one that
no two stretches share, so texts without repeats cost little.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.llm.text import filled

#: White space between words.
SPACE = re.compile(r"[\x20\x09-\x0D]+")
#: Words of a run at least, and periods that it holds at least.
LEAST, TIMES = 24, 3
RUN = "struct<start:long, length:long, period:long>"


def periodic_runs(words: np.ndarray, least: int = LEAST, times: int = TIMES) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of an array of word numbers, by start and period.

    A run is a stretch with this smallest period, of ``least`` words and
    ``times`` (3 or more) periods at least, that no neighbouring word extends.
    """
    found: list[tuple[int, int, int]] = []
    names, width = words, 1
    while len(names) > 1:
        order = np.argsort(names, kind="stable")
        again = names[order[1:]] == names[order[:-1]]
        if not again.any():
            break
        # Steps to the next stretch of the same name.  Shorter steps were settled by shorter stretches.
        step = np.zeros(len(names), np.int64)
        step[order[:-1][again]] = np.diff(order)[again]
        steps = np.bincount(step[(step > width // 2) & (step <= width)])
        periods = np.flatnonzero(steps)
        # In a run, each stretch but the last ones comes again after one period.
        enough = np.maximum(least, times * periods) - width - periods + 1
        for period in periods[steps[periods] >= enough].tolist():
            same = np.concatenate([[False], words[:-period] == words[period:], [False]])
            starts, stops = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2).T
            lengths = stops - starts + period
            long = lengths >= max(least, times * period)
            # A stretch that comes again sooner has a smaller period.
            found += [(s, n, period) for s, n in zip(starts[long].tolist(), lengths[long].tolist(), strict=True) if step[s] == period]
        pairs = names[:-width].astype(np.int64) * (int(names.max()) + 1) + names[width:] if len(names) > width else names[:0]
        names, width = np.unique(pairs, return_inverse=True)[1], 2 * width
    return sorted(found, key=lambda run: (run[0], run[2]))


def _numbered(words: list[str]) -> np.ndarray:
    numbers: dict[str, int] = {}
    return np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """The words without those that a run contains after its first period."""
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [w for w, depth in zip(words, np.cumsum(edges).tolist(), strict=False) if not depth]


def repeated_stretches(text: Column) -> Column:
    """``runs`` (start, length, period) of a whole text and ``collapsed``, the text with each run cut to one period.

    Words are whatever white space (space and \\t to \\r) separates and are
    numbered from 0; ``collapsed`` joins them by one space.  Null and empty
    texts have no runs and collapse to an empty text.
    """

    @F.pandas_udf(f"runs array<{RUN}>, collapsed string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = [w for w in SPACE.split(text) if w]
            runs = periodic_runs(_numbered(words)) if len(words) >= LEAST else []
            rows.append(([dict(zip(("start", "length", "period"), run, strict=True)) for run in runs], " ".join(collapsed(words, runs))))
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    return find(filled(text))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): how many runs, the most repeated one, and digests of all runs and of the collapsed text.

    The most repeated run holds its period most often; ties go to the earliest,
    then to the shortest period.  Documents without runs have nulls there.
    """
    # Fractions are compared by multiplying crosswise, so exactly.
    best = F.reduce(
        F.col("found.runs"),
        F.lit(None).cast(RUN),
        lambda top, run: F.when(top.isNull() | (run.length * top.period > top.length * run.period), run).otherwise(top),
    )
    listed = F.array_join(F.transform("found.runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    found = docs.select("doc_id", repeated_stretches(F.col("text")).alias("found"))
    return found.select("doc_id", F.size("found.runs").cast("long").alias("n_runs"), best.alias("best"), listed.alias("listed"), "found.collapsed").select(
        "doc_id",
        "n_runs",
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
