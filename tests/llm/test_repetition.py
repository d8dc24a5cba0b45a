"""Repeated stretches against a search that tries every period at every place."""

import hashlib
import random
from fractions import Fraction

import numpy as np

from cellar.llm import repetition

WORDS = ["a", "b", "c", "é", "B"]


def brute_runs(words, least, times):
    found = []
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            stretch = words[start:end]
            smaller = any(all(stretch[i] == stretch[i - q] for i in range(q, len(stretch))) for q in range(1, period))
            if len(stretch) >= max(least, times * period) and not smaller:
                found.append((start, len(stretch), period))
            start = max(start + 1, end - period + 1)
    return sorted(set(found), key=lambda r: (r[0], r[2]))


def made_up(rng):
    words = []
    while len(words) < rng.randrange(1, 90):
        piece = rng.choices(WORDS[: rng.randrange(1, 6)], k=rng.randrange(1, 9))
        words += (piece * rng.randrange(1, 9))[: rng.randrange(1, 60)]
    return words


def test_runs_match_brute_force():
    rng = random.Random(8)
    for i in range(600):
        words = made_up(rng)
        for least, times in ((24, 3), (2, 3), (6, 4)):
            got = repetition.periodic_runs(np.array([WORDS.index(w) for w in words]), least, times)
            assert got == brute_runs(words, least, times), (words, least, times)
    assert repetition.periodic_runs(np.zeros(0, np.int64)) == []
    assert repetition.periodic_runs(np.zeros(5000, np.int64)) == [(0, 5000, 1)]


def test_report_of_odd_texts(spark):
    rng = random.Random(9)
    texts = [None, "", " \n ", "one", "x " * 24, "x " * 23, " ".join(rng.choices(WORDS, k=4) * 4000)]
    texts += ["\t".join(made_up(rng)) + "\xa0" for _ in range(60)]
    rows = [*enumerate(texts), (None, "y " * 30), (3, "one")]
    got = repetition.run_report(spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, runs string")).collect()
    assert len(got) == len(rows)
    want = []
    for i, text in rows:
        words = [w for w in repetition.SPACE.split(text or "") if w]
        runs = brute_runs(words, 24, 3) if len(words) < 1000 else [(0, len(words), 4)]
        dropped = {j for s, n, p in runs for j in range(s + p, s + n)}
        s, n, p = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        digests = ["".join(f"{a},{b},{c}\n" for a, b, c in runs), " ".join(w for j, w in enumerate(words) if j not in dropped)]
        want.append((i, len(runs), s, n, p, 1000 * n // p if runs else None, *(hashlib.sha256(x.encode()).hexdigest() for x in digests)))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
