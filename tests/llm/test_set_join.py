"""The set join against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from cellar.llm import set_join

WORDS = [f"W{i}" for i in range(300)]


def brute_components(rows):
    """{row number: (size, smallest doc_id of the component)}"""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))} if words else set())
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= 85 * (len(a) + len(sets[j]) - both):
                root[top(i)] = top(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[top(i)] = min(doc_id, least.get(top(i), doc_id))
    return [(doc_id, len(sets[i]), least.get(top(i))) for i, (doc_id, _) in enumerate(rows)]


def changed(words, rng):
    words = list(words)
    for _ in range(rng.randrange(1 + len(words) // 25)):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return words[: len(words) - rng.randrange(1 + len(words) // 20)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    texts = []
    for size in [1, 2, 3, 4, 5, 9, 15, 16, 17, 20, 24, 30, 40, 60, 90, 150, 400, 2500]:
        base = rng.choices(WORDS, k=size)
        texts += [" ".join(changed(base, rng)) for _ in range(14)]
    # Many texts share a passage that makes up half of each, without being copies.
    passage = rng.choices(WORDS, k=40)
    texts += [" ".join(rng.choices(WORDS, k=20) + passage + rng.choices(WORDS, k=20)) for _ in range(120)]
    texts += [None, "", " \n", "One two", "one\ttwo ", "one"]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, texts[0]), (None, None), (3, texts[3]), (3, texts[3])]


def test_components_match_all_pairs(spark, rows, monkeypatch):
    monkeypatch.setattr(set_join, "BLOCK", 20)
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, tile string, size int")
    got = [tuple(r) for r in set_join.linked_documents(docs).collect()]
    assert sorted(got, key=repr) == sorted(brute_components(rows), key=repr)


def test_no_documents(spark):
    assert set_join.linked_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_alike_sets_share_a_tile_and_bit_counts_never_rule_them_out():
    rng = np.random.default_rng(3)
    for size in [*range(1, 60), 90, 140] * 8:
        union = np.unique(rng.integers(0, 2**64, size, np.uint64))
        # Sets as different as alike ones can be.
        differ = rng.permutation(size)[: size * 15 // 100]
        side = rng.random(len(differ)) < 0.5
        a, b = np.delete(union, differ[side]), np.delete(union, differ[~side])
        shared = set(set_join.bands(len(a))) & set(set_join.bands(len(b)))
        assert any(np.intersect1d(set_join.tiles(a, band), set_join.tiles(b, band)).size for band in shared)
        for band in shared:
            x, y = set_join.bitmap(a, band).view(np.uint64), set_join.bitmap(b, band).view(np.uint64)
            most = len(a) - int(np.bitwise_count(x & ~y).sum())
            assert most >= len(np.intersect1d(a, b))
