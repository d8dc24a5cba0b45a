"""The tree of conversation beginnings against one built turn by turn."""

import hashlib
import random
import re

from cellar.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, place int, role string, text string, node_id string, weight int"


def brute_tree(conversations):
    members = {}
    for conv_id, turns in conversations.items():
        turns = tuple((role or "", text or "") for role, text in turns)
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append((conv_id, len(turns) == d))
    rows = {}
    for node in sorted(members, key=len, reverse=True):
        ids = [c for c, _ in members[node]]
        ends = ",".join(str(c) for c in sorted(c for c, last in members[node] if last))
        below = [r for n, r in rows.items() if len(n) == len(node) + 1 and n[: len(node)] == node]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        parent = min(c for c, _ in members[node[:-1]]) if node else None
        rows[node] = (
            min(ids), len(node), parent, len(ids), len(below), sum(r[5] for r in below) or 1,
            (len(ids) - 1) * words + sum(r[6] for r in below), hashlib.sha256(ends.encode()).hexdigest(),
        )
    return sorted(rows.values(), key=repr)


def tree(spark, conversations):
    rows = [(c, i, *turn, "x", 1) for c, turns in conversations.items() for i, turn in enumerate(turns, 1)]
    rows += [(c, None, None, None, None, None) for c, turns in conversations.items() if not turns]
    return sorted((tuple(r) for r in prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()), key=repr)


def test_tree_of_made_up_conversations(spark):
    # Made-up chat turns: deep shared beginnings, copies, one conversation inside another, nulls and empty ones.
    rng = random.Random(6)
    say = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["a", "b b", "", None, "é \xa0 c"]))
    stem = [say() for _ in range(70)]
    conversations = {}
    for i in range(160):
        begun = stem[: rng.choice([0, 1, 2, 3, 20, 45, 70])]
        conversations[i * 3 - 20] = begun + [say() for _ in range(rng.randrange(5))]
    conversations |= {1000 + i: stem for i in range(9)} | {2000: [], 2001: [], 2002: [("user", "alone")] * 30}
    assert tree(spark, conversations) == brute_tree(conversations)


def test_small_trees(spark):
    for conversations in ({}, {5: []}, {5: [("user", "hi")]}, {5: [], 7: []}, {5: [], 7: [(None, None)]}):
        assert tree(spark, conversations) == (brute_tree(conversations) if conversations else [])
