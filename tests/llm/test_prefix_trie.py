"""The prefix trie against listing every beginning of every conversation."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from shoplens.llm.prefix_trie import build_trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def brute_force(convs):
    """Node -> (smallest member, depth, parent's, members, children, leaves, saved, digest of those that end)."""
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {node: [n for n in members if len(n) == len(node) + 1 and n[:-1] == node] for node in members}
    own = lambda node: (len(members[node]) - 1) * len(WORD.findall(node[-1][1])) if node else 0

    def under(node):
        found = [under(c) for c in children[node]]
        return own(node) + sum(f[0] for f in found), sum(f[1] for f in found) or 1

    ends = lambda node: hashlib.sha256(",".join(map(str, sorted(c for c in members[node] if len(convs[c]) == len(node)))).encode()).hexdigest()
    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), under(node)[1], under(node)[0], ends(node))
            for node, m in members.items()}


def rows(convs):
    return [(c, i, role, text, 1) for c, turns in convs.items() for i, (role, text) in enumerate(turns)]


def made_up(rng, n):
    """Chat turns made up for the test, many of them shared."""
    say = lambda: (rng.choice(["user", "assistant"]), rng.choice(["hi", "how are you", "", "a b\tc  d"]))
    convs = {i: [say() for _ in range(rng.randrange(6))] for i in range(n)}
    hot = [("system", "be kind"), ("user", "hello there")]
    for i in range(n // 3):
        convs[1000 + i] = list(hot)
        convs[2000 + i] = [hot[0], ("user", f"question {i}")] + [say() for _ in range(rng.randrange(3))]
    return convs


@pytest.mark.parametrize("partitions, seed", [(1, 1), (3, 2), (23, 3), (60, 4)])
def test_equals_listing_all_beginnings(spark, partitions, seed):
    convs = made_up(random.Random(seed), 60)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
        found = build_trie(spark.createDataFrame(rows(convs), SCHEMA), ids).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == brute_force(convs)


def test_odd_rows(spark):
    long = [("user", "w " * 3)] * 3000
    given = [(None, 1, "user", "lost", 1), (5, None, "user", None, 1), (5, 2, None, "b", 1), (5, 2, None, "b", 1),
             (6, 1, "user", "", 1), (8, 1, "user", "x " * 200_000, 1)] + [(7, i, *t, 1) for i, t in enumerate(long)]
    convs = {5: [("user", ""), ("", "b"), ("", "b")], 6: [("user", "")], 8: [("user", "x " * 200_000)], 7: long}
    found = {tuple(r) for r in build_trie(spark.createDataFrame(given, SCHEMA)).collect()}
    short = {c: t for c, t in convs.items() if c != 7}
    assert {r for r in found if r[1] > 0 and r[0] != 7} == {r for r in brute_force(short) if r[1] > 0}
    assert len([r for r in found if r[0] == 7]) == 3000
    assert build_trie(spark.createDataFrame([], SCHEMA)).count() == 0
