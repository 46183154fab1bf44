"""Ranked search against scoring every document, with small shards and reads, ties and odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from shoplens.llm import search as module
from shoplens.llm.search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(FOLD))


def brute_force(docs, items, k):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    bags = [(i, bag, sum(bag.values())) for i, bag in bags if bag]
    length, df = sum(n for _, _, n in bags), Counter(t for _, bag, _ in bags for t in bag)
    out = set()
    for item, text in items:
        scored = []
        for i, bag, n in bags:
            m = 100 - 90 + (90 * n * len(bags)) // length
            score = sum(math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * df[t] + 1)))
                        * ((1000000000 * bag[t]) // (1000 * bag[t] + 8 * m)) for t in set(terms(text)) if t in bag)
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        out |= {(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:k], 1)}
    return out


@pytest.mark.parametrize("postings, first, per_pass", [(1 << 20, 256, 1000), (40, 1, 3)])
def test_equals_scoring_every_document(spark, monkeypatch, postings, first, per_pass):
    monkeypatch.setattr(module, "SHARD_POSTINGS", postings)
    monkeypatch.setattr(module, "FIRST_READ", first)
    monkeypatch.setattr(module, "ITEMS_PER_PASS", per_pass)
    rng = random.Random(8)
    draw = lambda k: [f"w{min(int(rng.expovariate(0.05)), 90)}" for _ in range(k)]
    docs = [(i, rng.choice([" ", "-", "\n"]).join(draw(rng.choice([1, 5, 40])))) for i in range(300)]
    docs += [(900, "W1 w2 É"), (901, "w1 w2 é"), (901, "w1 w2 é"), (None, "w1 w2 é"), (902, None), (903, ""), (904, "?!"),
             (905, "w3 " * 40_000)]
    items = [(i, " ".join(draw(8))) for i in range(12)] + [(50, "É w1"), (51, None), (52, "absent"), (53, "...")]
    found = search(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3),
                   spark.createDataFrame([*items, items[0]], "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(brute_force(docs, items, 10), key=str)


def test_empty_tables(spark):
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = some.withColumnRenamed("doc_id", "item_id")
    assert search(some, asked.limit(0)).count() == 0
    assert search(some.limit(0), asked).count() == 0
