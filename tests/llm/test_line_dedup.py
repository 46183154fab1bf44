"""Line dropping against a plain count over all documents."""

from __future__ import annotations

import random
from collections import Counter

from shoplens.llm.line_dedup import drop_frequent_lines

SPACE = " \t\n\x0b\x0c\r"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(texts, min_docs):
    keys = [[line.strip(SPACE).translate(FOLD) for line in (t or "").split("\n")] for t in texts]
    found = Counter(k for ks in keys for k in set(ks) if k)
    out = []
    for text, ks in zip(texts, keys):
        lines = (text or "").split("\n")
        kept = [line for line, k in zip(lines, ks) if found[k] < min_docs]
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def test_lines_of_many_documents_go(spark):
    rng = random.Random(5)
    pool = ["Share this", " share THIS\t", "É", "é", "", " ", "\x0bTerms\r", "terms", "own", " terms"]
    texts = ["\n".join(rng.choice([*pool, str(rng.random())]) for _ in range(rng.randrange(1, 9))) for _ in range(120)]
    texts += [None, "", "\n", "\n\n", "Share this\n" * 5000, texts[0]]
    rows = [(i, t, "left") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines string")
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_frequent_lines(docs, 10).collect()}
    assert got == dict(enumerate(expected(texts, 10)))


def test_empty_table(spark):
    assert drop_frequent_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_later_documents_meet_the_stored_runs(spark, scratch):
    docs = lambda ids: spark.createDataFrame([(i, f"own {i}\nshared", i, "x") for i in ids], "doc_id long, text string, row_key long, dropped string")
    clean = lambda ids: {r.doc_id: (r.text, r.row_key, r.dropped) for r in
                         drop_frequent_lines(docs(ids), min_docs=10, batches=3, runs_folder=f"{scratch}/runs").collect()}
    assert clean(range(6)) == {i: (f"own {i}\nshared", i, "x") for i in range(6)}
    assert clean(range(10, 14)) == {i: (f"own {i}", i, "x") for i in range(10, 14)}  # ten in all
    assert clean(range(20, 21)) == {20: ("own 20", 20, "x")}
