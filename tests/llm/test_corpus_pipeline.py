"""The pipeline on a small corpus made up for the test, credentials included."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect(spark, scratch):
    rng = random.Random(9)
    prose = lambda: "\n".join(" ".join(f"{rng.choice('abcdefgh')}{rng.randrange(3000)}" for _ in range(20)) + "." for _ in range(6))
    shared = "This line stands in every document of the site."
    texts = [f"{prose()}\n{shared}" for _ in range(30)]
    texts += [texts[0], texts[1].replace(".", "!", 1), "short", None, f"{prose()}\npassword = abcdefgh1234"]
    docs = spark.createDataFrame([(i, t, "en", "site", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, kept, scratch).checkpoint()
        assert kept.columns == docs.columns, name
    out = {r.doc_id: r for r in kept.collect()}
    assert sorted(out) == [*range(30), 34]
    assert all(shared not in r.text and r.n_chars == len(r.text) for r in out.values())
    assert out[34].text.endswith("\n[secret]")
    pieces = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == set(out)


def test_odd_rows(spark, scratch):
    """Null ids, repeated rows, columns named like those of the operators, and an empty table."""
    words = lambda name: " ".join(f"{name}{i}" for i in range(60)) + "."
    rows = [(None, words("a"), 1, 2, "x"), (None, words("b"), 1, 2, "x"), (7, words("c"), 1, 2, "x"), (7, words("c"), 1, 2, "x"), (8, None, 3, 4, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int, n_words int, row_key string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, scratch).checkpoint()
    assert sorted(map(tuple, docs.collect()), key=str) == [(7, words("c"), 1, 2, "x"), (None, words("a"), 1, 2, "x"), (None, words("b"), 1, 2, "x")]
    pieces = corpus_pipeline.run(spark, scratch)
    assert pieces.filter("start = 0").count() == 3
    docs.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
