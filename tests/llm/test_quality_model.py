"""The additive model: held-out accuracy, interactions, and tables without usable labels."""

from __future__ import annotations

import random
import zlib

import numpy as np

from shoplens.llm.quality_model import AdditiveModel, score_quality


def test_learns_steps_and_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((6000, 12))
    y = ((x[:, 2] > 0.7) | ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5))).astype(int)
    model = AdditiveModel().fit(x[:4000], y[:4000])
    assert ((model.score(x[4000:]) > 0.5) == y[4000:]).mean() > 0.93


def test_separates_prose_from_noise_in_held_out_rows(spark):
    rng = random.Random(1)
    prose = lambda: " ".join(rng.choice(["river", "stone", "light", "over", "the", "and"]) + str(rng.random())[4:rng.choice([4, 6])]
                             for _ in range(rng.randrange(30, 200))) + "."
    noise = lambda: " ".join(rng.choice(["BUY", "WIN", "NOW"]) + "$$#" for _ in range(rng.randrange(30, 200)))
    rows = [(i, noise() if i % 4 == 0 else prose()) for i in range(600)]
    labels = [(i, int(i % 4 != 0)) for i in range(600)] + [(0, None), (9999, 1)]
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    out = {r.doc_id: r for r in score_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()}
    assert len(out) == 602 and all(0 <= r.score <= 1 for r in out.values())
    held = [r for i, r in out.items() if i < 600 and r.held_out]
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in out.items())
    assert np.mean([r.predicted == int(r.doc_id % 4 != 0) for r in held]) > 0.97
    unlabelled = score_quality(docs, spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert {r.score for r in unlabelled} == {0.5}
    assert score_quality(docs.limit(0), spark.createDataFrame(labels, "doc_id long, quality int")).count() == 0
