"""Language identification: code lengths against a plain context tree, accuracy on texts not seen, odd rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shoplens.llm.language import identify, identify_documents, train

#: Words made up for the test from common words of each language.
WORDS = {"en": "the and with of which that they house water light", "de": "der und mit von welche dass sie haus wasser licht",
         "fr": "le et avec de laquelle que elles maison eau lumière"}


def sentence(lang, rng, n):
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(n))


def plain_bits(training: list[str], text: str, order: int) -> float:
    """Code length by walking down from the longest context, one byte at a time."""
    seen = [Counter() for _ in range(order + 1)]
    for t in training:
        data = b"\n" * order + t.encode()
        for i in range(order, len(data)):
            for k in range(order + 1):
                seen[k][data[i - k:i + 1]] += 1
    bits, data = 0.0, b"\n" * order + text.encode()
    for i in range(order, len(data)):
        for k in range(order, -2, -1):
            if k < 0:
                bits += 8
                break
            after = [n for gram, n in seen[k].items() if gram[:-1] == data[i - k:i]]
            if not after:
                continue
            hit = seen[k][data[i - k:i + 1]]
            bits -= math.log2((hit or len(after)) / (sum(after) + len(after)))
            if hit:
                break
    return bits


def test_code_lengths_equal_a_plain_walk(spark):
    rng = random.Random(3)
    rows = [(lang, sentence(lang, rng, 12)) for lang in WORDS for _ in range(4)]
    trees = train(spark.createDataFrame(rows, "lang string, text string"))
    texts = ["", "the water", "zzz éé\n", sentence("de", rng, 9)]
    wanted = [[plain_bits([t for n, t in rows if n == lang], text, 3) for lang in trees.langs] for text in texts]
    assert trees.langs == ["de", "en", "fr"]
    assert np.allclose(trees.code_lengths(pa.array(texts)), wanted, rtol=1e-4)


def test_odd_rows(spark):
    rng = random.Random(4)
    learned = [(lang, sentence(lang, rng, 40)) for lang in WORDS for _ in range(5)] + [(None, "x"), ("en", None)]
    trees = train(spark.createDataFrame(learned, "lang string, text string"))
    texts = [None, "", "12 34 !", "the house", "the house", sentence("fr", rng, 200_000)]
    docs = spark.createDataFrame([(None, t, 7) for t in texts], "doc_id long, text string, score int")
    out = [(r.lang_pred, r.doc_id) for r in identify(docs, trees).collect()]
    assert out == [("und", None)] * 3 + [("en", None)] * 2 + [("fr", None)]
    assert identify(docs.limit(0), trees).count() == 0
    nothing = train(docs.selectExpr("text", "cast(null as string) as lang"))
    assert {(r.lang_pred, r.score) for r in identify(docs, nothing).collect()} == {("und", 0.0)}


@pytest.mark.parametrize("size", ["sf0.01"])
def test_accuracy_on_documents_not_learned_from(spark, data_root, size):
    docs = spark.read.parquet(f"{data_root}/{size}/documents.parquet")
    found = identify_documents(spark, f"{data_root}/{size}").filter("held_out").join(docs, "doc_id").select(
        "lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.95 * len(found) > 0
