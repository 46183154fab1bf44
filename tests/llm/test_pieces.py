"""Piece encoding against the library that defines it."""

from __future__ import annotations

import hashlib
import random
import time

import pytest
from sentencepiece import SentencePieceProcessor

from shoplens.llm.pieces import PieceCodec, decode_ids, digest_round_trip, encode_text, read_model


@pytest.fixture(scope="module")
def model():
    return read_model()


def texts():
    rng = random.Random(4)
    alphabets = ["ab ", "aeinorst", "the and ing \n", " \t　▁", "0123456789.,", "éèçß漢字かな😀 ́", "<0xA>s/_-="]
    out = ["", " ", "  ", " a", "a ", "▁", "<s>", "</s> <0x0A> <unk>", "a" * 5000, " " * 999, "\x00x", "ﬁ½"]
    out += ["".join(rng.choice(a) for _ in range(rng.randrange(1, 60))) for a in alphabets for _ in range(400)]
    return out + ["".join(rng.choice("".join(alphabets)) for _ in range(rng.randrange(90))) for _ in range(800)]


def test_ids_and_text_equal_the_library(model):
    own, library = PieceCodec(model), SentencePieceProcessor(model_proto=model)
    for text in texts():
        ids = library.encode(text)
        assert own.encode(text) == ids, text
        assert own.decode(ids) == library.decode(ids), text
        assert own.digests(text) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                                     hashlib.sha256(library.decode(ids).encode()).hexdigest()), text


def test_long_texts_without_spaces(model):
    own, library = PieceCodec(model), SentencePieceProcessor(model_proto=model)
    start = time.perf_counter()
    for text in ("漢字かな交じり文" * 125_000, "\n".join(f"word{i % 700}" for i in range(130_000)), "ab" * 500_000):
        found = own.encode(text)
        assert own.decode(found) == text
    assert time.perf_counter() - start < 60
    for text in ("漢字かな交じり文" * 2_000, "\n".join(f"word{i % 700}" for i in range(4_000))):
        assert own.encode(text) == library.encode(text)


def test_any_ids_decode_as_in_the_library(model):
    own, library, rng = PieceCodec(model), SentencePieceProcessor(model_proto=model), random.Random(1)
    for _ in range(500):
        ids = [rng.randrange(1, rng.choice([300, 32000])) for _ in range(rng.randrange(8))]
        assert own.decode(ids) == library.decode(ids), ids


def test_tables_with_odd_rows(spark, model):
    rows = [(1, "a text", 9), (1, "a text", 9), (2, None, None), (3, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    out = digest_round_trip(docs, model).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in out) == [(1, 2), (1, 2), (2, 0), (3, 0)]
    back = decode_ids(encode_text(docs, model), model).collect()
    assert all(r.decoded == (r.text or "") for r in back)
    assert digest_round_trip(docs.limit(0), model).count() == 0
