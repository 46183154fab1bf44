"""Packing: exact ids in full sequences, and a curve that keeps neighbours together."""

from __future__ import annotations

import itertools
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from shoplens.llm.packing import WordTokens, hilbert_keys, pack_documents, read_tokenizer


def test_curve_visits_every_cell_in_unit_steps():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        points = np.array(list(itertools.product(range(2 ** bits), repeat=dimensions)))
        keys = hilbert_keys(points, bits)
        assert sorted(keys) == list(range(len(points)))
        path = points[np.argsort(keys)]
        assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_word_tokens_equal_the_tokenizer():
    rng = random.Random(8)
    tokens, whole = WordTokens(read_tokenizer()), Tokenizer.from_str(read_tokenizer())
    words = ["The", "é.", "ÉTÉ,", "don't", "it's.", "a\x1cb", "!\x1c!", "x\xa0y", "12.5", "漢字", "İstanbul", "ΟΔΟΣ", "ß",
             "\n", "", "\t", "...", ",.", "́", "e", "<|endoftext|>", "b<|endoftext|>", "ﬁ", "ª", "ÿ."]
    for _ in range(1500):
        text = "".join(rng.choice([" ", "\n", "", "  "]) + rng.choice(words) for _ in range(rng.randrange(9)))
        ids = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(tokens.encode(text), "<u4").tolist() == ids, text


def test_each_id_lies_in_one_piece(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(["red", "blue", "Über", "x."]) for _ in range(rng.randrange(60)))) for i in range(300)]
    rows += [(None, None), (7001, None), (7002, ""), (7003, "long " * 9000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int")
    whole = Tokenizer.from_str(read_tokenizer())
    expected = {i: [*whole.encode(t or "", add_special_tokens=False).ids, 2] for i, t in rows}
    pieces, sequences = {}, {}
    for p in pack_documents(docs, read_tokenizer(), size=128).collect():
        pieces.setdefault(p.doc_id, []).append((p.start, p.length, p.ids_crc32, p.doc_tokens))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert pieces.keys() == expected.keys()
    for doc, ids in expected.items():
        at = 0
        for start, length, crc, total in sorted(pieces[doc]):
            assert (start, total) == (at, len(ids))
            assert crc == zlib.crc32(np.array(ids[start:start + length], "<u4").tobytes())
            at += length
        assert at == len(ids)
    filled = []
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        filled.append(at)
    assert sum(f < 128 for f in filled) <= 1 and max(filled) == 128


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), read_tokenizer()).count() == 0
