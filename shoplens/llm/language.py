"""Identify the language of texts by prediction by partial matching over bytes.

Each language has a context tree: how often every byte followed the bytes before it, for
contexts of up to ``order`` bytes.  A byte costs its code length under the longest context
that has seen it; every shorter step costs an escape.  Statistics are frozen after training,
so the code length of each gram is worked out once and texts are scored by look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.batches import bound_batches, with_computed
from shoplens.llm.words import TextSlice, text_slices

#: Bytes of context at most.
ORDER = 3
#: UTF-8 bytes of training text per language at most (expected); beyond it, texts are chosen by hash.
TRAINING_BYTES = 4_000_000
UNKNOWN = "und"


def byte_grams(part: TextSlice, order: int) -> np.ndarray:
    """Every byte with the ``order`` bytes before it, as one number; texts start after line breaks."""
    lead = order * np.arange(1, part.rows + 1)
    at = np.arange(len(part.data)) + np.repeat(lead, np.diff(part.row_bounds))
    padded = np.full(len(part.data) + order * part.rows, 10, np.uint64)
    padded[at] = part.data
    grams = np.zeros(len(at), np.uint64)
    for back in range(order, -1, -1):
        grams = (grams << np.uint64(8)) | padded[at - back]
    return grams


def _look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` lies in the sorted ``keys``, and whether it does."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class ContextTrees:
    """Frozen code lengths, in bits, of byte grams under each of several languages."""

    def __init__(self, langs: list[str], owner: np.ndarray, grams: np.ndarray, counts: np.ndarray, order: int = ORDER):
        """Learn from grams of ``order + 1`` bytes, each with the index of its language and a count."""
        self.langs, self.order = langs, order
        #: Per context length: grams seen in any language with their costs, contexts with their escapes.
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        for length in range(order + 1):
            short = grams & np.uint64((1 << 8 * (length + 1)) - 1)
            keys, at = np.unique(short, return_inverse=True)
            seen = np.zeros((len(keys), len(langs)))
            np.add.at(seen, (at, owner), counts)
            contexts, of = np.unique(keys >> np.uint64(8), return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(langs)))
            np.add.at(total, of, seen)
            np.add.at(kinds, of, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escapes = np.where(total > 0, np.log2((total + kinds) / kinds), 0.0)
                costs = np.log2((total + kinds)[of] / seen)
            rest = escapes[of] + self.costs(keys, length - 1)
            self.levels.append((keys, np.where(seen > 0, costs, rest).astype(np.float32),
                                contexts, escapes.astype(np.float32)))

    def costs(self, grams: np.ndarray, length: int | None = None) -> np.ndarray:
        """Bits of the last byte of each gram after the ``length`` bytes before it, per language."""
        length = self.order if length is None else length
        if length < 0:
            return np.full((len(grams), len(self.langs)), 8, np.float32)
        keys, costs, contexts, escapes = self.levels[length]
        grams = grams & np.uint64((1 << 8 * (length + 1)) - 1)
        at, found = _look_up(keys, grams)
        out = costs[at] if len(keys) else np.zeros((len(grams), len(self.langs)), np.float32)
        new = np.flatnonzero(~found)
        if len(new):
            out[new] = self.costs(grams[new], length - 1)
            at, found = _look_up(contexts, grams[new] >> np.uint64(8))
            out[new[found]] += escapes[at[found]]
        return out

    def code_lengths(self, column: pa.Array) -> np.ndarray:
        """Bits of each whole text under each language."""
        out = [np.zeros((0, len(self.langs)))]
        for part in text_slices(column):
            total = np.zeros((part.rows, len(self.langs)))
            filled = np.flatnonzero(np.diff(part.row_bounds))
            if len(filled):
                total[filled] = np.add.reduceat(self.costs(byte_grams(part, self.order)), part.row_bounds[filled],
                                                axis=0, dtype=np.float64)
            out.append(total)
        return np.concatenate(out)


def _sampled(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Rows of each ``lang`` with about ``max_bytes`` of text, chosen by a hash of the text."""
    size = docs.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("bytes"))
    share = size.select("lang", F.least(F.lit(1.0), max_bytes / F.col("bytes")).alias("share"))
    # One row per language, as the model itself has one column for each.
    return docs.join(F.broadcast(share), "lang").filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * F.col("share"))


def train(docs: DataFrame, order: int = ORDER, max_bytes: int = TRAINING_BYTES) -> ContextTrees:
    """Context trees of every ``lang`` in ``docs`` (``text, lang``); rows with a null in either are skipped."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for part in text_slices(batch.column("text")):
                grams = byte_grams(part, order)
                of = np.repeat(langs[part.first_row:part.first_row + part.rows], np.diff(part.row_bounds))
                for lang in set(of):
                    keys, n = np.unique(grams[of == lang], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()),
                                                      pa.array(keys.astype(np.int64)), pa.array(n.astype(np.int64))],
                                                     ["lang", "gram", "n"])

    bound_batches(docs.sparkSession)
    known = docs.select("lang", "text").filter("lang is not null and text is not null")
    found = (_sampled(known, max_bytes).select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    langs, owner = np.unique(np.array(found["lang"].to_pylist(), str), return_inverse=True)
    return ContextTrees(langs.tolist(), owner, found["gram"].to_numpy().astype(np.uint64), found["n"].to_numpy(), order)


def identify(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, judged by the whole ``text`` alone.

    The language with the shortest code wins (the first by name among equals); the score is its
    probability when all were equally likely before.  Texts that are null or hold no letter, and
    all texts if no language was learned, get ``und`` and 0.  Other columns and all rows stay;
    columns of the two names are replaced.
    """

    def compute(batch: pa.RecordBatch) -> dict[str, object]:
        bits = trees.code_lengths(batch.column("text"))
        best = bits.argmin(axis=1)
        odds = np.exp2(np.minimum(0, bits.min(axis=1)[:, None] - bits)).sum(axis=1)
        return {"lang_pred": pa.array([trees.langs[i] for i in best], pa.string()), "score": pa.array(1 / odds, pa.float64())}

    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not trees.langs:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    return with_computed(docs, "lang_pred string, score double", compute).withColumns({
        "lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNKNOWN),
        "score": F.when(known, F.col("score")).otherwise(0.0)})


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fixed quarter, by CRC-32 of its id as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def identify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the three quarters that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    trees = train(docs.filter(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), trees).drop("text")
