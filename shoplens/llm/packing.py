"""Pack documents into token sequences of fixed length, neighbours in meaning side by side.

Each document becomes a hashed word vector, projected to a few dimensions and placed on a
Hilbert curve.  The table is range-sorted along the curve and cut into full sequences within
each partition; the open ends of the partitions, less than one sequence each, are joined last.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from shoplens.llm.batches import with_computed
from shoplens.llm.words import text_slices
from shoplens.session import run_folder, shuffle_partitions

TOKENIZER = "word_bpe_49k.json"
BUCKETS, DIMENSIONS, BITS = 256, 4, 8
KEPT_WORDS = 700_000
#: Open ends of so many partitions are joined by one task.
ENDS_TOGETHER = 1024


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place along the Hilbert curve of points with integer coordinates below ``2 ** bits``."""
    x = points.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:  # undo the rotations and reflections of the cells, from the largest cell down
        for axis in x:
            swap = np.where(axis & q, 0, (x[0] ^ axis) & (q - 1))
            x[0] ^= np.where(axis & q, q - 1, 0)
            x[0] ^= swap
            axis ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = top
    while q > 1:
        flip ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | ((axis >> bit) & 1)
    return key


def curve_keys(column: pa.Array) -> np.ndarray:
    """Hilbert key of every text; texts without words share the middle of the space."""
    project = np.random.default_rng(11).standard_normal((BUCKETS, DIMENSIONS))
    keys = [np.zeros(0, np.int64)]
    for part in text_slices(column):
        words = part.hashes()
        cell = part.row_of_word() * BUCKETS + (words % np.uint64(BUCKETS)).astype(np.int64)
        sign = np.where(words >> np.uint64(63), 1.0, -1.0)
        vectors = np.bincount(cell, weights=sign, minlength=part.rows * BUCKETS).reshape(part.rows, BUCKETS)
        length = np.linalg.norm(vectors, axis=1, keepdims=True)
        place = vectors / np.maximum(length, 1) @ project
        keys.append(hilbert_keys(np.clip((place + 3) / 6 * 2 ** BITS, 0, 2 ** BITS - 1)))
    return np.concatenate(keys)


class WordTokens:
    """Token ids of texts, for tokenizers that drop white space; words met before are looked up."""

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        if self._encode(["ab, cd"]) != [b"".join(self._encode(["ab,", "cd"]))]:
            raise ValueError("the tokenizer must drop white space")
        self.stops = {end: self._encode([end])[0] for end in ".,"}
        self.known: dict[str, bytes] = {}
        self.bare: dict[str, bytes] = {}

    def _encode(self, words: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        if len(self.bare) > KEPT_WORDS:
            self.bare.clear()
        plain = {}
        for word in words:  # letters up to U+00FF fold case alike everywhere, and a stop ends a word
            body = word[:-1] if word[-1:] in self.stops else word
            if body.isalpha() and max(body) < "Ā":
                plain[word] = body.lower()
        new = list({b for b in plain.values() if b not in self.bare} | {w for w in words if w not in plain})
        ids = dict(zip(new, self._encode(new)))
        for word in words:
            if word in plain:
                body = plain[word]
                if body in ids:
                    self.bare[body] = ids[body]
                self.known[word] = self.bare[body] + (self.stops[word[-1]] if len(body) < len(word) else b"")
            else:
                self.known[word] = ids[word]

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        words = text.replace("\n", " ").split(" ")
        new = set(words).difference(self.known)
        if new:
            if len(self.known) + len(new) > KEPT_WORDS:
                self.known.clear()
                new = set(words)
            self._learn(list(new))
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=2)
def word_tokens(tokenizer: str) -> WordTokens:
    """The token table of this worker for a tokenizer, given as its JSON text."""
    return WordTokens(tokenizer)


class Packer:
    """Cuts a stream of documents into full sequences; the last one stays open."""

    def __init__(self, size: int):
        self.size, self.sequence, self.offset = size, 0, 0
        self.open: list[tuple] = []
        self.done: list[tuple] = []

    def add(self, doc_id: object, ids: bytes, start: int = 0, doc_tokens: int | None = None) -> None:
        total = len(ids) // 4
        at = 0
        while at < total:
            take = min(self.size - self.offset, total - at)
            self.open.append((doc_id, start + at, take, ids[4 * at:4 * (at + take)],
                              total if doc_tokens is None else doc_tokens, self.sequence, self.offset))
            at, self.offset = at + take, self.offset + take
            if self.offset == self.size:
                self.done += self.open
                self.open, self.offset, self.sequence = [], 0, self.sequence + 1


def _piece(row: tuple) -> tuple:
    doc_id, start, length, ids, total, sequence, offset = row
    return doc_id, start, length, zlib.crc32(ids), total, sequence, offset


PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack the tokens of ``docs`` (``doc_id, text``; other columns are ignored) without gaps.

    Every row gives its ids and ``end_id``; a null or empty text gives the latter alone, and
    repeated rows are packed one by one.  Returns one row per piece: ``doc_id, start, length,
    ids_crc32, doc_tokens, sequence_id, offset``.  All sequences are full but the last of each
    ``ENDS_TOGETHER`` partitions.  ``tokenizer`` is the JSON text of a tokenizer file.
    """
    spark = docs.sparkSession
    id_field = docs.select("doc_id").schema[0]
    placed = with_computed(docs.select("doc_id", "text"), "curve long", lambda b: {"curve": curve_keys(b.column("text"))})
    ordered = placed.repartitionByRange(shuffle_partitions(spark), "curve", "doc_id").sortWithinPartitions("curve", "doc_id")
    pieces = T.StructType([id_field, *T.StructType.fromDDL(PIECE)])
    stored = T.StructType([*pieces, *T.StructType.fromDDL("part int, open_ids binary")])
    id_type = to_arrow_type(id_field.dataType)
    end = np.array([end_id], "<u4").tobytes()

    def table(rows: list[tuple], part: int, open_ids: list[bytes | None]) -> pa.RecordBatch:
        columns = list(zip(*map(_piece, rows)))
        types = [id_type, *[pa.int64()] * 6]
        arrays = [pa.array(c, t) for c, t in zip(columns, types)]
        return pa.RecordBatch.from_arrays([*arrays, pa.array([part] * len(rows), pa.int32()),
                                           pa.array(open_ids, pa.binary())], stored.names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer, part = word_tokens(tokenizer).encode, Packer(size), TaskContext.get().partitionId()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                packer.add(doc_id, encode(text.as_py() or "") + end)
                if len(packer.done) >= 1000:
                    yield table(packer.done, part, [None] * len(packer.done))
                    packer.done = []
        for rows, ids in ((packer.done, [None] * len(packer.done)), (packer.open, [r[3] for r in packer.open])):
            if rows:
                yield table(rows, part, ids)

    folder = run_folder(spark, "packed")
    ordered.mapInArrow(pack, stored).write.parquet(folder)
    rows = spark.read.schema(stored).parquet(folder)
    full = rows.filter("open_ids is null")
    # One row per partition, so both the running sum and the broadcast stay small.
    counts = full.groupBy("part").agg((F.max("sequence_id") + 1).alias("n")).collect()
    first, total = {}, 0
    for part, n in sorted(counts):
        first[part], total = total, total + n
    starts = spark.createDataFrame(list(first.items()), "part int, first_sequence long")

    def join_ends(ends: pd.DataFrame) -> pd.DataFrame:
        packer = Packer(size)
        packer.sequence = total + int(ends["lot"].iloc[0]) * ENDS_TOGETHER
        for r in ends.sort_values(["part", "offset"]).itertuples():
            packer.add(r.doc_id, r.open_ids, r.start, r.doc_tokens)
        return pd.DataFrame([_piece(r) for r in packer.done + packer.open], columns=pieces.names)

    ends = rows.filter("open_ids is not null").withColumn("lot", F.floor(F.col("part") / ENDS_TOGETHER))
    return (full.join(F.broadcast(starts), "part")
            .withColumn("sequence_id", F.col("sequence_id") + F.col("first_sequence")).select(*pieces.names)
            .unionByName(ends.groupBy("lot").applyInPandas(join_ends, pieces)))


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's content; by default from the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def pack_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_tokenizer())
