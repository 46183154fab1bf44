"""Encode text with a byte-pair piece vocabulary by backtracking, and decode it again.

Byte-pair encoding merges neighbours by rank.  The same result is found left to right: take the
longest piece that matches, check that re-merging it with the piece before leaves both as they
are, and step back where no piece fits.  Positions that led nowhere are remembered in a
bitfield, so the work stays in proportion to the text.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.batches import with_computed

SPACE = "▁"
#: Distinct words whose encoding a worker keeps.
KEPT_WORDS = 600_000
MODEL = "piece_bpe_32k.model"


class PieceCodec:
    """Encoder and decoder for the vocabulary of a serialised BPE piece model with byte fallback."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        table = SentencePieceProcessor(model_proto=model)
        self.pieces = [table.id_to_piece(i) for i in range(table.get_piece_size())]
        self.byte_ids = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if table.is_byte(i)}
        self.bytes_of = {i: b for b, i in self.byte_ids.items()}
        self.silent = {i for i in range(len(self.pieces)) if table.is_control(i)}
        plain = {p: i for i, p in enumerate(self.pieces)
                 if not (table.is_byte(i) or i in self.silent or table.is_unknown(i) or table.is_unused(i))}
        self.ids = plain
        self.rank = {p: (-table.get_score(i), i) for p, i in plain.items()}
        self.touching = {p[i:i + 2] for p in plain for i in range(len(p) - 1)}
        #: No piece holds a space after another character, so words can be encoded apart.
        self.by_word = not any(pair[1] == SPACE != pair[0] for pair in self.touching)
        self.matcher = ahocorasick.Automaton()
        for piece, i in plain.items():
            self.matcher.add_word(piece, (len(piece), i))
        self.matcher.make_automaton()
        self.fits: dict[tuple[int, int], bool] = {}
        self.stretches: dict[str, tuple[int, ...]] = {}
        self.words = _Words(self)

    def merged(self, text: str) -> list[str]:
        """Byte-pair merging as defined: always the best-ranked neighbours, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [(self.rank[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.rank]
            if not pairs:
                break
            i = min(pairs)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def fit(self, before: int, piece: int) -> bool:
        """Whether both pieces survive re-merging side by side (``before`` -1: the text's start)."""
        key = (before, piece)
        if key not in self.fits:
            if len(self.fits) > 2_000_000:
                self.fits.clear()
            side = [self.pieces[i] for i in key if i >= 0]
            self.fits[key] = self.merged("".join(side)) == side
        return self.fits[key]

    def _backtracked(self, text: str) -> list[int]:
        matches: list[list[tuple[int, int]]] = [[] for _ in text]
        for end, (size, piece) in self.matcher.iter(text):
            matches[end - size + 1].append((size, piece))  # from the shortest to the longest
        failed = bytearray(len(text) // 8 + 1)
        out: list[int] = []
        taken: list[int] = []
        at, choice = 0, len(matches[0]) - 1
        while at < len(text):
            while choice >= 0:
                size, piece = matches[at][choice]
                end = at + size
                if not failed[end >> 3] >> (end & 7) & 1 and self.fit(out[-1] if out else -1, piece):
                    break
                choice -= 1
            if choice >= 0:
                out.append(piece)
                taken.append(choice)
                at = end
                choice = len(matches[at]) - 1 if at < len(text) else -1
            else:
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(self.pieces[out.pop()])
                choice = taken.pop() - 1
        return out

    def _stretch(self, text: str) -> tuple[int, ...]:
        """Ids of characters that pieces may join; a single one may be unknown."""
        ids = self.stretches.get(text)
        if ids is None:
            if len(text) == 1 and text not in self.ids:
                ids = tuple(self.byte_ids[b] for b in text.encode())
            else:
                ids = tuple(self._backtracked(text))
            if len(self.stretches) >= KEPT_WORDS // 2:
                self.stretches.clear()
            if len(text) <= 64:
                self.stretches[text] = ids
        return ids

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Ids of a stretch of text whose spaces are already written as pieces write them."""
        if word in self.stretches or not word:
            return self.stretches.get(word, ())
        if word[-2:] not in self.touching and word[:-1] in self.stretches:  # a known word and a stop
            return self.stretches[word[:-1]] + self._stretch(word[-1])
        out: list[int] = []
        start = 0
        for i in range(1, len(word)):
            if word[i - 1:i + 1] not in self.touching:  # no piece spans this place
                out += self._stretch(word[start:i])
                start = i
        return (*out, *self._stretch(word[start:]))

    def split(self, text: str) -> list[str]:
        """A text as words, each with the spaces before it; joined they give the text."""
        if not text:
            return []
        if not self.by_word:
            return [SPACE + text.replace(" ", SPACE)]
        words = text.replace(SPACE, " ").split(" ")
        if "" not in words:
            return [SPACE + w for w in words]
        out, spaces = [], ""
        for w in words:
            spaces += SPACE
            if w:
                out.append(spaces + w)
                spaces = ""
        return [*out, spaces] if spaces else out

    def encode(self, text: str) -> list[int]:
        return [i for word in self.split(text) for i in self.encode_word(word)]

    def decode(self, ids: Sequence[int], first: bool = True) -> str:
        """The text of ids; ``first``: they start a text, whose leading space is not its own."""
        if first and ids and self.pieces[ids[0]][:1] != SPACE:
            first = False
        out, raw = [], bytearray()
        for i in ids:
            if i in self.bytes_of:
                raw.append(self.bytes_of[i])
                continue
            if raw:
                out.append(_text_of(bytes(raw)))
                raw.clear()
            if i not in self.silent:
                out.append(self.pieces[i].replace(SPACE, " "))
        if raw:
            out.append(_text_of(bytes(raw)))
        text = "".join(out)
        return text[1:] if first else text

    def digests(self, text: str) -> tuple[int, str, str]:
        """Number of ids, and digests of the ids (decimal, comma-joined) and of the decoded text."""
        words = text.split(" ")
        if text and self.by_word and "" not in words and SPACE not in text:
            ids = b"".join(map(self.words.__getitem__, words))
            changed = self.words.changed
            back = " ".join([changed.get(w, w) for w in words]) if changed else text
        else:
            found = self.encode(text)
            ids, back = _listed(found), self.decode(found)
        return ids.count(b","), hashlib.sha256(ids[:-1]).hexdigest(), hashlib.sha256(back.encode()).hexdigest()


class _Words(dict):
    """Ids, as text, of words after a single space; filled when first asked for.

    Each new word is decoded from its ids; ``changed`` has those that came back different.
    """

    def __init__(self, codec: PieceCodec):
        super().__init__()
        self.codec = codec
        self.changed: dict[str, str] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.codec.encode_word(SPACE + word)
        listed = _listed(ids)
        back = self.codec.decode(ids)
        if back != word:
            self.changed[word] = back
        elif len(word) <= 64:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = listed
        return listed


def _listed(ids: Sequence[int]) -> bytes:
    return b"%d," * len(ids) % tuple(ids)


def _text_of(raw: bytes) -> str:
    """UTF-8 bytes as text, with one replacement character for each byte that fits nowhere."""
    out = []
    while raw:
        try:
            return "".join([*out, raw.decode()])
        except UnicodeDecodeError as error:
            out += [raw[:error.start].decode(), "�"]
            raw = raw[error.start + 1:]
    return "".join(out)


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """The codec of a model, built once per worker."""
    return PieceCodec(model)


def read_model(path: str | None = None) -> bytes:
    """A model file's content; by default from the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def encode_text(docs: DataFrame, model: bytes) -> DataFrame:
    """Add ``ids``, the piece ids of ``text``; none for a null or empty text."""

    def compute(batch: pa.RecordBatch) -> dict[str, object]:
        encode = codec(model).encode
        return {"ids": pa.array([encode(t or "") for t in batch.column("text").to_pylist()], pa.list_(pa.int32()))}

    return with_computed(docs, "ids array<int>", compute)


def decode_ids(docs: DataFrame, model: bytes) -> DataFrame:
    """Add ``decoded``, the text of ``ids``; empty for null or no ids."""

    def compute(batch: pa.RecordBatch) -> dict[str, object]:
        decode = codec(model).decode
        return {"decoded": pa.array([decode(i or []) for i in batch.column("ids").to_pylist()], pa.string())}

    return with_computed(docs, "decoded string", compute)


def digest_round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode and decode every ``text``: adds ``n_tokens, ids_sha256, decoded_sha256``.

    Null texts count as empty.  Columns of these names are replaced; repeated rows stay.
    """

    def compute(batch: pa.RecordBatch) -> dict[str, object]:
        digests = codec(model).digests
        done = [digests(t.as_py() or "") for t in batch.column("text")]
        n, ids, back = zip(*done) if done else ((), (), ())
        return {"n_tokens": pa.array(n, pa.int64()), "ids_sha256": pa.array(ids, pa.string()),
                "decoded_sha256": pa.array(back, pa.string())}

    return with_computed(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string", compute)


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return digest_round_trip(docs, read_model()).drop("text")
