"""Line-first cleaning: failing lines go first, then documents that lose too much text.

A line fails when it is mostly symbols, shouted, a strip of navigation links, a copy of an
earlier line, a long run of words without any punctuation, or consists of boilerplate phrases to
a large part.  Headings, list items, prices and lines of code such as a closing brace stay.
Everything is counted with array operations over slices of many documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.batches import with_computed
from shoplens.llm.words import TextSlice, mix, span_hashes, text_slices

#: Phrases of page furniture, lower case.
BOILERPLATE = (b"all rights reserved", b"accept cookies", b"cookie policy", b"privacy policy", b"terms of use",
               b"terms of service", b"enable javascript", b"lorem ipsum", b"click here to", b"sign up for our")


def _table(members: bytes | range) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_SYMBOL, _UPPER = _table(b"#*$%&|<>"), _table(range(65, 91))
#: Signs between the links of a menu, as bars, bullets, middle dots, arrows or slashes of their own.
BARS = ("|", "•", "·", "»", "›", "→", " / ", " > ", " - ", " – ")
_BARS = tuple(bar.encode() for bar in BARS)
#: Bytes that show punctuation.  Characters of three bytes count too: they hold the marks of other scripts.
_STOP = _table([*b".,;:!?()\"=", *range(0xE0, 0xF0)])
_LETTER = _table([*range(65, 91), *range(97, 123)])
_WORD_START = ~_table([*range(0x09, 0x0E), 0x20, *range(0x80, 0xC0)])  # a code point of a word begins
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and the share of words a document may lose."""

    symbol_share: float = 0.25  # of the characters outside white space
    upper_share: float = 0.7  # of the letters, in lines of as many words as copies need
    copy_words: int = 3  # shorter lines may repeat
    unmarked_words: int = 100  # more words without punctuation are no sentences
    bars: int = 3
    words_per_bar: float = 3.0
    phrase_share: float = 0.2
    max_lost: float = 0.4
    min_words: int = 50
    max_repeat_percent: int = 50


def _sums(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[ends] - total[starts]


def repeated(rows: np.ndarray, hashes: np.ndarray, later_only: bool) -> np.ndarray:
    """Which entries share their row and hash with another one (``later_only``: with an earlier one)."""
    keys = mix(hashes + mix(rows.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    if not later_only:
        found[order[:-1][same]] = True
    return found


def repeat_words(part: TextSlice) -> np.ndarray:
    """Words per row that lie in a window of three words found at least twice in the row."""
    words, rows = part.hashes(fold_case=False), part.row_of_word()
    covered = np.zeros(len(words), bool)
    if len(words) >= 3:
        k = np.uint64(0x9E3779B97F4A7C15)
        windows = mix((words[:-2] * k + words[1:-1]) * k + words[2:])
        at = np.flatnonzero(rows[:-2] == rows[2:])
        hit = at[repeated(rows[at], windows[at], later_only=False)]
        for step in range(3):
            covered[hit + step] = True
    return _sums(covered, part.word_bounds[:-1], part.word_bounds[1:])


def judge(part: TextSlice, rules: LineRules) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Counts and verdict per row; then row, start and whether it stays of every line."""
    data, bounds = part.data, part.row_bounds
    breaks = np.flatnonzero(data == 10)
    starts = np.concatenate([bounds[:-1], breaks + 1])
    rows = np.concatenate([np.arange(part.rows), np.searchsorted(bounds, breaks, "right") - 1])
    order = np.lexsort((starts, rows))
    starts, rows = starts[order], rows[order]
    last = np.concatenate([rows[1:] != rows[:-1], [True]])
    ends = np.where(last, bounds[rows + 1], np.concatenate([starts[1:] - 1, [0]]))
    first_word, end_word = np.searchsorted(part.starts, starts), np.searchsorted(part.starts, ends)
    words = end_word - first_word

    worded = np.flatnonzero(words > 0)
    copy = np.zeros(len(starts), bool)
    copy[worded] = repeated(rows[worded], span_hashes(data, starts[worded], ends[worded], False), later_only=True)
    chars, symbols = _sums(_WORD_START[data], starts, ends), _sums(_SYMBOL[data], starts, ends)
    upper, letters = _sums(_UPPER[data], starts, ends), _sums(_LETTER[data], starts, ends)
    text = _FOLD[data].tobytes()

    def found(phrase: bytes) -> np.ndarray:
        """How often each line holds a phrase."""
        hits, at = [], text.find(phrase)
        while at >= 0:
            hits.append(at)
            at = text.find(phrase, at + 1)
        line = np.searchsorted(starts, np.array(hits, np.int64), "right") - 1
        return np.bincount(line[np.array(hits, np.int64) + len(phrase) <= ends[line]], minlength=len(starts))

    bars = np.maximum.reduce([found(bar) for bar in _BARS])
    fails = copy & (words >= rules.copy_words)
    fails |= symbols > rules.symbol_share * chars
    fails |= (words >= rules.copy_words) & (upper > rules.upper_share * letters)
    fails |= (bars >= rules.bars) & (words - bars <= rules.words_per_bar * (bars + 1))
    fails |= (words > rules.unmarked_words) & (_sums(_STOP[data], starts, ends) == 0)
    furniture = sum(found(phrase) * (phrase.count(b" ") + 1) for phrase in BOILERPLATE)
    fails |= (furniture > 0) & (furniture >= rules.phrase_share * words)
    fails &= words > 0

    n_words = np.diff(part.word_bounds)
    n_repeat = repeat_words(part)
    lost = np.bincount(rows, weights=np.where(fails, words, 0), minlength=part.rows)
    base_failed = (n_words < rules.min_words) | (100 * n_repeat > rules.max_repeat_percent * n_words)
    counts = {
        "n_words": n_words, "word_chars": _sums(_WORD_START[data], bounds[:-1], bounds[1:]),
        "n_symbols": _sums(_SYMBOL[data], bounds[:-1], bounds[1:]),
        "n_dup_lines": np.bincount(rows, weights=copy, minlength=part.rows).astype(np.int64),
        "n_repeat_words": n_repeat, "base_failed": base_failed,
        "kept": ~base_failed & (lost <= rules.max_lost * n_words),
    }
    return counts, rows, starts, ~fails


def _cleaned(text: str, stays: np.ndarray) -> str:
    return "\n".join(line for line, stay in zip(text.split("\n"), stays) if stay)


def apply_quality_rules(docs: DataFrame, rules: LineRules = LineRules(), clean: bool = True) -> DataFrame:
    """Judge every row by its ``text`` and, with ``clean``, remove its failing lines.

    Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept``;
    columns of these names are replaced, all others and all rows stay.  The counts describe the
    text before cleaning.  A null or empty text has no words, so it is not kept.  Repeated rows are
    judged alike, and long texts are judged whole.
    """

    def compute(batch: pa.RecordBatch) -> dict[str, object]:
        column = batch.column("text")
        parts, texts = [], column.to_pylist() if clean else None
        for part in text_slices(column):
            counts, rows, _, stays = judge(part, rules)
            parts.append(counts)
            if clean:
                bounds = np.searchsorted(rows, np.arange(part.rows + 1))
                for row in np.unique(rows[~stays]):
                    at = part.first_row + row
                    texts[at] = _cleaned(texts[at], stays[bounds[row]:bounds[row + 1]])
        out = {name: np.concatenate([p[name] for p in parts]) for name in parts[0]} if parts else {
            f: [] for f in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
        if not parts:
            out |= {"base_failed": pa.array([], pa.bool_()), "kept": pa.array([], pa.bool_())}
        return out | ({"text": pa.array(texts, column.type)} if clean else {})

    return with_computed(docs, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                               "n_repeat_words long, base_failed boolean, kept boolean", compute)


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return apply_quality_rules(docs, clean=False).drop("text")
