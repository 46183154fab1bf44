"""Quality classifier: an additive model with pairwise interactions, learned by boosting.

Every feature has a lookup table over its bins, and so has each chosen pair of features.
Training goes round the features and adds a shallow tree's output to one table at a time; a
score is a sum of table entries, so the model can be read and scored with array look-ups.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.batches import with_computed
from shoplens.llm.quality_rules import LineRules, judge, repeated
from shoplens.llm.words import text_slices
from shoplens.session import run_folder

FEATURES = ("log_words", "word_length", "symbols", "upper", "digits", "stops", "marks", "copied_lines",
            "repeated_words", "distinct_words", "words_per_line", "other_scripts")
#: Labelled rows used for training at most; beyond it, a share of them chosen by hash.
TRAINING_ROWS = 200_000


def _counter(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_KINDS = {"upper": _counter(bytes(range(65, 91))), "digits": _counter(b"0123456789"), "stops": _counter(b".,;"),
          "marks": _counter(b"!?@~^=_+\\/{}[]()"), "other_scripts": np.arange(256) >= 0xE0, "lines": _counter(b"\n")}


def text_features(column: pa.Array) -> np.ndarray:
    """One row of :data:`FEATURES` per text, all but the first being shares or means."""
    out = [np.zeros((0, len(FEATURES)))]
    for part in text_slices(column):
        counts = judge(part, LineRules())[0]
        words = np.maximum(counts["n_words"], 1)
        chars = np.maximum(counts["word_chars"], 1)
        total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[part.row_bounds])
        of = {kind: total(table[part.data]) for kind, table in _KINDS.items()}
        rows = part.row_of_word()
        again = np.bincount(rows, weights=repeated(rows, part.hashes(), later_only=True), minlength=part.rows)
        lines = of["lines"] + 1
        out.append(np.column_stack([
            np.log1p(counts["n_words"]), counts["word_chars"] / words, counts["n_symbols"] / words,
            of["upper"] / chars, of["digits"] / chars, of["stops"] / words, of["marks"] / words,
            counts["n_dup_lines"] / lines, counts["n_repeat_words"] / words, 1 - again / words,
            words / lines, of["other_scripts"] / chars]))
    return np.concatenate(out)


@dataclass
class AdditiveModel:
    """Lookup tables of single features and pairs; fit with :meth:`fit`, apply with :meth:`score`."""

    bins: int = 32
    pair_bins: int = 8
    pairs: int = 6
    rounds: int = 60
    rate: float = 0.15
    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[tuple[tuple[int, ...], np.ndarray]] = field(default_factory=list)

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, i], "right") for i, e in enumerate(self.edges)])

    def _cells(self, binned: np.ndarray, at: tuple[int, ...]) -> np.ndarray:
        if len(at) == 1:
            return binned[:, at[0]]
        coarse = binned[:, at] * self.pair_bins // self.bins
        return coarse[:, 0] * self.pair_bins + coarse[:, 1]

    @staticmethod
    def _tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
        """Newton steps of the leaves of a shallow tree over ordered bins."""
        penalty = 1.0
        if depth and len(slope) > 1:
            left_s, left_w = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
            gain = left_s ** 2 / (left_w + penalty) + (slope.sum() - left_s) ** 2 / (weight.sum() - left_w + penalty)
            cut = int(np.argmax(gain)) + 1
            if gain[cut - 1] > slope.sum() ** 2 / (weight.sum() + penalty) + 1e-9:
                return np.concatenate([AdditiveModel._tree(slope[:cut], weight[:cut], depth - 1),
                                       AdditiveModel._tree(slope[cut:], weight[cut:], depth - 1)])
        return np.full(len(slope), slope.sum() / (weight.sum() + penalty))

    def _boost(self, y: np.ndarray, margin: np.ndarray, cells: list[np.ndarray], terms: list[tuple[int, ...]]) -> None:
        sizes = [self.bins if len(t) == 1 else self.pair_bins ** 2 for t in terms]
        tables = [np.zeros(n) for n in sizes]
        for _ in range(self.rounds):
            for cell, table, n, term in zip(cells, tables, sizes, terms):
                p = 1 / (1 + np.exp(-margin))
                slope = np.bincount(cell, weights=y - p, minlength=n)
                weight = np.bincount(cell, weights=p * (1 - p), minlength=n)
                if len(term) == 1:
                    step = self._tree(slope, weight)
                else:  # a tree over the second feature within the halves of the first
                    half = n // 2
                    fold = lambda v: v.reshape(-1, self.pair_bins).sum(axis=0)
                    step = np.concatenate([np.tile(self._tree(fold(slope[s]), fold(weight[s])), self.pair_bins // 2)
                                           for s in (slice(0, half), slice(half, n))])
                table += self.rate * step
                margin += self.rate * step[cell]
        self.tables += list(zip(terms, tables))

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        """Learn from features and labels 0 or 1; without both labels every score is their mean."""
        x, y = np.nan_to_num(np.asarray(x, float)), np.asarray(y, float)
        share = float(np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3))
        self.base, self.tables = float(np.log(share / (1 - share))), []
        self.edges = [np.unique(np.quantile(x[:, i], np.linspace(0, 1, self.bins + 1)[1:-1])) if len(x) else np.zeros(0)
                      for i in range(x.shape[1])]
        if len(np.unique(y)) < 2:
            return self
        binned, margin = self._binned(x), np.full(len(y), self.base)
        singles = [(i,) for i in range(x.shape[1])]
        self._boost(y, margin, [self._cells(binned, t) for t in singles], singles)
        rest = y - 1 / (1 + np.exp(-margin))
        gains = {}
        for pair in combinations(range(x.shape[1]), 2):  # pairs that explain most of what is left
            cell = self._cells(binned, pair)
            left, n = np.bincount(cell, weights=rest), np.bincount(cell)
            gains[pair] = float((left ** 2 / (n + 1)).sum())
        best = sorted(gains, key=gains.get, reverse=True)[:self.pairs]
        self._boost(y, margin, [self._cells(binned, p) for p in best], best)
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        binned = self._binned(np.nan_to_num(x))
        margin = np.full(len(x), self.base)
        for term, table in self.tables:
            margin += table[self._cells(binned, term)]
        return 1 / (1 + np.exp(-margin))


def fold_of(doc_id: Column, folds: int = 5) -> Column:
    """Fixed fold of a document: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def train(features: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit on rows of ``doc_id, features`` with a 0 or 1 in ``labels.quality``, fold 0 left out."""
    rows = (features.join(labels.filter("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
            .filter(fold_of(F.col("doc_id")) != 0).select("doc_id", "features", "quality"))
    n = rows.count()
    if n > max_rows:
        rows = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * max_rows / n))
    found = rows.orderBy("doc_id").select("features", "quality").toArrow()
    x = np.array(found["features"].to_pylist(), float).reshape(-1, len(FEATURES))
    return AdditiveModel().fit(x, found["quality"].to_numpy())


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs`` (``doc_id, text``).

    The model learns from labelled rows outside fold 0 (``held_out``) and sees only the text.
    Null and empty texts are scored like any other; labels that are neither 0 nor 1 are skipped.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "quality-features")
    with_computed(docs.select("doc_id", "text"), "features array<double>",
                  lambda b: {"features": pa.array(list(text_features(b.column("text"))), pa.list_(pa.float64()))}
                  ).drop("text").write.parquet(folder)
    features = spark.read.parquet(folder)
    model = train(features, labels)

    def compute(batch: pa.RecordBatch) -> dict[str, object]:
        x = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
        return {"score": pa.array(model.score(x), pa.float64())}

    return with_computed(features, "score double", compute).select(
        "doc_id", (fold_of(F.col("doc_id")) == 0).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def classify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return score_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
