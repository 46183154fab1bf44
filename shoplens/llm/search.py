"""Ranked lexical search with impact-sorted lists, read until nothing about the best can change.

Documents are dealt into shards.  In each shard a term's list holds the documents with the term,
those with the highest impact first.  Lists are read from the front, never at random.  What was
read gives every document a lower bound of its score; the impacts reached so far bound what the
unread rest can add.  Reading ends when the best documents, their order and their scores are certain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.batches import with_computed
from shoplens.llm.words import span_hashes, text_slices
from shoplens.session import run_folder

#: Items searched for in one pass over the documents.
ITEMS_PER_PASS = 1000
#: Postings of a shard at most (and one document at least).
SHARD_POSTINGS = 1 << 20
#: Postings read from each list in the first round; each later round reads twice as many.
FIRST_READ = 256
_TERM = np.ones(256, bool)
_TERM[:128] = [chr(b).isalnum() for b in range(128)]
_LAST = np.iinfo(np.int64).max


def term_hashes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bounds of each row's terms and 64-bit term hashes, slice by slice.

    A term is a run of ASCII letters, digits and all characters beyond ASCII, with A-Z read as a-z.
    """
    for part in text_slices(column):
        inside = np.zeros(len(part.data) + 2, bool)
        inside[1:-1] = _TERM[part.data]
        starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        edges = part.row_bounds[1:-1]
        edges = edges[inside[edges] & inside[edges + 1]]  # a term ends where its row ends
        starts[edges] = ends[edges] = True
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
        yield part.first_row, np.searchsorted(starts, part.row_bounds), span_hashes(part.data, starts, ends, True)


def posted(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """``doc_id, n_terms, terms, counts``: the sorted hashes ``wanted`` found in each row, as indexes."""

    def compute(batch: pa.RecordBatch) -> dict[str, object]:
        sizes, terms, counts = [], [], []
        for _, bounds, hashes in term_hashes(batch.column("text")):
            rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
            hit = wanted[at] == hashes
            keys, n = np.unique(rows[hit] * len(wanted) + at[hit], return_counts=True)
            cuts = np.searchsorted(keys, np.arange(1, len(bounds) - 1) * len(wanted))
            sizes.append(np.diff(bounds))
            terms += np.split((keys % len(wanted)).astype(np.int32), cuts)
            counts += np.split(n.astype(np.int32), cuts)
        return {"n_terms": pa.array(np.concatenate(sizes) if sizes else [], pa.int64()),
                "terms": pa.array(terms, pa.list_(pa.int32())), "counts": pa.array(counts, pa.list_(pa.int32()))}

    return with_computed(docs.select("doc_id", "text"), "n_terms long, terms array<int>, counts array<int>", compute).drop("text")


class Shard:
    """Impact-sorted lists of some documents.  Ids must ascend, so that places order equal scores."""

    def __init__(self, terms: np.ndarray, places: np.ndarray, impacts: np.ndarray, n_docs: int, n_terms: int):
        order = np.lexsort((-impacts, terms))
        self.places, self.impacts, self.n_docs = places[order], impacts[order], n_docs
        self.bounds = np.searchsorted(terms[order], np.arange(n_terms + 1))

    def best(self, terms: np.ndarray, k: int, floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Places and exact scores of the ``k`` best documents for ``terms`` with ``floor`` or more.

        Equal scores are ordered by place.
        """
        lists = [(int(self.bounds[t]), int(self.bounds[t + 1])) for t in terms if self.bounds[t] < self.bounds[t + 1]]
        lower, seen = np.zeros(self.n_docs, np.int64), np.zeros((len(lists), self.n_docs), bool)
        at, step = [start for start, _ in lists], FIRST_READ
        while True:
            for i, (_, end) in enumerate(lists):
                read = slice(at[i], min(end, at[i] + step))
                lower[self.places[read]] += self.impacts[read]
                seen[i, self.places[read]] = True
                at[i] = read.stop
            step *= 2
            # No unread posting of a list has a higher impact than the next one.
            ahead = np.array([self.impacts[a] if a < end else 0 for a, (_, end) in zip(at, lists)], np.int64)
            least = max(floor, int(np.partition(lower, -k)[-k]) if self.n_docs >= k else 0)
            open_docs = np.flatnonzero(lower + ahead.sum() >= least)
            more = ahead @ ~seen[:, open_docs]
            open_docs, more = open_docs[keep := lower[open_docs] + more >= least], more[keep]
            if not more.any():  # everyone who can still be among the best has an exact score
                first = np.lexsort((open_docs, -lower[open_docs]))[:k]
                return open_docs[first], lower[open_docs[first]]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Consecutive rows with about :data:`SHARD_POSTINGS` postings."""
    held, n = [], 0
    for batch in batches:
        sizes = np.cumsum(batch.column("terms").value_lengths().to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, before + SHARD_POSTINGS - n, "right")))
            held.append(batch.slice(start, stop - start))
            n += int(sizes[min(stop, batch.num_rows) - 1] - before)
            start = stop
            if n >= SHARD_POSTINGS or start < batch.num_rows:
                yield pa.Table.from_batches(held)
                held, n = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _search(docs: DataFrame, items: list[tuple[int, str]], k: int, folder: str) -> DataFrame:
    """``item, doc_id, score``: for each item (by index) the ``k`` best rows of every task."""
    found = [np.zeros(0, np.uint64)] * len(items)
    for first, bounds, hashes in term_hashes(pa.array([text for _, text in items], pa.string())):
        for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            found[first + row] = np.unique(hashes[a:b])
    wanted = np.unique(np.concatenate(found))
    if not len(wanted):
        return docs.limit(0).selectExpr("cast(null as int) as item", "doc_id", "0L as score")
    posted(docs, wanted).write.parquet(folder)
    index = docs.sparkSession.read.parquet(folder).filter("n_terms > 0")
    n_docs, length = index.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.zeros(len(wanted), np.int64)
    for term, df in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    queries = [np.searchsorted(wanted, terms) for terms in found]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Of the rows of earlier shards only the best stay, and their scores are the floor for later ones.
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for table in _shards(batches):
            table = table.sort_by("doc_id").combine_chunks()  # null ids come last
            ids = table["doc_id"].fill_null(_LAST).to_numpy()
            lists = table["terms"].combine_chunks()
            places = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy(zero_copy_only=False))
            terms = lists.flatten().to_numpy()
            times = table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
            damping = 10 + 90 * table["n_terms"].to_numpy() * n_docs // length
            impacts = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * damping[places]))
            shard = Shard(terms, places, impacts, len(ids), len(wanted))
            for item, query in enumerate(queries):
                held, scores = best[item]
                at, new = shard.best(query, k, int(scores[-1]) if len(scores) == k else 1)
                held, scores = np.concatenate([held, ids[at]]), np.concatenate([scores, new])
                order = np.lexsort((held, -scores))[:k]
                best[item] = held[order], scores[order]
        sizes = [len(held) for held, _ in best]
        held = np.concatenate([held for held, _ in best])
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(best)), sizes).astype(np.int32)), pa.array(held, pa.int64(), mask=held == _LAST),
            pa.array(np.concatenate([scores for _, scores in best]))], ["item", "doc_id", "score"])

    return index.mapInArrow(rank, "item int, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best rows of ``docs`` for every text in ``items``.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``; other columns are ignored.
    A score adds, over an item's distinct terms, a weight for rarity times a saturating share of
    the term's occurrences, damped in long documents; all in integers.  Equal scores are ordered
    by ``doc_id``, nulls last.  Rows without any of the terms are never returned, nor are items
    without terms.  Repeated documents count one by one; equal items are searched for once.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "search")
    asked, passes = items.select("item_id", "text").distinct().toLocalIterator(), []
    while block := [tuple(row) for _, row in zip(range(ITEMS_PER_PASS), asked)]:
        found = _search(docs, block, k, f"{folder}/index-{len(passes)}")
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], "item int, item_id long")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        passes.append(found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
                      .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    out = passes[0] if passes else spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for more in passes[1:]:
        out = out.unionByName(more)
    return out


def rank_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
