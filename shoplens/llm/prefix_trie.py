"""Prefix trie of conversations, built by merging sorted neighbours from the deepest shared turn up.

Conversations are sorted by their turns.  Two neighbours share some first turns; joining
neighbours in descending order of that depth with union-find gives every node where they part.
Each task builds the forest of its own range and contracts it: whatever cannot reach beyond the
range becomes a finished node, and what is left is no longer than its first and last conversation.
The contracted forests are then merged across their boundaries in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.batches import with_computed
from shoplens.session import run_folder, shuffle_partitions

#: Characters of a turn's digest within a path: 96 bits in base 64.
WIDTH = 16
WORD = r"[^\x20\x09-\x0D]+"
_NOBODY = hashlib.sha256(b"").hexdigest()


@dataclass
class Tree:
    """A run of sorted conversations under one node: ``depth`` turns deep, ``words`` words long."""

    depth: int
    words: int
    n_convs: int
    low: int  # smallest conversation
    n_children: int = 0
    n_leaves: int = 0
    below: int = 0  # tokens saved in the nodes under this one
    ends: str | None = None  # digest of the conversations that end at this node
    names: list[int] = field(default_factory=list)  # what children that are done call this node
    next_depth: int = -1  # turns shared with the next run, and their words
    next_words: int = 0


class Forest:
    """Sorted runs that are merged from the deepest shared turn up.

    With ``bordered``, the first and the last run may go on in other tasks: they stay, and so do
    those that must wait for them.
    """

    def __init__(self, trees: list[Tree], bordered: bool, namespace: int):
        self.trees, self.root, self.next_name = trees, list(range(len(trees))), namespace << 32
        self.waits = [bordered and i in (0, len(trees) - 1) for i in range(len(trees))]
        self.done: list[dict[str, object]] = []

    def find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = self.root[self.root[i]]
            i = self.root[i]
        return i

    def _finish(self, tree: Tree, depth: int, parent: int | None) -> None:
        """All members of ``tree`` are known: its nodes deeper than ``depth`` are final."""
        self.done.append({"conv_id": tree.low, "top": depth + 1, "bottom": tree.depth, "n_convs": tree.n_convs,
                          "n_children": tree.n_children, "n_leaves": max(1, tree.n_leaves), "below": tree.below,
                          "ends": tree.ends or _NOBODY, "names": tree.names, "parent": parent})

    def _merge(self, run: list[int], depth: int, words: int) -> int:
        """Join neighbouring runs under the node where they part."""
        trees = [self.trees[i] for i in run]
        node = Tree(depth, words, sum(t.n_convs for t in trees), min(t.low for t in trees))
        node.names = [name for t in trees if t.depth == depth for name in t.names]
        if not node.names:
            node.names, self.next_name = [self.next_name], self.next_name + 1
        for t in trees:
            if t.depth == depth:  # the same node, from another task or as the end of conversations
                node.n_children, node.n_leaves = node.n_children + t.n_children, node.n_leaves + t.n_leaves
                node.below, node.ends = node.below + t.below, node.ends or t.ends
            else:
                self._finish(t, depth, node.names[0])
                node.n_children, node.n_leaves = node.n_children + 1, node.n_leaves + max(1, t.n_leaves)
                node.below += t.below + (t.n_convs - 1) * (t.words - words)
        for i in run:
            self.root[i] = run[0]
        self.trees[run[0]] = node
        return run[0]

    def contract(self) -> list[Tree]:
        """Merge all that can be merged; returns the runs that are left, in order."""
        shared = [(t.next_depth, t.next_words) for t in self.trees[:-1]]
        kept: list[int] = []
        descending = sorted(range(len(shared)), key=lambda i: (-shared[i][0], i))
        for depth, edges in groupby(descending, lambda i: shared[i][0]):
            runs: list[tuple[list[int], int]] = []
            waiting = []
            for i in edges:
                a, b = self.find(i), self.find(i + 1)
                if self.waits[a] or self.waits[b]:
                    waiting.append(i)
                elif runs and runs[-1][0][-1] == a:
                    runs[-1][0].append(b)
                else:
                    runs.append(([a, b], shared[i][1]))
            for run, words in runs:
                self._merge(run, depth, words)
            for i in waiting:
                self.waits[self.find(i)] = self.waits[self.find(i + 1)] = True
            kept += waiting
        left = [self.trees[self.find(i)] for i in sorted(kept) + [len(self.trees) - 1]] if self.trees else []
        for tree, i in zip(left, sorted(kept)):
            tree.next_depth, tree.next_words = shared[i]
        return left

    def close(self) -> None:
        """Merge everything and finish the node without turns."""
        self.contract()
        if self.trees:
            top = self.find(0)
            if self.trees[top].depth:
                self._merge([top], 0, 0)
            self._finish(self.trees[top], -1, None)


def shared_turns(a: str, b: str) -> int:
    """Number of first turns that two paths have in common."""
    low, high = 0, min(len(a), len(b)) // WIDTH
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * WIDTH:middle * WIDTH] == b[low * WIDTH:middle * WIDTH]:
            low = middle
        else:
            high = middle - 1
    return low


_DONE = "conv_id long, top int, bottom int, n_convs long, n_children long, n_leaves long, below long, ends string, names array<long>"
#: What a run that is left carries besides; the first and last of a task also keep path, running words and members.
_LEFT = "task int, place int, words long, next_depth int, next_words long, path string, totals array<long>, members string"
_SCHEMA = f"{_DONE}, parent long, {_LEFT}"
_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}
_ARROW = pa.schema([(name, _TYPES[kind]) for name, kind in (column.split() for column in _SCHEMA.split(", "))])
_CHUNK = 10_000


def _batches(rows: list[dict[str, object]]) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(rows), _CHUNK):
        yield from pa.Table.from_pylist(rows[start:start + _CHUNK], _ARROW).to_batches()


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finished nodes and the contracted forest of one range of sorted ``path, conv_id, totals``."""
    trees: list[Tree] = []
    borders: list[tuple[str, list[int], list[str]]] = []  # path, running words and members of the first and the latest tree
    for batch in batches:
        for path, conv_id, totals in zip(*(batch.column(c).to_pylist() for c in ("path", "conv_id", "totals"))):
            if trees and borders[-1][0] == path:
                trees[-1].n_convs += 1
                borders[-1][2].append(str(conv_id))
                continue
            if trees:
                tree, before = trees[-1], borders[-1]
                tree.ends = hashlib.sha256(",".join(before[2]).encode()).hexdigest()
                tree.next_depth = shared_turns(before[0], path)
                tree.next_words = totals[tree.next_depth - 1] if tree.next_depth else 0
            trees.append(Tree(len(path) // WIDTH, totals[-1] if totals else 0, 1, conv_id))
            borders[1:] = [(path, totals, [str(conv_id)])]
            borders[:] = borders[:2]
    task = TaskContext.get().partitionId()
    forest = Forest(trees, True, task + 1)
    left = forest.contract()
    yield from _batches(forest.done)
    rows = [{"conv_id": t.low, "bottom": t.depth, "n_convs": t.n_convs, "n_children": t.n_children, "n_leaves": t.n_leaves,
             "below": t.below, "ends": t.ends, "names": t.names, "task": task, "place": place, "words": t.words,
             "next_depth": t.next_depth, "next_words": t.next_words} for place, t in enumerate(left)]
    for row, (path, totals, members) in zip((rows[0], rows[-1]) if rows else (), (borders[0], borders[-1]) if rows else ()):
        row |= {"path": path, "totals": totals, "members": ",".join(members)}
    yield from _batches(rows)


def _join_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes that reach over boundaries, from all contracted forests in order."""
    trees: list[Tree] = []
    border, members = None, None  # the latest row at a boundary, and the digest of its members so far
    for batch in batches:
        for row in batch.to_pylist():
            starts = row["place"] == 0
            if starts and border and border["path"] == row["path"]:  # the same conversation in two tasks
                trees[-1].n_convs += row["n_convs"]
                trees[-1].low = min(trees[-1].low, row["conv_id"])
                trees[-1].next_depth, trees[-1].next_words = row["next_depth"], row["next_words"]
                members.update(f",{row['members']}".encode())
            else:
                if starts and border:
                    depth = shared_turns(border["path"], row["path"])
                    trees[-1].next_depth, trees[-1].next_words = depth, row["totals"][depth - 1] if depth else 0
                if members:
                    trees[-1].ends = members.hexdigest()
                trees.append(Tree(row["bottom"], row["words"], row["n_convs"], row["conv_id"], row["n_children"],
                                  row["n_leaves"], row["below"], row["ends"], row["names"], row["next_depth"], row["next_words"]))
                members = hashlib.sha256(row["members"].encode()) if row["path"] is not None else None
            border = row if row["path"] is not None else border
    if members:
        trees[-1].ends = members.hexdigest()
    forest = Forest(trees, False, (1 << 31) - 1)
    forest.close()
    yield from _batches(forest.done)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, totals``: one digest per turn in a row, and the running number of words."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.base64(F.unhex(F.substring(F.md5(F.concat(F.octet_length(role), F.lit(" "), role, text)), 1, WIDTH * 3 // 2)))
    turn = F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    sorted_turns = (rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
                    .select("conv_id", F.array_join("turns.digest", "").alias("path"), F.col("turns.words").alias("totals")))

    def add_up(batch: pa.RecordBatch) -> dict[str, object]:
        words = batch.column("totals")
        sizes = np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int32)
        total = np.concatenate([[0], np.cumsum(words.flatten().to_numpy(zero_copy_only=False))]).astype(np.int64)
        before = np.repeat(total[sizes[:-1]], np.diff(sizes))
        return {"totals": pa.ListArray.from_arrays(pa.array(sizes), pa.array(total[1:] - before))}

    return with_computed(sorted_turns, "totals array<long>", add_up)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    Conversations are ordered by ``turn``, nulls first; a null role or text counts as empty.
    Rows without ``conv_id`` are skipped and other columns ignored; repeated rows are turns of
    their own.  ``conversations`` may name more ``conv_id``, which have no turns unless ``turns``
    has some.  Without any conversation there are no nodes.

    A node of depth d is a sequence of d turns (role and text); the node of depth 0 has none.
    Returns for each: ``conv_id`` (smallest member, a conversation that begins so), ``depth``,
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without
    children from here on), ``saved_tokens`` (words of text that members need not repeat, from here
    on) and ``ends_sha256`` (digest of the members that end here, ascending, comma-joined).
    """
    spark = turns.sparkSession
    folder = run_folder(spark, "prefix-trie")
    conversation_paths(turns, conversations).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    (paths.repartitionByRange(shuffle_partitions(spark), "path", "conv_id").sortWithinPartitions("path", "conv_id")
     .mapInArrow(_plant, _SCHEMA).write.parquet(f"{folder}/forests"))
    forests = spark.read.parquet(f"{folder}/forests")
    # At most as many rows as the first and last conversations of all tasks have turns.
    forests.filter("task is not null").repartition(1).sortWithinPartitions("task", "place").mapInArrow(
        _join_forests, _SCHEMA).write.parquet(f"{folder}/joined")
    chains = forests.filter("task is null").unionByName(spark.read.parquet(f"{folder}/joined")).drop("totals")
    parents = chains.select(F.explode("names").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    at_end, words = F.col("depth") == F.col("bottom"), lambda depth: F.coalesce(F.get("totals", depth - 1), F.lit(0))
    # Between two branchings the members stay the same, and so does the smallest.
    return (chains.join(parents, "parent", "left").join(paths.select("conv_id", "totals"), "conv_id")
            .withColumn("depth", F.explode(F.sequence("top", "bottom")))
            .select("conv_id", F.col("depth").cast("long").alias("depth"),
                    F.when(F.col("depth") == F.col("top"), F.col("parent_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
                    "n_convs", F.when(at_end, F.col("n_children")).otherwise(1).cast("long").alias("n_children"), "n_leaves",
                    (F.col("below") + F.when(F.col("depth") > 0, (F.col("n_convs") - 1) * (words(F.col("bottom")) - words(F.col("depth") - 1)))
                     .otherwise(0)).alias("saved_tokens"),
                    F.when(at_end, F.col("ends")).otherwise(_NOBODY).alias("ends_sha256")))
