"""Near-duplicate vectors by walking pairs of cover trees.

Vectors of one label are dealt to blocks, and every two blocks that can hold a close pair meet
in one task.  There each block becomes a tree whose levels halve their covering radius.  Two
nodes are compared only if their centres and radii leave room for a pair within the threshold,
so all such pairs are found and none is guessed.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.batches import with_computed
from shoplens.operators.components import connected_components
from shoplens.session import ensure_checkpoint_dir, run_folder

BLOCK = 2000
#: Nodes of so few vectors are not split further.
LEAF = 64
SLACK = 1e-9


@dataclass
class Node:
    """Vectors within ``radius`` of a centre, and the nodes of the next level that hold them."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    parts: list[Node] = field(default_factory=list)


def cover_tree(x: np.ndarray, rows: np.ndarray, reach: float = 1.0) -> Node:
    """Tree over ``x[rows]`` whose levels cover their vectors within ``reach``, then half of it."""
    centre = x[rows[0]]
    node = Node(rows, centre, float(np.linalg.norm(x[rows] - centre, axis=1).max()))
    if len(rows) <= LEAF or node.radius < SLACK:
        return node
    rest, taken = rows, 0
    while len(rest):
        near = np.linalg.norm(x[rest] - x[rest[0]], axis=1) <= reach
        taken += 1
        if taken % 16 == 0 and len(rows) - len(rest) < 4 * taken:  # scattered: smaller balls would hold one each
            centre = x[rest[0]]
            node.parts.append(Node(rest, centre, float(np.linalg.norm(x[rest] - centre, axis=1).max())))
            break
        node.parts.append(cover_tree(x, rest[near], reach / 2))
        rest = rest[~near]
    return node


class Links:
    """Counts and groups of linked rows."""

    def __init__(self, x: np.ndarray, weights: np.ndarray, threshold: float):
        self.x, self.weights, self.threshold = x, weights, threshold
        self.distance = float(np.sqrt(2 - 2 * threshold))
        self.count = np.zeros(len(x), np.int64)
        self.parent = np.arange(len(x))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, rows: np.ndarray, others: np.ndarray) -> None:
        for a, b in zip(rows.tolist(), others.tolist()):
            a, b = self.root(a), self.root(b)
            self.parent[max(a, b)] = min(a, b)

    def compare(self, a: np.ndarray, b: np.ndarray) -> None:
        """Compare all rows of two leaves, or of one with itself."""
        close = self.x[a] @ self.x[b].T >= self.threshold
        if a is b:
            np.fill_diagonal(close, False)
        left, right = close.any(axis=1), close.any(axis=0)
        if not left.any():
            return
        close, a_hit, b_hit = close[left][:, right], a[left], b[right]
        self.count[a_hit] += close @ self.weights[b_hit]
        if a is not b:
            self.count[b_hit] += self.weights[a_hit] @ close
        label = a_hit.copy()  # spread the smallest row over each group
        while True:
            across = np.where(close, label[:, None], len(self.x)).min(axis=0)
            spread = np.minimum(label, np.where(close, across, len(self.x)).min(axis=1))
            if (spread == label).all():
                break
            label = spread
        self.join(a_hit, label)
        self.join(b_hit, across)

    def walk(self, a: Node, b: Node) -> None:
        """Link all close pairs between two nodes; a node with itself counts each pair once."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            if a is not b:
                if np.linalg.norm(a.centre - b.centre) > a.radius + b.radius + self.distance + SLACK:
                    continue
            if not a.parts and not b.parts:
                self.compare(a.rows, b.rows)
            elif a is b:
                todo += combinations_with_replacement(a.parts, 2)
            elif a.parts and (not b.parts or a.radius >= b.radius):
                todo += product(a.parts, [b])
            else:
                todo += product([a], b.parts)


def _placed(column: pa.Array, width: float) -> tuple[list[int | None], list[int | None]]:
    """Length of each usable vector and the ring of a given width around a fixed centre it lies in."""
    sizes, rings = [], []
    for v in column:
        x = np.array([np.nan if c is None else c for c in v.as_py()], float) if v.is_valid else np.zeros(0)
        norm = np.linalg.norm(x) if len(x) else 0.0
        if not np.isfinite(norm) or norm == 0:
            sizes.append(None)
            rings.append(None)
        else:
            sizes.append(len(x))
            rings.append(int(np.sqrt(max(0.0, 2 - 2 * x.sum() / norm / np.sqrt(len(x)))) / width))
    return sizes, rings


def link_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors of equal label with a cosine of at least ``threshold``.

    ``vectors`` has ``vec_id, embedding, label``; other columns are ignored.  Returns for every
    row ``vec_id, n_links`` (others linked directly), ``component_id`` (smallest id reachable)
    and ``kept`` (it is that one).  A null label, and a vector that is null, zero or holds null
    or non-finite components, links with nothing; vectors of different lengths never link.
    Repeated rows are copies of each other and count as links.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    folder, width = run_folder(spark, "vectors"), float(np.sqrt(2 - 2 * threshold))

    def place(batch: pa.RecordBatch) -> dict[str, object]:
        sizes, rings = _placed(batch.column("embedding"), width)
        return {"size": pa.array(sizes, pa.int32()), "ring": pa.array(rings, pa.int32())}

    with_computed(vectors.select("vec_id", "label", "embedding"), "size int, ring int", place).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    usable = rows.filter("label is not null and size is not null")
    # Copies are compared once; their number counts as the weight of the one that stands for them.
    same = ["label", "size", "ring", "embedding"]
    distinct = usable.groupBy(*same).agg(F.min("vec_id").alias("node"), F.count("*").alias("weight"))
    distinct.write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    place = ["label", "size", "ring"]
    blocks = distinct.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    one = blocks.select(*place, F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)).alias("block"))
    other = one.select("label", "size", F.col("ring").alias("ring2"), F.col("block").alias("block2"))
    meets = one.join(other, ["label", "size"]).filter(  # rings further apart hold no close pair
        "ring2 = ring and block2 >= block or ring2 = ring + 1")
    meets = meets.withColumn("meeting", F.struct("label", "size", "ring", "block", "ring2", "block2"))
    sides = meets.select(*place, "block", "meeting", F.lit(0).alias("side")).unionByName(
        meets.filter("ring2 != ring or block2 != block")
        .select("label", "size", F.col("ring2").alias("ring"), F.col("block2").alias("block"), "meeting", F.lit(1).alias("side")))
    dealt = distinct.join(blocks, place).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    dealt = dealt.join(sides, [*place, "block"]).select(
        F.to_json("meeting").alias("meeting"), "side", "node", "weight", "embedding")

    def meet(table: pa.Table) -> pa.Table:
        ids, side = table["node"].to_numpy(), table["side"].to_numpy()
        x = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(ids), -1)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        links = Links(x, table["weight"].to_numpy(), threshold)
        parts = [cover_tree(x, np.flatnonzero(side == s)) for s in (0, 1) if (side == s).any()]
        if len(parts) == 2 or not side.any():
            links.walk(parts[0], parts[-1])
        hit = np.flatnonzero(links.count)
        return pa.table({"node": ids[hit], "n": links.count[hit], "root": ids[[links.root(i) for i in hit]]},
                        pa.schema([("node", pa.int64()), ("n", pa.int64()), ("root", pa.int64())]))

    dealt.groupBy("meeting").applyInArrow(meet, "node long, n long, root long").write.parquet(f"{folder}/links")
    links = spark.read.schema("node long, n long, root long").parquet(f"{folder}/links")
    component = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    groups = (distinct.join(links.groupBy("node").agg(F.sum("n").alias("n")), "node", "left")
              .join(component, "node", "left"))
    linked = usable.join(groups, same).select(
        "vec_id", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    alone = rows.filter("label is null or size is null").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def link_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
