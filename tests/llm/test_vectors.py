"""Near-duplicate vectors against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from shoplens.llm import vectors
from shoplens.llm.vectors import Links, cover_tree, link_vectors


def brute_force(rows, threshold):
    usable = {}
    for i, v, label in rows:
        if label is not None and v and all(c is not None and np.isfinite(c) for c in v) and any(v):
            usable[i] = (np.array(v, np.float32).astype(float) / np.linalg.norm(np.array(v, np.float32).astype(float)), label)
    near = {i: [j for j, (w, m) in usable.items() if j != i and m == label and len(v) == len(w) and v @ w >= threshold]
            for i, (v, label) in usable.items()}
    out = {}
    for i, _, _ in rows:
        seen, todo = {i}, [i]
        while todo:
            for j in near.get(todo.pop(), []):
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        out[i] = (len(near.get(i, [])), min(seen), min(seen) == i)
    return out


def clustered(rng, n, size=8):
    base = rng.standard_normal((n // 6, size))
    return base[rng.integers(0, len(base), n)] + rng.standard_normal((n, size)) * rng.choice([0, 0.1, 0.25], (n, 1))


@pytest.mark.parametrize("size", [3, 8, 40])
def test_tree_walk_finds_exactly_the_close_pairs(size):
    rng = np.random.default_rng(size)
    x = clustered(rng, 1500, size)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = x @ x.T >= 0.93
    links = Links(x, np.ones(len(x), np.int64), 0.93)
    left, right = cover_tree(x, np.arange(700)), cover_tree(x, np.arange(700, 1500))
    for a, b in ((left, left), (right, right), (left, right)):
        links.walk(a, b)
    assert (links.count == close.sum(axis=1) - 1).all()


def test_tables_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 60)
    rng = np.random.default_rng(5)
    rows = [(i, [float(np.float32(c)) for c in v], int(rng.integers(0, 2))) for i, v in enumerate(clustered(rng, 500))]
    rows += [(900, None, 0), (901, [0.0] * 8, 0), (902, [float("nan")] + [1.0] * 7, 0), (903, [None] + [1.0] * 7, 0),
             (904, rows[3][1], None), (905, rows[3][1], rows[3][2]), (906, [1.0, 2.0], 0), (907, [2.0, 4.0], 0), (908, [], 0)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, label int, kept int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(table).collect()}
    assert got == brute_force(rows, 0.93)
    assert link_vectors(table.limit(0)).count() == 0
