"""Connected components on long paths, hubs and loops."""

from __future__ import annotations

import random

from shoplens.operators.components import connected_components


def test_components_of_paths_hubs_and_loops(spark):
    rng = random.Random(3)
    path = list(range(1000, 1400))
    rng.shuffle(path)
    edges = list(zip(path, path[1:])) + [(5, n) for n in range(50, 300)] + [(7, 7), (None, 9), (8, 5), (5, 8)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert {found[n] for n in path} == {1000}
    assert {found[n] for n in [5, 8, *range(50, 300)]} == {5}
    assert found[7] == 7
    assert len(found) == len(path) + 252 + 1


def test_no_edges_have_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
