"""Product pairs of very large orders: the same pairs as by brute force, with few products compared."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shoplens.operators.analyses import bought_together, products_in_reach
from shoplens.schemas import LOADED_CUSTOMERS, LOADED_ORDER_ITEMS, LOADED_ORDERS, LOADED_PRODUCTS
from shoplens.tables import ShopTables


def shop(spark, baskets: list[list[int]], products: int) -> ShopTables:
    """Orders with a line for each product listed; products from ``products`` on are unknown."""
    lines = [(order, product) for order, basket in enumerate(baskets) for product in basket]
    items = [(i, order, product, 1, Decimal("1.00"), Decimal("0.0")) for i, (order, product) in enumerate(lines)]
    return ShopTables(spark.createDataFrame([], LOADED_CUSTOMERS),
                      spark.createDataFrame([(p, f"P{p}", "C", "S", Decimal("1.00")) for p in range(products)], LOADED_PRODUCTS),
                      spark.createDataFrame([], LOADED_ORDERS), spark.createDataFrame(items, LOADED_ORDER_ITEMS))


def brute_force(baskets: list[list[int]], products: int, n: int) -> list[tuple[int, int, int]]:
    counts = Counter()
    for basket in baskets:
        counts.update((min(a, b), max(a, b)) for a, b in combinations([p for p in basket if p < products], 2) if a != b)
    return sorted(((a, b, c) for (a, b), c in counts.items()), key=lambda r: (-r[2], r[0], r[1]))[:n]


def found(df) -> list[tuple[int, int, int]]:
    rows = [(r.product_a_id, r.product_b_id, r.times_bought_together) for r in df.collect()]
    return sorted(rows, key=lambda r: (-r[2], r[0], r[1]))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_same_pairs_for_any_limit(spark, seed):
    rng = random.Random(seed)
    baskets = [[min(int(rng.expovariate(0.1)), 45) for _ in range(rng.choice([1, 2, 3, 12]))] for _ in range(80)]
    t, expected = shop(spark, baskets, 40), brute_force(baskets, 40, 10)
    for large_order in (0, 2, 5, 100):
        assert found(bought_together(t, n=10, large_order=large_order)) == expected


def test_an_order_of_thousands_of_products(spark):
    baskets = [[1, 2, 3]] * 6 + [[4, 5]] * 4 + [list(range(3000))] + [[1, 1, 3500]]
    t = shop(spark, baskets, 3000)
    assert found(bought_together(t, n=4)) == [(1, 2, 7), (1, 3, 7), (2, 3, 7), (4, 5, 5)]
    pairs = spark.createDataFrame([(1, 2, 6), (1, 3, 6), (2, 3, 6), (4, 5, 4)],
                                  "product_a_id long, product_b_id long, times_bought_together long")
    large = spark.range(3000).select(F.col("id").alias("product_id"), F.lit(1).alias("c"), F.lit(1).alias("most"))
    assert sorted(r[0] for r in products_in_reach(pairs, large, 4).collect()) == [1, 2, 3, 4, 5]


def test_no_lines(spark):
    assert bought_together(shop(spark, [], 3)).collect() == []
