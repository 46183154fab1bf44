"""CSV round trips with awkward text, basket mining against brute force, sketch bounds."""

from __future__ import annotations

import collections
import datetime as dt
import glob
import itertools
import math

from pyspark.sql import functions as F

from shoplens.operators import approx as X
from shoplens.operators.analyses import customer_values
from shoplens.operators.loading import loaded_tables
from shoplens.plans import queries as Q
from shoplens.plans.jobs import rows_that_differ
from shoplens.schemas import RAW_ORDER_ITEMS


def test_tables_that_differ_are_found_in_one_shuffle(spark):
    # rows made up for the test: copies, an empty and an absent text
    frame = lambda rows: spark.createDataFrame(rows, "id long, name string")
    rows = [(1, "a"), (1, "a"), (2, None), (3, "")]
    assert rows_that_differ(frame(rows), frame(rows[::-1])).collect() == []
    found = rows_that_differ(frame(rows), frame([(1, "a"), (2, None), (3, None), (4, "d")]))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(found.collect(), key=repr) == sorted([(1, "a"), (3, ""), (3, None), (4, "d")], key=repr)


def test_sketches_within_bounds(spark, data_root):
    t = Q.loaded(spark, f"{data_root}/sf0.01")
    exact = {r.m: r.n for r in t.orders.filter(F.col("customer_id") != "UNKNOWN")
             .groupBy(F.date_format("order_date", "yyyy-MM").alias("m"))
             .agg(F.countDistinct("customer_id").alias("n")).collect()}
    approx = {r.order_month: r.approx_customers for r in X.approx_monthly_unique_customers(t).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)

    values = sorted(float(r.value) for r in customer_values(t).collect())
    n = len(values)
    for r in X.approx_customer_value_quantiles(t).collect():
        target = math.ceil(r.quantile * n)
        slack = math.ceil(0.01 * n)
        positions = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert any(abs(p - target) <= slack for p in positions)

    units = collections.Counter()
    for r in t.order_items.filter("quantity > 0").collect():
        units[r.product_id] += r.quantity
    total = sum(units.values())
    got = {r.product_id: r.est_units for r in X.approx_product_heavy_hitters(t).collect()}
    assert {p for p, u in units.items() if u >= 0.01 * total} <= got.keys()
    assert all(units[p] >= 0.009 * total and abs(got[p] - units[p]) <= total / 1000 for p in got)
