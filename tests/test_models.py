"""Models: exact on data with a known answer, sane and better than chance on the tables."""

from __future__ import annotations

import collections
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from shoplens.operators import models as MD
from shoplens.operators.loading import loaded_tables
from shoplens.plans import queries as Q
from shoplens.schemas import RAW_CUSTOMERS, RAW_ORDER_ITEMS, RAW_ORDERS, RAW_PRODUCTS
from shoplens.tables import ShopTables

from shop_fixture import raw_shop


def test_a_fit_spreads_many_rows_over_more_tasks(spark, monkeypatch):
    rows, cores = spark.range(1000).coalesce(1), spark.sparkContext.defaultParallelism
    assert MD.in_fit_tasks(rows).rdd.getNumPartitions() == 1
    monkeypatch.setattr(MD, "ROWS_PER_FIT_TASK", 1000 // (2 * cores))
    spread = MD.in_fit_tasks(rows)
    assert spread.rdd.getNumPartitions() == 2 * cores and spread.distinct().count() == 1000


def _monthly_sales(spark, sales):
    """A shop with one order per month; ``sales`` has made-up amounts by month."""
    orders = [(i + 1, "1", f"{m}-15 12:00:00", "DELIVERED", "METRO") for i, m in enumerate(sales)]
    items = [(100 * i + j, i + 1, 1, 1, Decimal(amount) / lines, Decimal("0.0"))
             for i, (amount, lines) in enumerate(sales.values()) for j in range(lines)]
    return loaded_tables(ShopTables(
        spark.createDataFrame([(1, "A", "a@b.c", dt.datetime(2024, 1, 1), "VIP")], RAW_CUSTOMERS),
        spark.createDataFrame([(1, "Kettle", "Home", "Kitchen", Decimal("1.00"))], RAW_PRODUCTS),
        spark.createDataFrame(orders, RAW_ORDERS), spark.createDataFrame(items, RAW_ORDER_ITEMS)))


def test_forecast_follows_an_exact_trend(spark):
    # revenue grows by 100 a month from 1000
    t = _monthly_sales(spark, {f"2025-{m:02d}": (900 + 100 * m, 1) for m in range(1, 13)})
    got = MD.monthly_revenue_forecast(t, as_of="2026-01-01 00:00:00").orderBy("month").collect()
    assert [(r.month, r.forecast_revenue, r.history_months, r.holdout_error) for r in got] == [
        ("2026-01", 2200.0, 12, 0.0), ("2026-02", 2300.0, 12, 0.0), ("2026-03", 2400.0, 12, 0.0)]


def test_forecast_skips_partial_months_and_counts_empty_ones(spark):
    # a lone straggler in 2024-12, nothing in March, and a begun month that is not over
    t = _monthly_sales(spark, {"2024-12": (1, 1), "2025-01": (200, 20), "2025-02": (200, 20), "2025-04": (200, 20),
                               "2025-05": (9000, 20)})
    got = MD.monthly_revenue_forecast(t, as_of="2025-05-20 00:00:00", horizon=1).collect()
    # least squares through (0, 200), (1, 200), (2, 0), (3, 200): 180 - 20 x
    assert [(r.month, r.forecast_revenue, r.history_months) for r in got] == [("2025-05", 100.0, 4)]


def test_forecast_keeps_whole_months_before_a_busy_one(spark):
    t = _monthly_sales(spark, {f"2025-{m:02d}": (900 + 100 * m, 40 if m == 12 else 2) for m in range(1, 13)})
    got = MD.monthly_revenue_forecast(t, as_of="2026-01-01 00:00:00", horizon=1).collect()
    assert [(r.forecast_revenue, r.history_months) for r in got] == [(2200.0, 12)]


def test_history_begins_with_the_first_whole_month():
    daily = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(365)]
    january = 2025 * 12
    by_month = lambda counts: {january + i: n for i, n in enumerate(counts)}
    assert MD.first_whole_month(by_month([2 ** i for i in range(12)]), daily, 0.1) == january
    assert MD.first_whole_month(by_month([20] * 5 + [400] + [20] * 6), daily, 0.1) == january
    assert MD.first_whole_month(by_month([3, 1, 12] + [570] * 9), daily, 0.1) == january + 3
    assert MD.first_whole_month(by_month([200] + [570] * 11), daily[19:], 0.1) == january + 1


def test_recommendations_brute_force(spark):
    t = loaded_tables(raw_shop(spark))
    got = {(r.customer_id, r.product_id): r.score for r in MD.product_recommendations(t, k=1).collect()}
    lines = t.order_items.join(t.products.select("product_id"), "product_id", "left_semi") \
        .select("order_id", "product_id").distinct().collect()
    per_order = collections.defaultdict(set)
    for r in lines:
        per_order[r.order_id].add(r.product_id)
    link = collections.Counter()
    for ps in per_order.values():
        for a in ps:
            for b in ps:
                if a != b:
                    link[(a, b)] += 1
    owner = {r.order_id: r.customer_id for r in t.orders.filter("customer_id <> 'UNKNOWN'").collect()}
    owned = collections.defaultdict(set)
    for o, ps in per_order.items():
        if o in owner:
            owned[owner[o]] |= ps
    expected = collections.Counter()
    for c, ps in owned.items():
        for q in ps:
            for (a, b), n in link.items():
                if a == q and b not in ps:
                    expected[(c, b)] += n
    assert got == dict(expected)


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Q.loaded(spark, f"{data_root}/sf0.01")


def test_segments(tables):
    seg = MD.customer_spend_segments(tables, k=4)
    counts = {r.segment: r.n for r in seg.groupBy("segment").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sorted(counts) == [1, 2, 3, 4]
    means = {r.segment: r.m for r in seg.groupBy("segment").agg(F.avg("revenue").alias("m")).collect()}
    assert [means[s] for s in sorted(means)] == sorted(means.values(), reverse=True)


def test_churn_beats_chance_on_held_out_period(tables):
    scored = MD.churn_risk_model(tables)
    row = scored.agg(F.min("churn_probability").alias("lo"), F.max("churn_probability").alias("hi"),
                     F.first("holdout_auc").alias("auc")).collect()[0]
    assert 0.0 <= row.lo <= row.hi <= 1.0
    assert row.auc > 0.5


def test_return_risk_scores_every_line(tables):
    scored = MD.return_risk_model(tables)
    assert scored.count() == tables.order_items.count()
    assert scored.filter((F.col("return_probability") < 0) | (F.col("return_probability") > 1)).count() == 0


def test_models_score_in_a_session_that_observed_metrics(spark):
    rows = spark.createDataFrame([(float(i), float(i > 5)) for i in range(10)], "x double, label double")
    seen = Observation()
    rows.observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 10}
    got = MD.fitted(MD.logistic(["x"]), rows).transform(rows).filter("prediction = label").count()
    assert got == 10
