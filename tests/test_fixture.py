"""Hand-worked results on the small shop of ``shop_fixture``."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from shoplens.operators import analyses as A
from shoplens.operators import cleaning as C
from shoplens.operators import quality as QC
from shoplens.operators.loading import loaded_tables
from shoplens.tables import ShopTables

from shop_fixture import raw_shop


@pytest.fixture(scope="module")
def raw(spark):
    return raw_shop(spark)


@pytest.fixture(scope="module")
def t(raw):
    return loaded_tables(raw)


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_quality_report(raw):
    got = {(r.table_name, r.metric): r.value for r in QC.quality_report(raw).collect()}
    assert got == {
        ("orders", "dates_fixed"): 1, ("orders", "dates_unparseable"): 0,
        ("orders", "customers_filled"): 1, ("products", "names_changed"): 2,
        ("customers", "invalid_emails"): 3, ("order_items", "orphans_dropped"): 1,
        ("customers", "row_count"): 4, ("products", "row_count"): 3,
        ("orders", "row_count"): 6, ("order_items", "row_count"): 7,
    }
    assert sorted(r.customer_id for r in C.invalid_emails(raw.customers).collect()) == [2, 3, 4]
    assert [r.item_id for r in C.orphan_items(raw.orders, raw.order_items).collect()] == [7]


def test_revenue_by_category(t):
    assert rows(A.revenue_by_category(t), "category") == [("Clothing", 2090.0), ("Home", 12600.0)]


def test_top_customers(t):
    assert rows(A.top_customers(t), "rank") == [(1, "1", 10090.0), (2, "2", 5000.0), (3, "3", -600.0)]


def test_monthly_order_counts(t):
    got = rows(A.monthly_order_counts(t, as_of="2025-01-20 00:00:00"), "order_month")
    assert got == [("2024-01", 1), ("2024-02", 1), ("2024-03", 1), ("2025-01", 1)]


def test_never_delivered(t):
    assert rows(A.never_delivered_customers(t), "customer_id") == [("2",), ("3",)]


def test_over_returned(t):
    assert rows(A.over_returned_products(t)) == [(12, "Desk Lamp", 1, 3)]


def test_return_rate(t):
    assert rows(A.category_return_rate(t), "category") == [("Clothing", 0, 5, 0.0), ("Home", 3, 7, 0.4286)]


def test_regional_running_revenue(t):
    assert rows(A.regional_running_revenue(t), "region_code", "order_date") == [
        ("NORTH", dt.date(2024, 1, 10), 10200.0, 10200.0), ("NORTH", dt.date(2024, 3, 11), 90.0, 10290.0),
        ("SOUTH", dt.date(2024, 1, 31), 5000.0, 5000.0), ("SOUTH", dt.date(2025, 1, 15), -600.0, 4400.0)]


def test_product_rank(t):
    assert rows(A.product_rank_in_category(t), "category", "rank_in_category") == [
        ("Clothing", "Cotton T-Shirt", 2090.0, 1), ("Home", "Steel Kettle", 13000.0, 1),
        ("Home", "Desk Lamp", -400.0, 2)]


def test_order_gap_risk(t):
    got = [(r.customer_id, r.days_gap, r.risk_flag) for r in
           A.order_gap_risk(t).orderBy("customer_id", "order_date").collect()]
    assert got == [("1", None, "At Risk"), ("1", 60.5, "At Risk"), ("2", None, "Active"), ("2", 1.0, "Active")]


def test_spend_bands(t):
    assert rows(A.monthly_spend_bands(t), "revenue_month", "spend_category") == [
        ("2024-01", "Medium", 2), ("2024-03", "Low", 1), ("2025-01", "Low", 1)]


def test_quartiles(t):
    assert rows(A.customer_value_quartiles(t), "quartile") == [
        ("1", 10090.0, 1, "Platinum"), ("2", 5000.0, 2, "Gold"), ("3", -600.0, 3, "Silver")]


def test_yoy(t):
    assert rows(A.yoy_monthly_revenue(t), "year", "month") == [
        (2024, 1, 15200.0, None, None), (2024, 3, 90.0, None, None), (2025, 1, -600.0, 15200.0, -103.95)]


def test_category_shift(t):
    assert rows(A.category_shift(t), "customer_id") == [
        ("1", "Home", "Clothing", "Yes"), ("2", "Home", "Clothing", "Yes"), ("3", "Home", "Home", "No")]


def test_category_shift_does_not_copy_products(t, capsys):
    A.category_shift(t).explain()
    plan = capsys.readouterr().out
    # the load takes conflicting rows apart; no other step makes rows
    assert plan.count("explode(") == plan.count("explode(CASE WHEN NOT") > 0


def test_cumulative(t):
    assert rows(A.cumulative_customer_revenue(t), "cumulative_percent") == [
        ("1", 10090.0, 10090.0, 69.63), ("3", -600.0, 14490.0, 100.0), ("2", 5000.0, 15090.0, 104.14)]


def test_cohort_retention(t):
    assert rows(A.cohort_retention(t), "cohort_month", "month_offset") == [
        ("2024-01", 3, 0, 2, 66.67), ("2024-01", 3, 1, 1, 33.33), ("2024-01", 3, 2, 1, 33.33)]


def test_bought_together(t):
    got = [(r.product_a, r.product_b, r.times_bought_together) for r in
           A.bought_together(t).orderBy("product_a_id", "product_b_id").collect()]
    assert got == [("Steel Kettle", "Cotton T-Shirt", 1), ("Steel Kettle", "Desk Lamp", 1)]


def test_bought_together_counts_line_pairs(spark):
    raw = raw_shop(spark)
    extra = spark.createDataFrame([(20, 100, 10, 1, Decimal("1.00"), Decimal("0.0")),
                                   (21, 100, 11, 1, Decimal("1.00"), Decimal("0.0"))], raw.order_items.schema)
    t = loaded_tables(ShopTables(raw.customers, raw.products, raw.orders, raw.order_items.unionByName(extra)))
    got = {(r.product_a_id, r.product_b_id): r.times_bought_together for r in A.bought_together(t).collect()}
    # order 100 now has two kettle lines and one shirt line (2 pairs); order 102 adds one
    assert got[(10, 11)] == 3
