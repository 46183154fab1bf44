"""Random defects: shares, repeatability, and what the messy export holds."""

from __future__ import annotations

from math import sqrt

import pytest

from shoplens.operators import defects as D
from shoplens.operators.messy import RATES, damaged_values, with_defects
from shoplens.plans import jobs, queries as Q
from shoplens.schemas import RAW_TABLES
from shoplens.sources.raw import read_raw_csv
from shoplens.sources.raw import read_raw_table


@pytest.fixture(scope="module")
def customers(spark):
    return spark.range(60_000).selectExpr("id as customer_id", "'name' as customer_name",
                                          "if(id % 10 = 0, null, concat('c', id, '@shop.test')) as email")


def damaged(df, table, **given):
    return {tuple(r)[1:] for r in damaged_values(with_defects(df, table, **given), table).collect()}


def test_shares_and_seeds(customers):
    found = damaged(customers, "customers")
    for defect in ("no_at", "no_domain"):
        n = 54_000 * RATES[defect]
        assert abs(sum(r[1] == defect for r in found) - n) <= 5 * sqrt(n) + 1
    assert len({r[0] for r in found}) == len(found)
    assert all(messy == (clean.replace("@", "") if defect == "no_at" else clean[:clean.index("@") + 1]) for _, defect, clean, messy in found)
    assert damaged(customers.orderBy("email").repartition(7), "customers") == found
    other = damaged(customers, "customers", seed=7)
    assert len(other & found) < 0.1 * len(found)
    assert len(damaged(customers, "customers", rates={"no_at": 1.0, "no_domain": 0.0})) == 54_000
    with pytest.raises(ValueError):
        with_defects(customers, "customers", rates={"no_at": 1.0})


def test_functions_take_a_seed_and_rates(spark, data_root):
    raw = {name: read_raw_table(spark, f"{data_root}/sf0.001", name) for name in RAW_TABLES}
    for name, damage in (("customers", D.corrupt_emails), ("products", D.corrupt_product_names), ("orders", D.corrupt_orders)):
        one, two = damage(raw[name], seed=1), damage(raw[name], seed=2)
        assert one.columns == raw[name].columns and one.count() == raw[name].count()
        assert 0 < one.exceptAll(raw[name]).count() < 0.4 * one.count() and one.exceptAll(two).count() > 0
    lines = raw["order_items"]
    turned = D.corrupt_order_items(lines.filter("quantity > 0"), seed=1, rates={"returned": 1.0})
    assert turned.filter("quantity > 0").count() == 8  # the added lines of missing orders
    assert turned.join(raw["orders"], "order_id", "left_anti").count() >= 8


def test_export_differs_from_the_shop_where_reported(spark, data_root):
    folder = f"{data_root}/sf0.001"
    report = Q.messy_shop_export(spark, folder).collect()
    clean = jobs.L.loaded_tables(jobs.read_raw_tables(spark, folder))
    out = jobs.job_folder(spark, "messy_shop_export", folder)
    orders = {r.order_id: r for r in read_raw_csv(spark, f"{out}/orders.csv", "orders").collect()}
    assert len(orders) == clean.orders.count()
    for r in report:
        if r.table_name == "orders":
            assert getattr(orders[r.row_key], "order_date" if r.defect == "day_first" else "customer_id") == r.messy_value
    lines = read_raw_csv(spark, f"{out}/order_items.csv", "order_items")
    assert lines.count() == clean.order_items.count() + 8
    assert lines.join(clean.orders, "order_id", "left_anti").count() == 8
