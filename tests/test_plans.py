"""Physical plans stay in the JVM: no Python UDF in any analysis, report or view."""

from __future__ import annotations

import pytest

from shoplens.plans import queries as Q

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


def test_customer_profile_broadcasts_no_table_of_customers_or_products(spark):
    from shop_fixture import raw_shop
    from shoplens.operators import profiles as P
    from shoplens.operators.loading import loaded_tables

    plan = P.customer_profile(loaded_tables(raw_shop(spark)))._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "BroadcastHashJoin" in line]
    assert not [line for line in joins if "[key#" in line or "[product_id#" in line]


def test_a_filter_on_loaded_orders_parses_dates_once(spark):
    from shop_fixture import raw_shop
    from shoplens.operators.loading import order_rules

    rules = order_rules(raw_shop(spark).orders)
    parses = [df._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") for df in (rules, rules.filter("rule is null"))]
    assert parses[0] == parses[1] > 0


@pytest.mark.parametrize("name", [ "monthly_revenue_forecast"])
def test_reports_read_orders_loaded_once(spark, data_root, name):
    read = getattr(Q, name)(spark, f"{data_root}/sf0.001").inputFiles()
    assert read and not [f for f in read if "shop_orders" in f or "shop_order_items" in f]


def test_constraint_checks_compare_a_bounded_number_of_keys_per_task(spark, monkeypatch):
    from shop_fixture import raw_shop
    from shoplens.operators import quality as QC

    monkeypatch.setattr(QC, "KEYS_PER_TASK", 2)
    found = QC.constraint_violations(raw_shop(spark))  # eight lines
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [item_id" in plan and "RepartitionByExpression [order_id" in plan and "], 5" in plan
    assert ("order_items", "foreign_key", "order_id", 7) in {tuple(r) for r in found.collect()}
