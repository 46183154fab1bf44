"""The load's dedupe and rules on rows built here, with copies, conflicts and NULLs."""

from __future__ import annotations

from decimal import Decimal

from shoplens.operators import loading as L
from shoplens.schemas import RAW_ORDER_ITEMS, RAW_ORDERS


def test_dedupe_fixed_width_lines(spark):
    rows = [(1, 10, 5, 1, Decimal("1.00"), Decimal("0.0")),
            (1, 10, 5, 1, Decimal("1.00"), Decimal("0.0")),      # copy
            (2, 10, 5, 1, Decimal("1.00"), Decimal("0.0")),
            (2, 10, 5, 2, Decimal("1.00"), Decimal("0.0")),      # conflict: quantity
            (3, 11, None, 1, Decimal("1.00"), Decimal("0.0")),
            (3, 11, 6, 1, Decimal("1.00"), Decimal("0.0")),      # conflict: NULL against a value
            (4, 11, None, 1, Decimal("1.00"), Decimal("0.0")),
            (4, 11, None, 1, Decimal("1.00"), Decimal("0.0"))]   # copy with NULL
    df = spark.createDataFrame(rows, RAW_ORDER_ITEMS)
    got = {r.item_id: (r.key_conflict, r.product_id) for r in L.distinct_by_key(df, "item_id").collect()}
    assert got == {1: (False, 5), 2: (True, 5), 3: (True, 6), 4: (False, None)}


def test_dedupe_text_orders(spark):
    rows = [(1, "7", "2025-01-01 10:00:00", "PLACED", "METRO"),
            (1, "7", "2025-01-01 10:00:00", "PLACED", "METRO"),
            (2, "7", "2025-01-01 10:00:00", "PLACED", "METRO"),
            (2, "7", "2025-01-01 10:00:00", "PLACED ", "METRO"),     # trailing blank differs
            (3, None, "bad", "PLACED", None),
            (3, None, "bad", "PLACED", None)]
    df = spark.createDataFrame(rows, RAW_ORDERS)
    got = sorted((r.order_id, r.key_conflict) for r in L.distinct_by_key(df, "order_id").collect())
    assert got == [(1, False), (2, True), (2, True), (3, False)]
    rules = {r.order_id: r.rule for r in L.order_rules(df).collect()}
    assert rules == {1: None, 2: "duplicate_key", 3: "unparseable_date"}


def test_pipeline_reports_every_analysis(spark, scratch):
    from shop_fixture import raw_shop, write_raw
    from shoplens.plans.jobs import run_pipeline
    from shoplens.sources.store import read_shop_tables, read_table

    write_raw(spark, raw_shop(spark), f"{scratch}/raw")
    report = {r.analysis: (r.row_count, r.error) for r in
              run_pipeline(spark, f"{scratch}/raw", f"{scratch}/out", as_of="2025-01-20 00:00:00").collect()}
    assert len(report) == 16 and all(err is None for _, err in report.values())
    assert report["revenue_by_category"] == (2, None)
    assert report["monthly_order_counts"] == (4, None)
    assert read_table(spark, f"{scratch}/out/analyses/top_customers").count() == 3
    assert read_shop_tables(spark, f"{scratch}/out/tables").order_items.count() == 7


def test_discount_modes(spark):
    from shoplens.operators.quality import check_discounts

    rows = [(1, 1, 1, 1, Decimal("1.00"), Decimal("100.0")), (2, 1, 1, 1, Decimal("1.00"), Decimal("150.0")),
            (3, 1, 1, 1, Decimal("1.00"), Decimal("0.0"))]
    items = spark.createDataFrame(rows, RAW_ORDER_ITEMS)
    assert [r.item_id for r in check_discounts(items, "flag").collect()] == [2]
    assert sorted(r.item_id for r in check_discounts(items, "reject").collect()) == [1, 3]
    clipped = {r.item_id: (r.discount_percent, r.discount_clipped) for r in check_discounts(items, "clip").collect()}
    assert clipped == {1: (Decimal("100.0"), False), 2: (Decimal("100.0"), True), 3: (Decimal("0.0"), False)}
