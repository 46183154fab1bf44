"""Data-quality checks over raw or cleaned shop tables.

All checks are narrow passes plus at most one aggregate or anti join per table;
offending rows stay DataFrames, and only counts are ever small.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import as_timestamp, email_is_valid, line_revenue, with_parsed_order_date
from shoplens.operators.cleaning import clean_orders, clean_products, orphan_items
from shoplens.schemas import CUSTOMER_TYPES, DEFAULT_AS_OF, ORDER_STATUSES, TABLE_KEYS
from shoplens.tables import ShopTables

HUNDRED = Decimal("100.0")


def flag_excess_discounts(items: DataFrame) -> DataFrame:
    """Lines whose discount is strictly above 100 percent (exactly 100 is valid)."""
    return items.filter(F.col("discount_percent") > F.lit(HUNDRED))


def clip_excess_discounts(items: DataFrame) -> DataFrame:
    """Cap discounts above 100 at 100.0 and mark the capped lines (idempotent)."""
    over = F.col("discount_percent") > F.lit(HUNDRED)
    return items.select(
        "item_id", "order_id", "product_id", "quantity", "unit_price",
        F.when(over, F.lit(HUNDRED).cast("decimal(4,1)")).otherwise(F.col("discount_percent"))
         .alias("discount_percent"),
        over.alias("discount_clipped"),
    )


def reject_excess_discounts(items: DataFrame) -> DataFrame:
    """Lines whose discount is at most 100 percent (the complement of the flagged lines)."""
    return items.filter(F.col("discount_percent") <= F.lit(HUNDRED))


def check_discounts(items: DataFrame, mode: str = "flag") -> DataFrame:
    """Apply the discount rule: ``flag`` lists lines above 100, ``reject`` drops them,
    ``clip`` caps them at 100 and marks them."""
    handlers = {"flag": flag_excess_discounts, "reject": reject_excess_discounts,
                "clip": clip_excess_discounts}
    if mode not in handlers:
        raise ValueError(f"mode must be one of {sorted(handlers)}")
    return handlers[mode](items)


def future_orders(orders: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Raw order rows whose parsed date is strictly after ``as_of`` (repeats kept).

    ``customer_id``, ``status`` and ``region_code`` are as stored; unparseable dates
    never qualify.
    """
    parsed = with_parsed_order_date(orders.withColumnRenamed("order_date", "_raw_date"),
                                    "_raw_date", "order_date", None)
    return (parsed.filter(F.col("order_date") > as_timestamp(as_of))
            .select("order_id", "customer_id", "order_date", "status", "region_code"))


def _stacked(agg: DataFrame, rows: list[tuple[str, ...]], names: str) -> DataFrame:
    """Turn a one-row aggregate into one row per metric: ``rows`` are (labels..., column)."""
    args = ", ".join(", ".join([*(f"'{x}'" for x in r[:-1]), f"CAST({r[-1]} AS BIGINT)"]) for r in rows)
    return agg.select(F.expr(f"stack({len(rows)}, {args}) AS ({names})"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def edge_case_checks(raw: ShopTables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """``check, offending_rows`` for the four edge rules, over raw rows with repeats."""
    items = raw.order_items
    line_counts = items.agg(
        F.count_if(F.col("discount_percent") > F.lit(HUNDRED)).alias("discount_above_100"),
        F.count_if((F.col("quantity") == 0) & (line_revenue() != 0)).alias("zero_quantity_revenue"),
    )
    orphans = orphan_items(raw.orders, items).agg(F.count(F.lit(1)).alias("n"))
    future = future_orders(raw.orders, as_of).agg(F.count(F.lit(1)).alias("n"))
    names = "check, offending_rows"
    return _union([
        _stacked(orphans, [("orphan_items", "n")], names),
        _stacked(line_counts, [("discount_above_100", "discount_above_100"),
                               ("zero_quantity_revenue", "zero_quantity_revenue")], names),
        _stacked(future, [("future_orders", "n")], names),
    ])


def _violations(df: DataFrame, table: str, checks: list[tuple[F.Column, str, str]]) -> DataFrame:
    key = TABLE_KEYS[table]
    found = F.filter(
        F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
                  for cond, rule, col in checks]),
        lambda v: v.isNotNull())
    return (df.select(F.col(key).alias("row_key"), F.explode(found).alias("v"))
            .select(F.lit(table).alias("table_name"), "v.rule", "v.column_name", "row_key"))


def _duplicate_keys(df: DataFrame, table: str) -> DataFrame:
    key = TABLE_KEYS[table]
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
            .select(F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("rule"),
                    F.lit(key).alias("column_name"), F.col(key).alias("row_key")))


#: Keys that one task compares at a time, so that its memory does not grow with the tables.
KEYS_PER_TASK = 250_000


def constraint_violations(raw: ShopTables) -> DataFrame:
    """``table_name, rule, column_name, row_key`` for every broken table rule.

    Rows are cleaned (dates parsed, customers filled, names title-cased) but nothing
    is removed; exact copies count as repeated keys.
    """
    customers = raw.customers
    products = clean_products(raw.products)
    orders = clean_orders(raw.orders)
    items = raw.order_items
    tasks = 1 + max(items.count(), raw.orders.count()) // KEYS_PER_TASK
    order_ids = raw.orders.select("order_id").repartition(tasks, "order_id")

    def not_null(cols):
        return [(F.col(c).isNull(), "not_null", c) for c in cols]

    parts = [
        _violations(customers, "customers",
                    not_null(["customer_name", "registration_date", "customer_type"])
                    + [(F.col("customer_type").isNotNull() & ~F.col("customer_type").isin(*CUSTOMER_TYPES),
                        "allowed_values", "customer_type")]),
        _violations(products, "products",
                    not_null(["product_id", "product_name", "category", "subcategory", "cost_price"])),
        _violations(orders, "orders",
                    not_null(["order_date", "status", "region_code"])
                    + [(F.col("status").isNotNull() & ~F.col("status").isin(*ORDER_STATUSES),
                        "allowed_values", "status")]),
        _violations(items, "order_items",
                    not_null(["item_id", "order_id", "product_id", "quantity", "unit_price",
                              "discount_percent"])),
        _duplicate_keys(customers, "customers"),
        _duplicate_keys(raw.products, "products"),
        _duplicate_keys(order_ids, "orders"),
        _duplicate_keys(items.select("item_id").repartition(tasks, "item_id"), "order_items"),
        items.select("item_id", "order_id").repartition(tasks, "order_id").join(order_ids.distinct(), "order_id", "left_anti")
             .select(F.lit("order_items").alias("table_name"), F.lit("foreign_key").alias("rule"),
                     F.lit("order_id").alias("column_name"), F.col("item_id").alias("row_key")),
        items.join(raw.products.select("product_id").distinct(), "product_id", "left_anti")
             .select(F.lit("order_items").alias("table_name"), F.lit("foreign_key").alias("rule"),
                     F.lit("product_id").alias("column_name"), F.col("item_id").alias("row_key")),
    ]
    return _union(parts).distinct()


def quality_report(raw: ShopTables) -> DataFrame:
    """``table_name, metric, value``: six issue counts and four cleaned row counts.

    Counts are over raw rows, repeats included; cleaning removes only orphan lines.
    """
    orders = clean_orders(raw.orders).agg(
        F.count_if(F.col("date_fixed")).alias("dates_fixed"),
        F.count_if(F.col("order_date").isNull()).alias("dates_unparseable"),
        F.count_if(F.col("customer_filled")).alias("customers_filled"),
        F.count(F.lit(1)).alias("orders_rows"))
    products = clean_products(raw.products).agg(
        F.count_if(F.col("name_changed")).alias("names_changed"),
        F.count(F.lit(1)).alias("products_rows"))
    customers = raw.customers.agg(
        F.count_if(~email_is_valid("email")).alias("invalid_emails"),
        F.count(F.lit(1)).alias("customers_rows"))
    items = (raw.order_items.join(raw.orders.select("order_id").distinct()
                                  .withColumn("_known", F.lit(True)), "order_id", "left")
             .agg(F.count_if(F.col("_known").isNull()).alias("orphans_dropped"),
                  F.count_if(F.col("_known").isNotNull()).alias("items_rows")))
    names = "table_name, metric, value"
    return _union([
        _stacked(orders, [("orders", "dates_fixed", "dates_fixed"),
                          ("orders", "dates_unparseable", "dates_unparseable"),
                          ("orders", "customers_filled", "customers_filled")], names),
        _stacked(products, [("products", "names_changed", "names_changed")], names),
        _stacked(customers, [("customers", "invalid_emails", "invalid_emails")], names),
        _stacked(items, [("order_items", "orphans_dropped", "orphans_dropped")], names),
        _stacked(customers, [("customers", "row_count", "customers_rows")], names),
        _stacked(products, [("products", "row_count", "products_rows")], names),
        _stacked(orders, [("orders", "row_count", "orders_rows")], names),
        _stacked(items, [("order_items", "row_count", "items_rows")], names),
    ])
