"""The load: dedupe exact copies, set aside rows that break table rules, keep the rest.

Exact copies collapse in one aggregate per key, which merges copies before they are shuffled.
It keeps the smallest and the largest row of a key; where they differ, the key conflicts.  All
rows of a conflicting key are only fetched by those who need them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import clean_product_name, is_blank, with_parsed_order_date
from shoplens.schemas import (CUSTOMER_TYPES, LOADED_TABLES, ORDER_STATUSES, TABLE_KEYS,
                              UNKNOWN_CUSTOMER)
from shoplens.tables import ShopTables

DUPLICATE_KEY = "duplicate_key"
ORDER_QUARANTINED = "order_quarantined"


_FIXED_WIDTH = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType,
                T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def _fixed_width(field: T.StructField) -> bool:
    dtype = field.dataType
    return isinstance(dtype, _FIXED_WIDTH) or (isinstance(dtype, T.DecimalType) and dtype.precision <= 18)


def _distinct_by_key_fixed_width(df: DataFrame, key: str) -> DataFrame:
    """One hash aggregate per key: the key conflicts exactly when some column takes
    two values, or is NULL on some rows and set on others."""
    others = [c for c in df.columns if c != key]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in others:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"), F.count(c).alias(f"_set_{c}")]
    agg = df.groupBy(key).agg(*aggs)
    differs = [(F.col(f"_lo_{c}") != F.col(f"_hi_{c}"))
               | ((F.col(f"_set_{c}") > 0) & (F.col(f"_set_{c}") < F.col("_rows"))) for c in others]
    conflict = differs[0]
    for d in differs[1:]:
        conflict = conflict | d
    return agg.select(*[F.col(key) if c == key else F.col(f"_lo_{c}").alias(c) for c in df.columns],
                      F.coalesce(conflict, F.lit(False)).alias("key_conflict"))


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key of ``df`` plus ``key_conflict``: the key carries two or more distinct rows.

    Of a conflicting key the smallest and the largest row are returned, or a single one with
    contents of no use if all columns are fixed-width.
    """
    if all(_fixed_width(f) for f in df.schema.fields):
        return _distinct_by_key_fixed_width(df, key)
    row = F.struct(*[c for c in df.columns if c != key])
    ends = df.groupBy(key).agg(F.min(row).alias("_first"), F.max(row).alias("_last"))
    conflict = ~F.col("_first").eqNullSafe(F.col("_last"))
    rows = F.explode(F.when(conflict, F.array("_first", "_last")).otherwise(F.array("_first")))
    return ends.select(key, conflict.alias("key_conflict"), rows.alias("_row")).select(key, "_row.*", "key_conflict").select(
        *df.columns, "key_conflict")


def _first_rule(*checks: tuple[F.Column, str]) -> F.Column:
    expr = None
    for cond, rule in checks:
        expr = F.when(cond, F.lit(rule)) if expr is None else expr.when(cond, F.lit(rule))
    return expr


def checked_orders(orders: DataFrame) -> DataFrame:
    """Raw order rows, cleaned, with the first rule each breaks (or NULL) in place of ``key_conflict``."""
    return _checked_orders(with_parsed_order_date(orders, "order_date", "_parsed_date", None))


def _checked_orders(orders: DataFrame) -> DataFrame:
    """:func:`checked_orders` for rows that have their parsed date in ``_parsed_date``."""
    customer = F.when(is_blank("customer_id"), F.lit(UNKNOWN_CUSTOMER)).otherwise(F.col("customer_id"))
    cleaned = (orders.withColumn("customer_id", customer).withColumn("order_date", F.col("_parsed_date"))
               .drop("_parsed_date"))
    rule = _first_rule(
        (F.col("key_conflict"), DUPLICATE_KEY),
        (F.col("order_date").isNull(), "unparseable_date"),
        (F.col("region_code").isNull(), "null_region"),
        (~F.coalesce(F.col("status").isin(*ORDER_STATUSES), F.lit(False)), "bad_status"),
    )
    return cleaned.withColumn("rule", rule).drop("key_conflict")


def order_rules(raw_orders: DataFrame) -> DataFrame:
    """One row per raw order (two if its rows conflict), cleaned, with the first rule it breaks (or NULL).

    Dates are parsed before the copies collapse.  A filter on the date or the rule then finds the
    parsed value; after the aggregate it would parse the text once for every time it names the date.
    """
    parsed = with_parsed_order_date(raw_orders, "order_date", "_parsed_date", None)
    return _checked_orders(distinct_by_key(parsed, "order_id"))


def customer_rules(raw_customers: DataFrame) -> DataFrame:
    customers = distinct_by_key(raw_customers, "customer_id")
    rule = _first_rule(
        (F.col("key_conflict"), DUPLICATE_KEY),
        (F.col("customer_name").isNull(), "null_name"),
        (~F.coalesce(F.col("customer_type").isin(*CUSTOMER_TYPES), F.lit(False)), "bad_customer_type"),
    )
    return customers.withColumn("rule", rule).drop("key_conflict")


def product_rules(raw_products: DataFrame) -> DataFrame:
    products = distinct_by_key(raw_products, "product_id")
    rule = _first_rule(
        (F.col("key_conflict"), DUPLICATE_KEY),
        (F.col("product_name").isNull(), "null_name"),
    )
    return (products.withColumn("rule", rule)
            .withColumn("product_name", clean_product_name("product_name"))
            .drop("key_conflict"))


def item_rules(raw_items: DataFrame, orders_with_rules: DataFrame) -> DataFrame:
    """Distinct lines of existing orders with the rule that sets them aside, if any.

    Lines whose order_id is not among the raw orders are orphans and are dropped
    here (the inner join), never quarantined.
    """
    items = distinct_by_key(raw_items, "item_id")
    order_state = (orders_with_rules.groupBy("order_id")
                   .agg(F.max(F.col("rule").isNotNull()).alias("_order_quarantined")))
    joined = items.join(order_state, "order_id", "inner")
    rule = _first_rule(
        (F.col("key_conflict"), DUPLICATE_KEY),
        (F.col("_order_quarantined"), ORDER_QUARANTINED),
    )
    return joined.withColumn("rule", rule).drop("key_conflict", "_order_quarantined")


def checked_tables(raw: ShopTables) -> dict[str, DataFrame]:
    """Each table's distinct rows, cleaned, with a ``rule`` column (NULL = loads)."""
    orders = order_rules(raw.orders)
    return {
        "customers": customer_rules(raw.customers),
        "products": product_rules(raw.products),
        "orders": orders,
        "order_items": item_rules(raw.order_items, orders),
    }


def loaded_tables(raw: ShopTables) -> ShopTables:
    """The tables the load stores: rows that break no rule, in the loaded schemas."""
    checked = checked_tables(raw)
    return ShopTables(**{
        name: df.filter(F.col("rule").isNull()).select(*LOADED_TABLES[name].fieldNames())
        for name, df in checked.items()
    })


def load_quarantine(raw: ShopTables) -> DataFrame:
    """``table_name, row_key, rule`` for every row the load sets aside."""
    checked = checked_tables(raw)
    parts = [
        df.filter(F.col("rule").isNotNull())
          .select(F.lit(name).alias("table_name"), F.col(TABLE_KEYS[name]).alias("row_key"), "rule")
          .distinct()
        for name, df in checked.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def deduplicate_raw_orders(raw_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(kept, conflicting)``: copies collapse; ids arriving with different rows are set aside.

    ``kept`` holds one raw row per non-conflicting order id, exactly as stored;
    ``conflicting`` holds every distinct raw row of the conflicting ids.
    """
    per_key = distinct_by_key(raw_orders, "order_id")
    kept = per_key.filter(~F.col("key_conflict")).drop("key_conflict")
    keys = per_key.filter(F.col("key_conflict")).select("order_id")
    conflicting = raw_orders.join(keys, "order_id", "left_semi").distinct()
    return kept, conflicting
