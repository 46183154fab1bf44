"""Row-level repairs and checks of the raw exports.

Each function is a narrow transformation (no shuffle) except the orphan checks,
which are a semi or anti join of the lines against the distinct raw order ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import (clean_product_name, email_is_valid, is_blank,
                                with_parsed_order_date)
from shoplens.schemas import UNKNOWN_CUSTOMER


def normalize_order_dates(orders: DataFrame) -> DataFrame:
    """``order_id, raw_order_date, order_date, date_fixed`` for every raw order row.

    The text is trimmed of Unicode white space and read year-first with a time,
    else day-first at midnight (``date_fixed``), else NULL.
    """
    raw = orders.select("order_id", F.col("order_date").alias("raw_order_date"))
    return with_parsed_order_date(raw, "raw_order_date", "order_date", "date_fixed")


def fill_missing_customers(orders: DataFrame) -> DataFrame:
    """``order_id, customer_id, customer_filled``: blank ids become ``UNKNOWN``."""
    missing = is_blank("customer_id")
    return orders.select(
        "order_id",
        F.when(missing, F.lit(UNKNOWN_CUSTOMER)).otherwise(F.col("customer_id")).alias("customer_id"),
        missing.alias("customer_filled"),
    )


def normalize_product_names(products: DataFrame) -> DataFrame:
    """``product_id, product_name, name_changed`` with trimmed, title-cased names."""
    cleaned = clean_product_name("product_name")
    return products.select(
        "product_id",
        cleaned.alias("product_name"),
        F.coalesce(cleaned != F.col("product_name"), F.lit(False)).alias("name_changed"),
    )


def clean_orders(orders: DataFrame) -> DataFrame:
    """Raw orders with parsed dates and filled customers, plus the two repair flags."""
    missing = is_blank("customer_id")
    filled = orders.select(
        "order_id",
        F.when(missing, F.lit(UNKNOWN_CUSTOMER)).otherwise(F.col("customer_id")).alias("customer_id"),
        F.col("order_date").alias("raw_order_date"),
        "status",
        "region_code",
        missing.alias("customer_filled"),
    )
    parsed = with_parsed_order_date(filled, "raw_order_date", "order_date", "date_fixed")
    return parsed.select("order_id", "customer_id", "order_date", "status", "region_code",
                         "date_fixed", "customer_filled")


def clean_products(products: DataFrame) -> DataFrame:
    """Raw products with cleaned names, plus ``name_changed``."""
    cleaned = clean_product_name("product_name")
    return products.select(
        "product_id",
        cleaned.alias("product_name"),
        "category",
        "subcategory",
        "cost_price",
        F.coalesce(cleaned != F.col("product_name"), F.lit(False)).alias("name_changed"),
    )


def invalid_emails(customers: DataFrame) -> DataFrame:
    """``customer_id, email`` of customers whose email fails the validity rule."""
    return customers.filter(~email_is_valid("email")).select("customer_id", "email")


def _raw_order_ids(orders: DataFrame) -> DataFrame:
    # Distinct ids: a repeated order never multiplies its lines.  The aggregate is
    # partial, so a hot order id collapses map-side before the shuffle.
    return orders.select("order_id").distinct()


def orphan_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Lines whose order_id matches no raw order row (repeats kept)."""
    return items.join(_raw_order_ids(orders), "order_id", "left_anti").select(*items.columns)


def drop_orphan_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Lines whose order exists; with :func:`orphan_items` it partitions the lines."""
    return items.join(_raw_order_ids(orders), "order_id", "left_semi").select(*items.columns)
