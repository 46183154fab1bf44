"""Defect injection: dirty chosen rows of clean tables the way the shop's exports do.

These make test inputs for the cleaning jobs at any scale.  Rows are chosen by
their key modulo a parameter, so the same rows are dirtied on every run and the
work stays a narrow projection.  With a ``seed`` they are chosen at random instead, at
``rates`` named as in :data:`shoplens.operators.messy.RATES`.  With the defaults the shares are those of the
shop's own exports: 2% of emails (two thirds lose the '@'), 20% of product names,
5% of order customers, 8% of order dates, 3% of lines turned into returns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import with_parsed_order_date
from shoplens.operators.messy import ORPHAN_OFFSET, orphan_lines, with_defects

Rates = Mapping[str, float] | None


def corrupt_emails(customers: DataFrame, modulus: int = 300, drop_at_below: int = 4,
                   drop_domain_below: int = 6, seed: int | None = None, rates: Rates = None) -> DataFrame:
    """Remove every '@' where ``id % modulus < drop_at_below``; keep only the local part and
    '@' where it is below ``drop_domain_below``.  NULL emails and other rows are unchanged."""
    if seed is not None:
        return with_defects(customers, "customers", seed, rates).drop("defects")
    r = F.pmod(F.col("customer_id"), F.lit(modulus))
    email = F.col("email")
    local_only = F.when(F.instr(email, "@") > 0, F.concat(F.substring_index(email, "@", 1), F.lit("@"))) \
                  .otherwise(email)
    dirty = (F.when(r < drop_at_below, F.replace(email, F.lit("@"), F.lit("")))
              .when(r < drop_domain_below, local_only).otherwise(email))
    return customers.withColumn("email", dirty)


def corrupt_product_names(products: DataFrame, modulus: int = 20, seed: int | None = None, rates: Rates = None) -> DataFrame:
    """Pad and upper-case names where ``id % modulus`` is 0 or 1, pad and lower-case where
    it is 2, lower-case only where it is 3.  NULL names stay NULL."""
    if seed is not None:
        return with_defects(products, "products", seed, rates).drop("defects")
    r = F.pmod(F.col("product_id"), F.lit(modulus))
    name = F.col("product_name")

    def padded(x):
        return F.concat(F.lit("  "), x, F.lit("   "))
    dirty = (F.when(r <= 1, padded(F.upper(name)))
              .when(r == 2, padded(F.lower(name)))
              .when(r == 3, F.lower(name)).otherwise(name))
    return products.withColumn("product_name", dirty)


def corrupt_orders(orders: DataFrame, customer_modulus: int = 20, date_modulus: int = 25,
                   seed: int | None = None, rates: Rates = None) -> DataFrame:
    """Drop the customer where ``order_id % customer_modulus == 0``; rewrite a readable
    ``yyyy-MM-dd HH:mm:ss`` date as ``dd-MM-yyyy`` where ``order_id % date_modulus`` is 1 or 2."""
    if seed is not None:
        return with_defects(orders, "orders", seed, rates).drop("defects")
    parsed = with_parsed_order_date(orders, "order_date", "_parsed", "_day_first_layout")
    year_first = F.col("_parsed").isNotNull() & ~F.col("_day_first_layout")
    day_first = F.date_format("_parsed", "dd-MM-yyyy")
    chosen = F.pmod(F.col("order_id"), F.lit(date_modulus)).isin(1, 2) & year_first
    return parsed.select(
        "order_id",
        F.when(F.pmod(F.col("order_id"), F.lit(customer_modulus)) == 0, F.lit(None).cast("string"))
         .otherwise(F.col("customer_id")).alias("customer_id"),
        F.when(chosen, day_first).otherwise(F.col("order_date")).alias("order_date"),
        "status", "region_code")


def corrupt_order_items(items: DataFrame, offset: int = ORPHAN_OFFSET, return_modulus: int = 100,
                        return_below: int = 3, orphan_modulus: int = 331,
                        seed: int | None = None, rates: Rates = None, orphans: int = 8) -> DataFrame:
    """Negate the quantity where ``item_id % return_modulus < return_below``; add ``offset``
    to the order id where ``item_id % orphan_modulus == 0`` (the offset must exceed every id).
    With a ``seed``, ``orphans`` lines of missing orders are added instead."""
    if seed is not None:
        return with_defects(items, "order_items", seed, rates).drop("defects").unionByName(orphan_lines(items, orphans, seed))
    q = F.col("quantity")
    return items.select(
        "item_id",
        F.when(F.pmod(F.col("item_id"), F.lit(orphan_modulus)) == 0, F.col("order_id") + F.lit(offset))
         .otherwise(F.col("order_id")).alias("order_id"),
        "product_id",
        F.when(F.pmod(F.col("item_id"), F.lit(return_modulus)) < return_below, -F.abs(q))
         .otherwise(q).alias("quantity"),
        "unit_price", "discount_percent")
