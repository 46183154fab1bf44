"""Sketch-based answers that stay cheap at any scale.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` keep a fixed
size state per group and merge partially, so no group of customers or values is
ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import month_key
from shoplens.operators.analyses import customer_values, known_orders
from shoplens.tables import ShopTables

QUARTILES = (0.25, 0.5, 0.75)


def approx_monthly_unique_customers(t: ShopTables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct known customers per order month (HyperLogLog++, ``rsd`` standard error).

    With a 1% standard error an estimate leaves the 5% band with negligible probability.
    """
    return (known_orders(t).groupBy(month_key("order_date").alias("order_month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")))


def approx_customer_value_quantiles(t: ShopTables, quantiles=QUARTILES,
                                    accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of known customers' lifetime revenue.

    ``percentile_approx`` returns an actual value whose rank error is at most
    1 / ``accuracy`` of the number of customers.
    """
    values = customer_values(t).select(F.col("value").cast("double").alias("value"))
    qs = F.array(*[F.lit(q) for q in quantiles])
    return (values.agg(F.percentile_approx("value", qs, accuracy).alias("v"))
            .select(F.posexplode("v").alias("i", "value"))
            .select(F.element_at(qs, F.col("i") + 1).alias("quantile"), "value"))


def approx_product_heavy_hitters(t: ShopTables, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all units bought, with their unit counts.

    The per-product sums are exact: partial aggregation collapses every product
    map-side, so the shuffle carries one row per product and task, which costs no
    more than a counting sketch and has no error.
    """
    bought = t.order_items.filter(F.col("quantity") > 0)
    per_product = bought.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    total_units = bought.agg(F.sum("quantity")).scalar()
    return (per_product.filter(F.col("units") >= total_units * F.lit(share))
            .select("product_id", F.col("units").cast("double").alias("est_units")))
