"""Combined views: one row per customer, per category or per month.

They reuse the per-customer, per-product and per-order aggregates of the
analyses and join them on their keys; every input is already reduced to one row
per key before it is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import email_is_valid, money, month_key, rounded_ratio
from shoplens.functions.money import REVENUE_SUM_TYPE
from shoplens.operators.analyses import (category_shift, customer_quartiles, customer_risk_flags,
                                         known_orders, order_revenue,
                                         product_lines, yoy_monthly_revenue)
from shoplens.tables import ShopTables


def customer_profile(t: ShopTables) -> DataFrame:
    """One row per loaded customer: cohort, orders, revenue, value tile, risk, categories, email.

    Orders belong to the customer whose id, written as decimal digits, equals the
    order's customer text exactly.
    """
    customers = t.customers.select(
        "customer_id", "customer_type", month_key("registration_date").alias("cohort_month"),
        F.col("customer_id").cast("string").alias("key"), email_is_valid("email").alias("email_valid"))
    orders = known_orders(t).select(F.col("customer_id").alias("key"), "order_id")
    counts = orders.groupBy("key").agg(F.count(F.lit(1)).alias("order_count"))
    # The value tiles carry each customer's exact lifetime revenue, so it is not summed twice.
    tiles = customer_quartiles(t).select(F.col("customer_id").alias("key"),
                                         F.col("value").alias("lifetime_revenue"), "quartile_label")
    risk = customer_risk_flags(t).select(F.col("customer_id").alias("key"), "risk_flag")
    shift = category_shift(t).select(F.col("customer_id").alias("key"), "first_category", "last_category")
    # Narrow rows shuffle into few bytes, and Spark then sends whole tables of customers through the
    # driver.  All sides are dealt by the same key, so merging them costs no further shuffle.
    joined = customers
    for part in (counts, tiles, risk, shift):
        joined = joined.join(part.hint("merge"), "key", "left")
    return joined.select(
        "customer_id", "customer_type", "cohort_month",
        F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
        money("lifetime_revenue").alias("lifetime_revenue"),
        "quartile_label", "risk_flag", "first_category", "last_category", "email_valid")


def category_scorecard(t: ShopTables) -> DataFrame:
    """Per loaded category: products, revenue, return rate and the top-ranked product name.

    The top name has the highest revenue among the category's names; ties go to the
    smallest name in code-point order.
    """
    products = t.products.select("product_id", "product_name", "category")
    counts = products.groupBy("category").agg(F.count(F.lit(1)).alias("product_count"))
    lines = product_lines(t).join(products, "product_id")
    per_category = lines.groupBy("category").agg(
        F.sum("revenue").cast(REVENUE_SUM_TYPE).alias("revenue"),
        F.sum("units_returned").alias("returned_items"),
        F.sum(F.col("units_returned") + F.col("units_purchased")).alias("total_items"))
    by_name = (lines.groupBy("category", "product_name")
               .agg(F.sum("revenue").cast(REVENUE_SUM_TYPE).alias("name_revenue")))
    best = by_name.groupBy("category").agg(F.max("name_revenue").alias("name_revenue"))
    top = (by_name.join(best, ["category", "name_revenue"])
           .groupBy("category").agg(F.min("product_name").alias("top_product_name")))
    return (counts.join(per_category, "category", "left").join(top, "category", "left")
            .select("category", F.col("product_count").cast("bigint"),
                    money("revenue").alias("total_revenue"),
                    F.col("returned_items").cast("bigint"), F.col("total_items").cast("bigint"),
                    rounded_ratio("returned_items", "total_items", 4).alias("return_rate"),
                    "top_product_name"))


def monthly_kpis(t: ShopTables) -> DataFrame:
    """Per calendar month with orders: orders, revenue, distinct customers and YoY growth."""
    per_month = (t.orders.select("order_id", "customer_id", month_key("order_date").alias("month"))
                 .join(order_revenue(t).select("order_id", "revenue"), "order_id", "left")
                 .groupBy("month")
                 .agg(F.count(F.lit(1)).alias("order_count"),
                      F.sum("revenue").cast(REVENUE_SUM_TYPE).alias("revenue"),
                      F.countDistinct("customer_id").alias("unique_customers")))
    yoy = yoy_monthly_revenue(t).select(
        F.format_string("%04d-%02d", "year", "month").alias("month"), "yoy_growth_percent")
    return (per_month.join(yoy, "month", "left")
            .select("month", F.col("order_count").cast("bigint"),
                    money(F.coalesce(F.col("revenue"), F.lit(0).cast(REVENUE_SUM_TYPE))).alias("revenue"),
                    F.col("unique_customers").cast("bigint"), "yoy_growth_percent"))


def customer_risk_by_quartile(t: ShopTables) -> DataFrame:
    """Known customers counted per value tile and gap-risk flag ('Single Order' without gaps)."""
    tiles = customer_quartiles(t).select("customer_id", "quartile_label")
    flags = customer_risk_flags(t)
    return (tiles.join(flags, "customer_id", "left")
            .groupBy("quartile_label",
                     F.coalesce(F.col("risk_flag"), F.lit("Single Order")).alias("risk_flag"))
            .agg(F.count(F.lit(1)).alias("customer_count")))
