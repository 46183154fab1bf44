"""The sixteen sales analyses over the loaded tables.

Shape shared by all of them: lines are reduced first (per order, or per
product) with partial aggregation, and only then joined to orders or
products, so joins run at order or product cardinality instead of line
cardinality and a hot product or account collapses map-side.  Money stays an
exact decimal until it is rounded on output.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import (as_timestamp, line_revenue, money, month_key, percent_change,
                                percent_of, rounded_ratio, seconds_between)
from shoplens.functions.money import REVENUE_SUM_TYPE
from shoplens.operators.ordering import ordered_positions, tile_of
from shoplens.schemas import DEFAULT_AS_OF, UNKNOWN_CUSTOMER
from shoplens.session import run_folder
from shoplens.tables import ShopTables

QUARTILE_LABELS = ("Platinum", "Gold", "Silver", "Bronze")


# ---------------------------------------------------------------- building blocks

def line_revenue_table(items: DataFrame) -> DataFrame:
    """Loaded lines with their exact, unrounded ``revenue``."""
    return items.withColumn("revenue", line_revenue())


def order_revenue(t: ShopTables) -> DataFrame:
    """``order_id, revenue, line_count`` for orders with at least one line."""
    return (line_revenue_table(t.order_items)
            .groupBy("order_id")
            .agg(F.sum("revenue").cast(REVENUE_SUM_TYPE).alias("revenue"),
                 F.count(F.lit(1)).alias("line_count")))


def product_lines(t: ShopTables) -> DataFrame:
    """Per product with lines: revenue and unit counts (unknown products included)."""
    q = F.col("quantity")
    return (line_revenue_table(t.order_items)
            .groupBy("product_id")
            .agg(F.sum("revenue").cast(REVENUE_SUM_TYPE).alias("revenue"),
                 F.sum(F.when(q > 0, q).otherwise(0)).cast("bigint").alias("units_purchased"),
                 F.sum(F.when(q < 0, -q).otherwise(0)).cast("bigint").alias("units_returned")))


def known_orders(t: ShopTables) -> DataFrame:
    """Orders whose customer is known (filtered before any shuffle by customer)."""
    return t.orders.filter(F.col("customer_id") != F.lit(UNKNOWN_CUSTOMER))


def customer_values(t: ShopTables) -> DataFrame:
    """``customer_id, value``: lifetime revenue of each known customer with lines."""
    return (known_orders(t).select("order_id", "customer_id")
            .join(order_revenue(t), "order_id")
            .groupBy("customer_id")
            .agg(F.sum("revenue").cast(REVENUE_SUM_TYPE).alias("value")))


# ---------------------------------------------------------------- the analyses

def line_revenue_report(t: ShopTables) -> DataFrame:
    """Every loaded line with its unrounded revenue as a double."""
    return t.order_items.select("*", line_revenue().cast("double").alias("revenue"))


def revenue_by_category(t: ShopTables) -> DataFrame:
    """``category, total_revenue``: revenue of lines of known products per category."""
    return (product_lines(t).join(t.products.select("product_id", "category"), "product_id")
            .groupBy("category")
            .agg(F.sum("revenue").alias("revenue"))
            .select("category", money("revenue").alias("total_revenue")))


def top_customers(t: ShopTables, n: int = 10) -> DataFrame:
    """``rank, customer_id, total_order_value`` of the n known customers with most revenue."""
    top = customer_values(t).orderBy(F.col("value").desc(), F.col("customer_id").asc()).limit(n)
    w = Window.orderBy(F.col("value").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id",
                      money("value").alias("total_order_value"))


def monthly_order_counts(t: ShopTables, as_of: str = DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """``order_month, order_count`` from midnight ``months`` months before ``as_of`` on."""
    since = F.add_months(F.to_date(as_timestamp(as_of)), -months).cast("timestamp_ntz")
    return (t.orders.filter(F.col("order_date") >= since)
            .groupBy(month_key("order_date").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("order_count")))


def never_delivered_customers(t: ShopTables) -> DataFrame:
    """``customer_id`` of known customers with orders but none DELIVERED."""
    return (known_orders(t)
            .groupBy("customer_id")
            .agg(F.bool_or(F.col("status") == F.lit("DELIVERED")).alias("delivered"))
            .filter(~F.col("delivered"))
            .select("customer_id"))


def over_returned_products(t: ShopTables) -> DataFrame:
    """Products with strictly more units returned than bought."""
    return (product_lines(t).filter(F.col("units_returned") > F.col("units_purchased"))
            .join(t.products.select("product_id", "product_name"), "product_id")
            .select("product_id", "product_name", "units_purchased", "units_returned"))


def category_return_rate(t: ShopTables) -> DataFrame:
    """``category, returned_items, total_items, return_rate`` (returned over absolute units)."""
    agg = (product_lines(t).join(t.products.select("product_id", "category"), "product_id")
           .groupBy("category")
           .agg(F.sum("units_returned").alias("returned_items"),
                F.sum(F.col("units_returned") + F.col("units_purchased")).alias("total_items")))
    return agg.select("category", F.col("returned_items").cast("bigint"),
                      F.col("total_items").cast("bigint"),
                      rounded_ratio("returned_items", "total_items", 4).alias("return_rate"))


def regional_daily_revenue(t: ShopTables) -> DataFrame:
    """``region_code, order_date, revenue`` (exact) for days with lines."""
    return (t.orders.select("order_id", "region_code", F.to_date("order_date").alias("order_date"))
            .join(order_revenue(t), "order_id")
            .groupBy("region_code", "order_date")
            .agg(F.sum("revenue").cast(REVENUE_SUM_TYPE).alias("revenue")))


def regional_running_revenue(t: ShopTables) -> DataFrame:
    """Daily revenue per region with the running total over the region's days.

    The window runs over the (region, day) aggregate, whose size is bounded by
    regions times calendar days, not by the number of lines.
    """
    daily = regional_daily_revenue(t)
    w = (Window.partitionBy("region_code").orderBy("order_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("region_code", "order_date", money("revenue").alias("daily_revenue"),
                        money(F.sum("revenue").over(w)).alias("running_total"))


def product_rank_in_category(t: ShopTables) -> DataFrame:
    """Dense rank of product names by revenue within each category (ties share a rank)."""
    by_name = (product_lines(t).join(t.products.select("product_id", "category", "product_name"),
                                     "product_id")
               .groupBy("category", "product_name")
               .agg(F.sum("revenue").cast(REVENUE_SUM_TYPE).alias("revenue")))
    ranked = ordered_positions(by_name, [F.col("revenue").desc(), F.col("product_name").asc()],
                               ["category"], dense_by="revenue")
    return ranked.select("category", "product_name", money("revenue").alias("total_revenue"),
                         F.col("dense_rank").cast("int").alias("rank_in_category"))


def _risk_flag(first: str, last: str, orders: str, days: int) -> Column:
    """Whether the mean gap of a customer's orders exceeds ``days``.

    The mean of consecutive gaps telescopes to (last - first) / (orders - 1), compared exactly
    in whole seconds.
    """
    at_risk = seconds_between(first, last) > F.lit(days * 86400) * (F.col(orders) - 1)
    return F.when(at_risk, F.lit("At Risk")).otherwise(F.lit("Active"))


def customer_risk_flags(t: ShopTables, days: int = 30) -> DataFrame:
    """``customer_id, risk_flag`` for known customers with two or more orders."""
    span = (known_orders(t).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.min("order_date").alias("first"), F.max("order_date").alias("last"))
            .filter(F.col("n") >= 2))
    return span.select("customer_id", _risk_flag("first", "last", "n", days).alias("risk_flag"))


def order_gap_risk(t: ShopTables, days: int = 30) -> DataFrame:
    """Gaps between each known customer's consecutive orders and the customer's risk flag.

    The distributed ordering gives each order the date before it and its customer's order count,
    first and last date.  It splits even an account holding a third of all orders, and nothing is
    joined by customer.
    """
    orders = known_orders(t).select("customer_id", "order_id", "order_date")
    ranked = ordered_positions(orders, [F.col("order_date").asc(), F.col("order_id").asc()],
                               ["customer_id"], previous=["order_date"], ends=["order_date"])
    gap_seconds = seconds_between("previous_order_date", "order_date")
    return ranked.filter(F.col("group_size") >= 2).select(
        "customer_id", "order_id", "order_date", "previous_order_date",
        rounded_ratio(gap_seconds, F.lit(86400), 1).alias("days_gap"),
        _risk_flag("first_order_date", "last_order_date", "group_size", days).alias("risk_flag"))


def monthly_spend_bands(t: ShopTables, high: int = 10000, medium: int = 5000) -> DataFrame:
    """Known customers per month and spend band (High > high, Medium >= medium, else Low)."""
    monthly = (known_orders(t).select("order_id", "customer_id", month_key("order_date").alias("m"))
               .join(order_revenue(t), "order_id")
               .groupBy("customer_id", "m")
               .agg(F.sum("revenue").alias("revenue")))
    band = (F.when(F.col("revenue") > F.lit(high), "High")
             .when(F.col("revenue") >= F.lit(medium), "Medium").otherwise("Low"))
    return (monthly.groupBy(F.col("m").alias("revenue_month"), band.alias("spend_category"))
            .agg(F.count(F.lit(1)).alias("customer_count")))


def customer_quartiles(t: ShopTables) -> DataFrame:
    """``customer_id, value, quartile, quartile_label`` with the exact lifetime revenue."""
    ranked = ordered_positions(customer_values(t),
                               [F.col("value").desc(), F.col("customer_id").asc()])
    tile = tile_of(F.col("position"), F.col("group_size"), 4)
    label = F.element_at(F.array(*[F.lit(x) for x in QUARTILE_LABELS]), tile)
    return ranked.select("customer_id", "value", tile.alias("quartile"), label.alias("quartile_label"))


def customer_value_quartiles(t: ShopTables) -> DataFrame:
    """Known customers in four equal tiles by lifetime revenue, highest first."""
    return customer_quartiles(t).select("customer_id", money("value").alias("total_value"),
                                        "quartile", "quartile_label")


def monthly_revenue(t: ShopTables) -> DataFrame:
    """``year, month, revenue`` (exact) for calendar months with lines."""
    return (t.orders.select("order_id", F.year("order_date").alias("year"),
                            F.month("order_date").alias("month"))
            .join(order_revenue(t), "order_id")
            .groupBy("year", "month")
            .agg(F.sum("revenue").cast(REVENUE_SUM_TYPE).alias("revenue")))


def yoy_monthly_revenue(t: ShopTables) -> DataFrame:
    """Monthly revenue against the same month a year earlier (left self-join on year - 1)."""
    cur = monthly_revenue(t).alias("cur")
    prev = monthly_revenue(t).select(F.col("year").alias("p_year"), F.col("month").alias("p_month"),
                                     F.col("revenue").alias("p_revenue"))
    joined = cur.join(prev, (F.col("p_year") == F.col("year") - 1) & (F.col("p_month") == F.col("month")),
                      "left")
    return joined.select(F.col("year").cast("int"), F.col("month").cast("int"),
                         money("revenue").alias("revenue"),
                         money("p_revenue").alias("prev_year_revenue"),
                         percent_change("revenue", "p_revenue").alias("yoy_growth_percent"))


def category_shift(t: ShopTables) -> DataFrame:
    """Each known customer's first and last purchased category and whether it changed."""
    # merged, as a catalogue of two narrow columns shuffles into few bytes and would be sent through the driver
    lines = t.order_items.select("order_id", "item_id", "product_id").join(
        t.products.select("product_id", "category").hint("merge"), "product_id")
    orders = known_orders(t).select("order_id", "customer_id", "order_date")
    seq = F.struct("order_date", "order_id", "item_id")
    per_customer = (lines.join(orders, "order_id")
                    .groupBy("customer_id")
                    .agg(F.min_by("category", seq).alias("first_category"),
                         F.max_by("category", seq).alias("last_category")))
    return per_customer.select(
        "customer_id", "first_category", "last_category",
        F.when(F.col("first_category") != F.col("last_category"), "Yes").otherwise("No")
         .alias("category_shift"))


def cumulative_customer_revenue(t: ShopTables) -> DataFrame:
    """Pareto curve: customers by descending revenue with cumulative revenue and share."""
    ranked = ordered_positions(customer_values(t),
                               [F.col("value").desc(), F.col("customer_id").asc()],
                               running_sum="value")
    return ranked.select("customer_id", money("value").alias("revenue"),
                         money("running_sum").alias("cumulative_revenue"),
                         percent_of("running_sum", "group_total").alias("cumulative_percent"))


def cohort_retention(t: ShopTables, max_offset: int = 3) -> DataFrame:
    """Registration-month cohorts with the share of customers ordering 0..max_offset months later."""
    customers = t.customers.select(
        F.col("customer_id").cast("string").alias("customer_key"),
        F.year("registration_date").alias("c_year"), F.month("registration_date").alias("c_month"),
        month_key("registration_date").alias("cohort_month"))
    sizes = customers.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    # one row per (customer, order month): counting rows counts distinct customers
    active = (known_orders(t)
              .select(F.col("customer_id").alias("customer_key"),
                      F.year("order_date").alias("o_year"), F.month("order_date").alias("o_month"))
              .distinct()
              .join(customers, "customer_key"))
    offset = (F.col("o_year") - F.col("c_year")) * 12 + (F.col("o_month") - F.col("c_month"))
    cells = (active.withColumn("month_offset", offset.cast("int"))
             .filter(F.col("month_offset").between(0, max_offset))
             .groupBy("cohort_month", "month_offset")
             .agg(F.count(F.lit(1)).alias("active_customers")))
    return (cells.join(sizes, "cohort_month")
            .select("cohort_month", F.col("cohort_size").cast("bigint"), "month_offset",
                    F.col("active_customers").cast("bigint"),
                    percent_of("active_customers", "cohort_size").alias("retention_rate_percent")))


def _pair_counts(per_order: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of lines per two known products, from ``order_id, product_id, c`` (lines)."""
    a = per_order.select("order_id", F.col("product_id").alias("product_a_id"), F.col("c").alias("ca"))
    b = per_order.select("order_id", F.col("product_id").alias("product_b_id"), F.col("c").alias("cb"))
    pairs = (a.join(b, "order_id").filter(F.col("product_a_id") < F.col("product_b_id"))
             .groupBy("product_a_id", "product_b_id")
             .agg(F.sum(F.col("ca") * F.col("cb")).cast("bigint").alias("times_bought_together")))
    for side in ("product_a_id", "product_b_id"):
        pairs = pairs.join(products.select(F.col("product_id").alias(side)), side, "left_semi")
    return pairs


def products_in_reach(pairs: DataFrame, large: DataFrame, n: int) -> DataFrame:
    """``product_id`` of products that may still be in one of the n most frequent pairs.

    ``pairs`` counts the pairs of all ordinary orders and ``large`` holds the lines per product of
    the others, with the ``most`` lines that any product has in the order.  The n-th count of
    ``pairs`` is a lower bound for the n-th count overall.  No pair of a product can exceed the
    product's best count in ``pairs`` plus its lines in large orders times ``most``.
    """
    best = pairs.orderBy(F.col("times_bought_together").desc()).limit(n).agg(
        F.count(F.lit(1)), F.min("times_bought_together")).first()
    needed = best[1] if best[0] == n else 0
    count = F.col("times_bought_together")
    so_far = (pairs.select(F.explode(F.array("product_a_id", "product_b_id")).alias("product_id"), count)
              .groupBy("product_id").agg(F.max(count).alias("best")))
    more = large.groupBy("product_id").agg(F.sum(F.col("c") * F.col("most")).alias("more"))
    return (more.join(so_far, "product_id", "left")
            .filter(F.col("more") + F.coalesce("best", F.lit(0)) >= needed).select("product_id"))


def bought_together(t: ShopTables, n: int = 50, large_order: int = 30) -> DataFrame:
    """The n product pairs most often on the same order, counting pairs of lines.

    Lines are first reduced to (order, product, line count); a pair of products in an
    order then contributes count_a x count_b, which equals the number of line pairs
    without emitting them.  Pairs grow with the square of an order, so orders of more than
    ``large_order`` products come second, and only with products that can still reach the n best.
    The result is the same for any ``large_order``.
    """
    spark = t.order_items.sparkSession
    folder = run_folder(spark, "bought-together")
    order = Window.partitionBy("order_id")
    per_order = (t.order_items.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("c"))
                 .withColumn("products", F.count(F.lit(1)).over(order)).withColumn("most", F.max("c").over(order))
                 .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        _pair_counts(per_order.filter(F.col("products") <= large_order), t.products).write.parquet(f"{folder}/pairs")
        per_order.filter(F.col("products") > large_order).write.parquet(f"{folder}/large")
    finally:
        per_order.unpersist()
    pairs, large = (spark.read.parquet(f"{folder}/{name}") for name in ("pairs", "large"))
    more = _pair_counts(large.join(products_in_reach(pairs, large, n), "product_id", "left_semi"), t.products)
    top = (pairs.unionByName(more).groupBy("product_a_id", "product_b_id")
           .agg(F.sum("times_bought_together").alias("times_bought_together"))
           .orderBy(F.col("times_bought_together").desc(), "product_a_id", "product_b_id").limit(n))
    names = t.products.select("product_id", "product_name")
    na = names.select(F.col("product_id").alias("product_a_id"), F.col("product_name").alias("product_a"))
    nb = names.select(F.col("product_id").alias("product_b_id"), F.col("product_name").alias("product_b"))
    return (top.join(na, "product_a_id").join(nb, "product_b_id")
            .select("product_a_id", "product_b_id", "product_a", "product_b", "times_bought_together"))


#: The sixteen analyses run by the refresh job, with their default parameters.
ANALYSES = {
    "revenue_by_category": revenue_by_category,
    "top_customers": top_customers,
    "monthly_order_counts": monthly_order_counts,
    "never_delivered_customers": never_delivered_customers,
    "over_returned_products": over_returned_products,
    "category_return_rate": category_return_rate,
    "regional_running_revenue": regional_running_revenue,
    "product_rank_in_category": product_rank_in_category,
    "order_gap_risk": order_gap_risk,
    "monthly_spend_bands": monthly_spend_bands,
    "customer_value_quartiles": customer_value_quartiles,
    "yoy_monthly_revenue": yoy_monthly_revenue,
    "category_shift": category_shift,
    "cumulative_customer_revenue": cumulative_customer_revenue,
    "cohort_retention": cohort_retention,
    "bought_together": bought_together,
}
