"""Sales totals for every combination of month, region and category, with all subtotals."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import line_revenue, money, month_key
from shoplens.functions.money import REVENUE_SUM_TYPE
from shoplens.schemas import UNKNOWN_CUSTOMER
from shoplens.tables import ShopTables

DIMENSIONS = ("month", "region_code", "category")


def sales_cube(t: ShopTables) -> DataFrame:
    """``month, region_code, category, order_count, customer_count, units, revenue``.

    A null dimension stands for all its values.  Lines of unknown products are left out, and so
    are orders without other lines.  Orders and known customers count once per row.

    An order lies in one month and region but may span categories.  It is counted by the first of
    them wherever categories are not told apart, so no distinct count of orders is needed.

    All rows of a customer meet in one task, which finds the customer's totals for every row of the
    cube.  Only sums over customers are shuffled after that, not every customer once per subtotal.
    """
    lines = (t.order_items.select("order_id", "product_id", "quantity", line_revenue().alias("revenue"))
             .join(t.products.select("product_id", "category"), "product_id").repartition("order_id")
             .groupBy("order_id", "category").agg(F.sum("quantity").alias("units"), F.sum("revenue").cast(REVENUE_SUM_TYPE).alias("revenue")))
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    customer = F.when(F.col("customer_id") != UNKNOWN_CUSTOMER, F.col("customer_id"))
    # Orders of unknown customers are many, so they are spread.
    part = F.when(customer.isNull(), F.pmod("order_id", F.lit(1024))).otherwise(0)
    sums = [F.sum(c).alias(c) for c in ("orders", "firsts", "units")] + [F.sum("revenue").cast(REVENUE_SUM_TYPE).alias("revenue")]
    cells = (t.orders.select("order_id", month_key("order_date").alias("month"), "region_code", customer.alias("customer"), part.alias("part"))
             .join(lines, "order_id")
             .select(*DIMENSIONS, "customer", "part", F.lit(1).alias("orders"), first.cast("int").alias("firsts"), "units", "revenue")
             .repartition("customer", "part")
             .groupBy(*DIMENSIONS, "customer", "part").agg(*sums))
    kept = [k for size in range(len(DIMENSIONS) + 1) for k in combinations(DIMENSIONS, size)]
    rows = F.array(*[F.struct(*[(F.col(d) if d in k else F.lit(None).cast("string")).alias(d) for d in DIMENSIONS],
                              F.lit(",".join(k)).alias("kept")) for k in kept])
    values = ["customer", "part", "orders", "firsts", "units", "revenue"]
    return (cells.select(F.explode(rows).alias("row"), *values).select("row.*", *values)
            .groupBy(*DIMENSIONS, "kept", "customer", "part").agg(*sums)
            .groupBy(*DIMENSIONS, "kept")
            .agg(F.when(F.col("kept").contains("category"), F.sum("orders")).otherwise(F.sum("firsts")).alias("order_count"),
                 F.count("customer").alias("customer_count"), F.sum("units").alias("units"),
                 money(F.sum("revenue").cast(REVENUE_SUM_TYPE)).alias("revenue"))
            .drop("kept"))
