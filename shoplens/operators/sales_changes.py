"""Why and when sales figures change: drivers of a period's revenue, and months restated by later batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import line_revenue, money, month_key
from shoplens.functions.money import REVENUE_SUM_TYPE
from shoplens.operators import loading as L
from shoplens.operators.reports import as_date, orders_within, previous_range
from shoplens.tables import ShopTables

#: The batch number that stands for "for good".
_ALWAYS = 2 ** 31 - 1


def revenue_change_drivers(t: ShopTables, start, end) -> DataFrame:
    """Change of revenue against the equally long range before, per category, in three parts.

    A product sold in both ranges (units above zero) has a volume effect, what more units bring at
    the earlier price, and a price effect, the rest.  All other changes are range effects: products
    that came, went or were only sent back.  The parts add up to the change before rounding.
    """
    start, end = as_date(start), as_date(end)
    before = previous_range(start, end)[0]
    now = F.col("order_date") >= F.lit(start).cast("timestamp_ntz")
    orders = orders_within(t, before, end).select("order_id", now.alias("now"))

    def total(value: Column, now: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("now") == now, value)), F.lit(0))

    sold = (t.order_items.select("order_id", "product_id", "quantity", line_revenue().alias("revenue")).join(orders, "order_id")
            .groupBy("product_id")
            .agg(*[total(F.col(c), w).cast(kind).alias(name) for c, w, kind, name in (
                ("quantity", True, "long", "units"), ("quantity", False, "long", "old_units"),
                ("revenue", True, REVENUE_SUM_TYPE, "revenue"), ("revenue", False, REVENUE_SUM_TYPE, "old_revenue"))]))
    change, both = (F.col("revenue") - F.col("old_revenue")).cast("double"), F.expr("units > 0 and old_units > 0")
    volume = F.when(both, (F.col("units") - F.col("old_units")) * F.col("old_revenue").cast("double") / F.col("old_units")).otherwise(0.0)
    return (sold.join(t.products.select("product_id", "category"), "product_id").withColumn("volume", volume)
            .groupBy("category")
            .agg(money(F.sum("old_revenue")).alias("previous_revenue"), money(F.sum("revenue")).alias("current_revenue"),
                 F.round(F.sum("volume"), 2).alias("volume_effect"),
                 F.round(F.sum(F.when(both, change - F.col("volume")).otherwise(0.0)), 2).alias("price_effect"),
                 F.round(F.sum(F.when(both, 0.0).otherwise(change)), 2).alias("range_effect")))


def _lifetimes(rows: DataFrame, key: str, contents: list[str]) -> DataFrame:
    """``since, until`` (batch numbers) of each row of ``key, batch_no, change_id`` that was the newest once."""
    newest = rows.groupBy(key, "batch_no").agg(F.max_by(F.struct("change_id", *contents), "change_id").alias("row")).select(key, "batch_no", "row.*")
    order = Window.partitionBy(key).orderBy("batch_no")
    earlier = F.max("change_id").over(order.rowsBetween(Window.unboundedPreceding, -1))
    counted = newest.withColumn("_earlier", earlier).filter("_earlier is null or change_id > _earlier")
    return counted.select(key, *contents, F.col("batch_no").alias("since"),
                          F.coalesce(F.lead("batch_no").over(order), F.lit(_ALWAYS)).alias("until"))


def monthly_restatements(raw: ShopTables, order_batches: DataFrame, item_batches: DataFrame) -> DataFrame:
    """Months whose order count or revenue a later batch changes, with the figures before and after.

    An order or line is its newest row among the batches so far, else the exported one; order rows
    that break a rule change nothing.  A line counts from the batch on in which its order exists.
    Every row that was the newest for a while adds its figures when it comes and takes them back
    when it goes, so no version of the tables is ever built.
    """
    first = lambda df: df.withColumns({"batch_no": F.lit(0), "change_id": F.lit(0).cast("long")})
    month = month_key("order_date").alias("month")
    changes = L.checked_orders(order_batches.withColumn("key_conflict", F.lit(False))).filter("rule is null")
    orders = (first(L.loaded_tables(raw).orders).select("order_id", "batch_no", "change_id", month)
              .unionByName(changes.select("order_id", "batch_no", "change_id", month)))
    line = ["order_id", line_revenue().alias("revenue")]
    exported = L.distinct_by_key(raw.order_items, "item_id").filter("not key_conflict")
    lines = first(exported).select("item_id", "batch_no", "change_id", *line).unionByName(
        item_batches.select("item_id", "batch_no", "change_id", *line))
    order_lives, line_lives = _lifetimes(orders, "order_id", ["month"]), _lifetimes(lines, "item_id", ["order_id", "revenue"])
    sold = (line_lives.join(order_lives.withColumnsRenamed({"since": "order_since", "until": "order_until"}), "order_id")
            .select("month", F.greatest("since", "order_since").alias("since"), F.least("until", "order_until").alias("until"), "revenue")
            .filter("since < until"))
    lives = (order_lives.select("month", "since", "until", F.lit(1).alias("orders"), F.lit(0).cast(REVENUE_SUM_TYPE).alias("revenue"))
             .unionByName(sold.select("month", "since", "until", F.lit(0).alias("orders"), F.col("revenue").cast(REVENUE_SUM_TYPE).alias("revenue"))))
    turns = F.array(F.struct(F.col("since").alias("batch_no"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("batch_no"), F.lit(-1).alias("sign")))
    deltas = (lives.withColumn("turn", F.explode(turns)).filter(F.col("turn.batch_no") < _ALWAYS)
              .groupBy("month", F.col("turn.batch_no").alias("batch_no"))
              .agg(F.sum(F.col("orders") * F.col("turn.sign")).alias("orders"),
                   F.sum((F.col("revenue") * F.col("turn.sign")).cast(REVENUE_SUM_TYPE)).cast(REVENUE_SUM_TYPE).alias("revenue")))
    so_far = Window.partitionBy("month").orderBy("batch_no").rowsBetween(Window.unboundedPreceding, 0)
    after = deltas.withColumns({"orders_after": F.sum("orders").over(so_far), "revenue_after": F.sum("revenue").over(so_far).cast(REVENUE_SUM_TYPE)})
    return after.filter("batch_no > 0 and (orders != 0 or revenue != 0)").select(
        "batch_no", "month", (F.col("orders_after") - F.col("orders")).alias("orders_before"), "orders_after",
        money(F.col("revenue_after") - F.col("revenue")).alias("revenue_before"), money("revenue_after").alias("revenue_after"))
