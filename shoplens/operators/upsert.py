"""Merge a newly arrived batch of raw orders and lines into loaded tables.

Only the rows that a batch changes are returned, so stored tables can keep what they have and
add them.  Lines whose order is still missing or set aside wait for a later batch.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators import loading as L
from shoplens.schemas import LOADED_TABLES
from shoplens.tables import ShopTables

ORDER_COLUMNS = LOADED_TABLES["orders"].fieldNames()
LINE_COLUMNS = LOADED_TABLES["order_items"].fieldNames()


class OrderChanges(NamedTuple):
    """New and changed rows of a batch, rows set aside, and lines that still lack their order.

    All but the rows set aside carry the ``change_id`` they came with.
    """

    orders: DataFrame
    order_items: DataFrame
    quarantine: DataFrame
    waiting: DataFrame


def unplaced_lines(raw_items: DataFrame, loaded_items: DataFrame) -> DataFrame:
    """Raw lines that the load could not place, because their order was missing or set aside."""
    return (L.distinct_by_key(raw_items.select(*LINE_COLUMNS), "item_id").filter(~F.col("key_conflict"))
            .select(*LINE_COLUMNS).join(loaded_items.select("item_id"), "item_id", "left_anti"))


def merge_order_batch(loaded_orders: DataFrame, batch_orders: DataFrame, batch_items: DataFrame,
                      waiting: DataFrame) -> OrderChanges:
    """What a raw batch changes in the loaded tables.

    Rows of a batch carry a ``change_id``; the newest counts.  An order whose newest change
    breaks a rule takes the newest one that does not, or stays as it is stored.  ``waiting``
    holds the lines that earlier batches could not place; they are tried again.
    """
    checked = L.checked_orders(batch_orders.withColumn("key_conflict", F.lit(False)))
    newest = (checked.groupBy("order_id")
              .agg(F.max_by(F.struct(*[c for c in ORDER_COLUMNS if c != "order_id"], "rule", "change_id"),
                            F.struct(F.col("rule").isNull(), "change_id")).alias("row"))
              .select("order_id", "row.*"))
    new_orders = newest.filter("rule is null").select(*ORDER_COLUMNS, "change_id")
    broken = (checked.filter("rule is not null")
              .select(F.lit("orders").alias("table_name"), F.col("order_id").alias("row_key"), "rule").distinct())

    lines = (batch_items.select("change_id", *LINE_COLUMNS, F.lit(1).alias("new"))
             .unionByName(waiting.select("change_id", *LINE_COLUMNS, F.lit(0).alias("new")))
             .groupBy("item_id")
             .agg(F.max_by(F.struct(*[c for c in LINE_COLUMNS if c != "item_id"], "change_id"), F.struct("change_id", "new")).alias("row"))
             .select("item_id", "row.*"))
    # Only the orders that these lines name are looked up among the stored ones.
    stored = loaded_orders.select("order_id").join(lines.select("order_id").distinct(), "order_id", "left_semi")
    placed = stored.unionByName(new_orders.select("order_id")).distinct()
    return OrderChanges(new_orders, lines.join(placed, "order_id", "left_semi").select(*LINE_COLUMNS, "change_id"), broken,
                        lines.join(placed, "order_id", "left_anti").select(*LINE_COLUMNS, "change_id"))


def newest_changes(changes: DataFrame, key: str) -> DataFrame:
    """The newest of each row's ``changes``: the highest ``change_id``, whichever ``version`` it arrived in."""
    others = [c for c in changes.columns if c != key]
    return (changes.groupBy(key).agg(F.max_by(F.struct(*others), F.struct("change_id", "version")).alias("row"))
            .select(key, "row.*").select(*changes.columns))


def with_changes(base: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``base`` with each changed row in its newest form; ``changes`` also has ``change_id, version``."""
    newest = newest_changes(changes, key).select(*base.columns)
    return base.join(newest.select(key), key, "left_anti").select(*base.columns).unionByName(newest)
