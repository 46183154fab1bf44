"""Bundles of the four shop tables, raw or loaded."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ShopTables:
    """Customers, products, orders and order lines as DataFrames.

    The same bundle holds raw exports (order dates as text) or loaded tables
    (order dates parsed); functions state which one they expect.
    """

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "customers": self.customers,
            "products": self.products,
            "orders": self.orders,
            "order_items": self.order_items,
        }
