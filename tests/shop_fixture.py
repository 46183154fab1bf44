"""A small shop, built by the tests, that touches the edges of every rule.

All names, emails and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shoplens.schemas import RAW_CUSTOMERS, RAW_ORDER_ITEMS, RAW_ORDERS, RAW_PRODUCTS
from shoplens.tables import ShopTables


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


CUSTOMERS = [
    (1, "Ann Lee", "ann@shop.test", ts("2024-01-05 00:00:00"), "REGULAR"),
    (2, "Bo Kim", "bo.shop.test", ts("2024-01-20 00:00:00"), "PREMIUM"),
    (3, "Cy Fox", "cy@", ts("2024-02-01 00:00:00"), "VIP"),
    (4, "Di Roy", None, ts("2024-01-31 00:00:00"), "REGULAR"),
]

PRODUCTS = [
    (10, "  STEEL KETTLE   ", "Home", "Kitchen", Decimal("40.00")),
    (11, "cotton t-shirt", "Clothing", "Men", Decimal("5.00")),
    (12, "Desk Lamp", "Home", "Decor", Decimal("9.00")),
]

ORDERS = [
    (100, "1", "2024-01-10 12:00:00", "DELIVERED", "NORTH"),
    (101, "1", "11-03-2024", "SHIPPED", "NORTH"),
    (102, "2", "2024-01-31 23:59:59", "CANCELLED", "SOUTH"),
    (103, "", "2024-01-10 18:00:00", "PLACED", "NORTH"),
    (104, "3", "2025-01-15 08:00:00", "RETURNED", "SOUTH"),
    (105, "2", "2024-02-01 23:59:59", "PLACED", "SOUTH"),
]

ITEMS = [
    (1, 100, 10, 2, Decimal("5000.00"), Decimal("0.0")),
    (2, 101, 11, 1, Decimal("100.00"), Decimal("10.0")),
    (3, 102, 10, 1, Decimal("6000.00"), Decimal("50.0")),
    (4, 102, 11, 4, Decimal("500.00"), Decimal("0.0")),
    (5, 103, 12, 1, Decimal("200.00"), Decimal("0.0")),
    (6, 104, 12, -3, Decimal("200.00"), Decimal("0.0")),
    (7, 999, 10, 1, Decimal("50.00"), Decimal("0.0")),
    (8, 100, 12, 0, Decimal("999.99"), Decimal("10.0")),
]


def raw_shop(spark) -> ShopTables:
    return ShopTables(
        customers=spark.createDataFrame(CUSTOMERS, RAW_CUSTOMERS),
        products=spark.createDataFrame(PRODUCTS, RAW_PRODUCTS),
        orders=spark.createDataFrame(ORDERS, RAW_ORDERS),
        order_items=spark.createDataFrame(ITEMS, RAW_ORDER_ITEMS),
    )


def write_raw(spark, tables: ShopTables, folder: str) -> None:
    """Store raw tables as export files (``shop_<table>.parquet``) in ``folder``."""
    names = {"customers": "shop_customers", "products": "shop_products",
             "orders": "shop_orders", "order_items": "shop_order_items"}
    for name, df in tables.as_dict().items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{names[name]}.parquet")
