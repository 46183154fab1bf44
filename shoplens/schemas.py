"""Fixed schemas of the raw shop exports and of the loaded tables."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("registration_date", T.TimestampNTZType()),
    T.StructField("customer_type", T.StringType()),
])

RAW_PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("cost_price", T.DecimalType(12, 2)),
])

RAW_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("region_code", T.StringType()),
])

RAW_ORDER_ITEMS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(12, 2)),
    T.StructField("discount_percent", T.DecimalType(4, 1)),
])

RAW_ORDER_BATCHES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("batch_no", T.IntegerType()),
    *RAW_ORDERS.fields,
])

RAW_ORDER_ITEM_BATCHES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("batch_no", T.IntegerType()),
    *RAW_ORDER_ITEMS.fields,
])

RAW_REPORT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("report_type", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

RAW_SALES_LEDGER = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("sold_at", T.TimestampNTZType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(12, 2)),
    T.StructField("discount_percent", T.DecimalType(4, 1)),
])

RAW_CLUB_PURCHASES = T.StructType([
    T.StructField("purchase_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("bought_at", T.TimestampNTZType()),
])

#: Loaded orders carry a parsed timestamp instead of the raw text.
LOADED_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("region_code", T.StringType()),
])

LOADED_CUSTOMERS = RAW_CUSTOMERS
LOADED_PRODUCTS = RAW_PRODUCTS
LOADED_ORDER_ITEMS = RAW_ORDER_ITEMS

#: Raw table name -> (file stem, schema).
RAW_TABLES = {
    "customers": ("shop_customers", RAW_CUSTOMERS),
    "products": ("shop_products", RAW_PRODUCTS),
    "orders": ("shop_orders", RAW_ORDERS),
    "order_items": ("shop_order_items", RAW_ORDER_ITEMS),
}

#: Loaded table name -> schema, in load order.
LOADED_TABLES = {
    "customers": LOADED_CUSTOMERS,
    "products": LOADED_PRODUCTS,
    "orders": LOADED_ORDERS,
    "order_items": LOADED_ORDER_ITEMS,
}

#: Each table's key column (its first column).
TABLE_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "order_items": "item_id",
}

# Allowed values declared by the shop's table rules.
ORDER_STATUSES = ("PLACED", "SHIPPED", "DELIVERED", "CANCELLED", "RETURNED")
CUSTOMER_TYPES = ("REGULAR", "PREMIUM", "VIP")

#: Text that stands for a missing order customer.
UNKNOWN_CUSTOMER = "UNKNOWN"

#: The moment the shop treats as "now" unless a job is told otherwise.
DEFAULT_AS_OF = "2026-07-01 00:00:00"
