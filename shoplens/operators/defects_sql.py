"""DuckDB statements of the defect injectors and exact heavy hitters (defaults), for tests."""

from __future__ import annotations

from shoplens.sqltext import on_loaded, year_first_sql

CORRUPT_EMAILS_SQL = """
SELECT customer_id, customer_name,
       CASE WHEN customer_id % 300 < 4 THEN replace(email, '@', '')
            WHEN customer_id % 300 < 6 AND position('@' IN email) > 0 THEN split_part(email, '@', 1) || '@'
            ELSE email END AS email,
       registration_date, customer_type
FROM shop_customers
"""

CORRUPT_PRODUCT_NAMES_SQL = """
SELECT product_id,
       CASE WHEN product_id % 20 <= 1 THEN '  ' || upper(product_name) || '   '
            WHEN product_id % 20 = 2 THEN '  ' || lower(product_name) || '   '
            WHEN product_id % 20 = 3 THEN lower(product_name)
            ELSE product_name END AS product_name,
       category, subcategory, cost_price
FROM shop_products
"""

CORRUPT_ORDERS_SQL = f"""
SELECT order_id,
       CASE WHEN order_id % 20 = 0 THEN NULL ELSE customer_id END AS customer_id,
       CASE WHEN order_id % 25 IN (1, 2) AND {year_first_sql('order_date')} IS NOT NULL
            THEN strftime({year_first_sql('order_date')}, '%d-%m-%Y') ELSE order_date END AS order_date,
       status, region_code
FROM shop_orders
"""

CORRUPT_ORDER_ITEMS_SQL = """
SELECT item_id,
       CASE WHEN item_id % 331 = 0 THEN order_id + 1000000000000000 ELSE order_id END AS order_id,
       product_id,
       CASE WHEN item_id % 100 < 3 THEN -abs(quantity) ELSE quantity END AS quantity,
       unit_price, discount_percent
FROM shop_order_items
"""

APPROX_PRODUCT_HEAVY_HITTERS_SQL = on_loaded("""
, pu AS (SELECT product_id, sum(quantity) AS units FROM l_items WHERE quantity > 0 GROUP BY product_id)
SELECT product_id, CAST(units AS DOUBLE) AS est_units FROM pu
WHERE units >= (SELECT sum(units) FROM pu) * 0.01
""")
