"""DuckDB statements of the cleaning, check and load jobs (default parameters), for tests."""

from __future__ import annotations

from shoplens.sqltext import (LOADED_TABLES_SQL, STATUSES_SQL, TYPES_SQL, blank_sql,
                              clean_name_sql, date_fixed_sql, order_date_sql,
                              revenue_units_sql)

_EMAIL_VALID = ("(email IS NOT NULL AND position('@' IN email) > 1 "
                "AND length(substr(email, position('@' IN email) + 1)) > 0 "
                "AND position('.' IN substr(email, position('@' IN email) + 1)) > 0)")

NORMALIZE_ORDER_DATES_SQL = f"""
SELECT order_id, order_date AS raw_order_date, {order_date_sql('order_date')} AS order_date,
       {date_fixed_sql('order_date')} AS date_fixed
FROM shop_orders
"""

FILL_MISSING_CUSTOMERS_SQL = f"""
SELECT order_id, CASE WHEN {blank_sql('customer_id')} THEN 'UNKNOWN' ELSE customer_id END AS customer_id,
       {blank_sql('customer_id')} AS customer_filled
FROM shop_orders
"""

NORMALIZE_PRODUCT_NAMES_SQL = f"""
SELECT product_id, {clean_name_sql('product_name')} AS product_name,
       coalesce({clean_name_sql('product_name')} <> product_name, false) AS name_changed
FROM shop_products
"""

INVALID_EMAILS_SQL = f"""
SELECT customer_id, email FROM shop_customers WHERE NOT {_EMAIL_VALID}
"""

ORPHAN_ITEMS_SQL = """
SELECT * FROM shop_order_items WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
"""

DROP_ORPHAN_ITEMS_SQL = """
SELECT * FROM shop_order_items WHERE order_id IN (SELECT order_id FROM shop_orders)
"""

FLAG_EXCESS_DISCOUNTS_SQL = """
SELECT * FROM shop_order_items WHERE discount_percent > 100
"""

CLIP_EXCESS_DISCOUNTS_SQL = """
SELECT item_id, order_id, product_id, quantity, unit_price,
       CASE WHEN discount_percent > 100 THEN CAST(100.0 AS DECIMAL(4,1)) ELSE discount_percent END AS discount_percent,
       discount_percent > 100 AS discount_clipped
FROM shop_order_items
"""

FUTURE_ORDERS_SQL = f"""
SELECT order_id, customer_id, {order_date_sql('order_date')} AS order_date, status, region_code
FROM shop_orders
WHERE {order_date_sql('order_date')} > TIMESTAMP '2026-07-01 00:00:00'
"""

EDGE_CASE_CHECKS_SQL = f"""
SELECT 'orphan_items' AS "check", count(*) AS offending_rows FROM shop_order_items
 WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
UNION ALL SELECT 'discount_above_100', count(*) FROM shop_order_items WHERE discount_percent > 100
UNION ALL SELECT 'zero_quantity_revenue', count(*) FROM shop_order_items
 WHERE quantity = 0 AND {revenue_units_sql()} <> 0
UNION ALL SELECT 'future_orders', count(*) FROM shop_orders
 WHERE {order_date_sql('order_date')} > TIMESTAMP '2026-07-01 00:00:00'
"""

CONSTRAINT_VIOLATIONS_SQL = f"""
WITH o AS (SELECT order_id, {order_date_sql('order_date')} AS order_date, status, region_code FROM shop_orders),
p AS (SELECT product_id, {clean_name_sql('product_name')} AS product_name, category, subcategory, cost_price
      FROM shop_products),
v AS (
  SELECT 'customers' AS table_name, 'duplicate_key' AS rule, 'customer_id' AS column_name, customer_id AS row_key
    FROM shop_customers GROUP BY customer_id HAVING count(*) > 1
  UNION ALL SELECT 'products', 'duplicate_key', 'product_id', product_id FROM shop_products GROUP BY product_id HAVING count(*) > 1
  UNION ALL SELECT 'orders', 'duplicate_key', 'order_id', order_id FROM shop_orders GROUP BY order_id HAVING count(*) > 1
  UNION ALL SELECT 'order_items', 'duplicate_key', 'item_id', item_id FROM shop_order_items GROUP BY item_id HAVING count(*) > 1
  UNION ALL SELECT 'customers', 'not_null', 'customer_name', customer_id FROM shop_customers WHERE customer_name IS NULL
  UNION ALL SELECT 'customers', 'not_null', 'registration_date', customer_id FROM shop_customers WHERE registration_date IS NULL
  UNION ALL SELECT 'customers', 'not_null', 'customer_type', customer_id FROM shop_customers WHERE customer_type IS NULL
  UNION ALL SELECT 'customers', 'allowed_values', 'customer_type', customer_id FROM shop_customers
            WHERE customer_type IS NOT NULL AND customer_type NOT IN {TYPES_SQL}
  UNION ALL SELECT 'products', 'not_null', 'product_id', product_id FROM p WHERE product_id IS NULL
  UNION ALL SELECT 'products', 'not_null', 'product_name', product_id FROM p WHERE product_name IS NULL
  UNION ALL SELECT 'products', 'not_null', 'category', product_id FROM p WHERE category IS NULL
  UNION ALL SELECT 'products', 'not_null', 'subcategory', product_id FROM p WHERE subcategory IS NULL
  UNION ALL SELECT 'products', 'not_null', 'cost_price', product_id FROM p WHERE cost_price IS NULL
  UNION ALL SELECT 'orders', 'not_null', 'order_date', order_id FROM o WHERE order_date IS NULL
  UNION ALL SELECT 'orders', 'not_null', 'status', order_id FROM o WHERE status IS NULL
  UNION ALL SELECT 'orders', 'not_null', 'region_code', order_id FROM o WHERE region_code IS NULL
  UNION ALL SELECT 'orders', 'allowed_values', 'status', order_id FROM o
            WHERE status IS NOT NULL AND status NOT IN {STATUSES_SQL}
  UNION ALL SELECT 'order_items', 'not_null', 'item_id', item_id FROM shop_order_items WHERE item_id IS NULL
  UNION ALL SELECT 'order_items', 'not_null', 'order_id', item_id FROM shop_order_items WHERE order_id IS NULL
  UNION ALL SELECT 'order_items', 'not_null', 'product_id', item_id FROM shop_order_items WHERE product_id IS NULL
  UNION ALL SELECT 'order_items', 'not_null', 'quantity', item_id FROM shop_order_items WHERE quantity IS NULL
  UNION ALL SELECT 'order_items', 'not_null', 'unit_price', item_id FROM shop_order_items WHERE unit_price IS NULL
  UNION ALL SELECT 'order_items', 'not_null', 'discount_percent', item_id FROM shop_order_items WHERE discount_percent IS NULL
  UNION ALL SELECT 'order_items', 'foreign_key', 'order_id', item_id FROM shop_order_items i
            WHERE NOT EXISTS (SELECT 1 FROM shop_orders o2 WHERE o2.order_id = i.order_id)
  UNION ALL SELECT 'order_items', 'foreign_key', 'product_id', item_id FROM shop_order_items i
            WHERE NOT EXISTS (SELECT 1 FROM shop_products p2 WHERE p2.product_id = i.product_id))
SELECT DISTINCT table_name, rule, column_name, row_key FROM v
"""

LOAD_QUARANTINE_SQL = LOADED_TABLES_SQL + """
SELECT DISTINCT 'orders' AS table_name, order_id AS row_key, rule FROM o_ruled WHERE rule IS NOT NULL
UNION ALL SELECT DISTINCT 'customers', customer_id, rule FROM c_ruled WHERE rule IS NOT NULL
UNION ALL SELECT DISTINCT 'products', product_id, rule FROM p_ruled WHERE rule IS NOT NULL
UNION ALL SELECT DISTINCT 'order_items', item_id, rule FROM i_ruled WHERE rule IS NOT NULL
"""

TABLE_ROW_COUNTS_SQL = LOADED_TABLES_SQL + """
SELECT 'customers' AS table_name, count(*) AS row_count FROM l_customers
UNION ALL SELECT 'products', count(*) FROM l_products
UNION ALL SELECT 'orders', count(*) FROM l_orders
UNION ALL SELECT 'order_items', count(*) FROM l_items
"""

LOAD_SHOP_TABLES_SQL = TABLE_ROW_COUNTS_SQL

DEDUPLICATE_RAW_ORDERS_SQL = """
WITH d AS (SELECT DISTINCT order_id, customer_id, order_date, status, region_code FROM shop_orders)
SELECT * FROM d WHERE order_id IN (SELECT order_id FROM d GROUP BY order_id HAVING count(*) = 1)
"""

CLEAN_RAW_SHOP_DATA_SQL = f"""
SELECT 'orders' AS table_name, 'dates_fixed' AS metric, count(*) FILTER (WHERE {date_fixed_sql('order_date')}) AS value FROM shop_orders
UNION ALL SELECT 'orders', 'dates_unparseable', count(*) FILTER (WHERE {order_date_sql('order_date')} IS NULL) FROM shop_orders
UNION ALL SELECT 'orders', 'customers_filled', count(*) FILTER (WHERE {blank_sql('customer_id')}) FROM shop_orders
UNION ALL SELECT 'products', 'names_changed', count(*) FILTER (WHERE {clean_name_sql('product_name')} <> product_name) FROM shop_products
UNION ALL SELECT 'customers', 'invalid_emails', count(*) FILTER (WHERE NOT {_EMAIL_VALID}) FROM shop_customers
UNION ALL SELECT 'order_items', 'orphans_dropped', count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders)) FROM shop_order_items
UNION ALL SELECT 'customers', 'row_count', count(*) FROM shop_customers
UNION ALL SELECT 'products', 'row_count', count(*) FROM shop_products
UNION ALL SELECT 'orders', 'row_count', count(*) FROM shop_orders
UNION ALL SELECT 'order_items', 'row_count', count(*) FILTER (WHERE order_id IN (SELECT order_id FROM shop_orders)) FROM shop_order_items
"""
