"""DuckDB statement of the order history, for tests."""

from __future__ import annotations

ORDER_VERSION_HISTORY_SQL = """
WITH first AS (SELECT DISTINCT order_id, customer_id, order_date, status, region_code FROM shop_orders),
r AS (SELECT order_id, CAST(0 AS BIGINT) AS change_id, 0 AS batch_no, customer_id, order_date, status, region_code
      FROM first WHERE order_id IN (SELECT order_id FROM first GROUP BY order_id HAVING count(*) = 1)
      UNION ALL
      SELECT DISTINCT order_id, change_id, batch_no, customer_id, order_date, status, region_code FROM shop_order_batches),
texts AS (SELECT *, row(customer_id, order_date, status, region_code)::VARCHAR AS content FROM r),
v AS (SELECT * FROM texts
      QUALIFY lag(content) OVER (PARTITION BY order_id ORDER BY change_id) IS DISTINCT FROM content)
SELECT order_id, CAST(row_number() OVER w AS INTEGER), change_id, batch_no, customer_id, order_date, status, region_code,
       lead(change_id) OVER w, lead(change_id) OVER w IS NULL
FROM v WINDOW w AS (PARTITION BY order_id ORDER BY change_id)
"""
