"""DuckDB statements of the final results of the streaming jobs (defaults), for tests."""

from __future__ import annotations

from shoplens.operators.analyses_sql import REGIONAL_RUNNING_REVENUE_SQL
from shoplens.operators.cleaning_sql import (CLEAN_RAW_SHOP_DATA_SQL, FUTURE_ORDERS_SQL,
                                             ORPHAN_ITEMS_SQL)
from shoplens.sqltext import blank_sql, date_fixed_sql, money_sql, on_loaded, order_date_sql

STREAM_CLEAN_ORDERS_SQL = f"""
WITH d AS (SELECT DISTINCT order_id, customer_id, order_date, status, region_code FROM shop_orders)
SELECT order_id, CASE WHEN {blank_sql('customer_id')} THEN 'UNKNOWN' ELSE customer_id END AS customer_id,
       {order_date_sql('order_date')} AS order_date, {date_fixed_sql('order_date')} AS date_fixed,
       status, region_code
FROM d
"""

STREAM_FUTURE_ORDER_ALERTS_SQL = FUTURE_ORDERS_SQL
STREAM_ORPHAN_ITEMS_SQL = ORPHAN_ITEMS_SQL

STREAM_QUALITY_COUNTS_SQL = f"""
SELECT * FROM ({CLEAN_RAW_SHOP_DATA_SQL}) q WHERE metric <> 'row_count'
"""

STREAM_REGIONAL_DAILY_REVENUE_SQL = f"""
SELECT region_code, order_date, daily_revenue FROM ({REGIONAL_RUNNING_REVENUE_SQL}) r
"""

STREAM_DAILY_SUMMARY_SQL = on_loaded(f"""
, ou AS (SELECT o.order_id, o.customer_id, CAST(o.order_date AS DATE) AS d,
                (SELECT sum(l.rev_u) FROM l_lines l WHERE l.order_id = o.order_id) AS u
         FROM l_orders o)
SELECT d AS order_day, count(*) AS total_orders, {money_sql('coalesce(sum(u), 0)')} AS total_revenue,
       count(DISTINCT customer_id) AS unique_customers
FROM ou GROUP BY d
""")

STREAM_HOURLY_ORDER_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT order_id, customer_id, order_date, status, region_code FROM shop_orders),
p AS (SELECT {order_date_sql('order_date')} AS ts FROM d)
SELECT date_trunc('hour', ts) AS window_start, count(*) AS order_count
FROM p WHERE ts IS NOT NULL AND ts <= TIMESTAMP '2026-07-01 00:00:00'
GROUP BY 1
"""
