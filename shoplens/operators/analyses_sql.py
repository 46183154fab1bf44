"""DuckDB statements of what each analysis returns (default parameters), for tests."""

from __future__ import annotations

from shoplens.sqltext import money_sql, on_loaded, ratio_sql

_CUSTOMER_VALUE = """
, cv AS (SELECT o.customer_id, sum(l.rev_u) AS v
         FROM l_orders o JOIN l_lines l USING (order_id)
         WHERE o.customer_id <> 'UNKNOWN' GROUP BY o.customer_id)
"""

LINE_REVENUE_SQL = on_loaded("""
SELECT item_id, order_id, product_id, quantity, unit_price, discount_percent,
       CAST(rev_u AS DOUBLE) / 100000 AS revenue
FROM l_lines
""")

REVENUE_BY_CATEGORY_SQL = on_loaded(f"""
SELECT p.category, {money_sql('sum(l.rev_u)')} AS total_revenue
FROM l_lines l JOIN l_products p USING (product_id)
GROUP BY p.category
""")

TOP_CUSTOMERS_SQL = on_loaded(_CUSTOMER_VALUE + f"""
SELECT CAST(row_number() OVER (ORDER BY v DESC, customer_id) AS INTEGER) AS rank,
       customer_id, {money_sql('v')} AS total_order_value
FROM cv ORDER BY v DESC, customer_id LIMIT 10
""")

MONTHLY_ORDER_COUNTS_SQL = on_loaded("""
SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS order_count
FROM l_orders WHERE order_date >= TIMESTAMP '2025-07-01 00:00:00'
GROUP BY 1
""")

CATEGORY_RETURN_RATE_SQL = on_loaded(f"""
, c AS (SELECT p.category,
               sum(CASE WHEN l.quantity < 0 THEN -l.quantity ELSE 0 END) AS r,
               sum(abs(l.quantity)) AS t
        FROM l_lines l JOIN l_products p USING (product_id) GROUP BY p.category)
SELECT category, CAST(r AS BIGINT) AS returned_items, CAST(t AS BIGINT) AS total_items,
       {ratio_sql('r', 't', 4)} AS return_rate
FROM c
""")

REGIONAL_RUNNING_REVENUE_SQL = on_loaded(f"""
, d AS (SELECT o.region_code, CAST(o.order_date AS DATE) AS order_date, sum(l.rev_u) AS u
        FROM l_orders o JOIN l_lines l USING (order_id) GROUP BY 1, 2)
SELECT region_code, order_date, {money_sql('u')} AS daily_revenue,
       {money_sql('sum(u) OVER (PARTITION BY region_code ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)')} AS running_total
FROM d
""")

PRODUCT_RANK_IN_CATEGORY_SQL = on_loaded(f"""
, pr AS (SELECT p.category, p.product_name, sum(l.rev_u) AS u
         FROM l_lines l JOIN l_products p USING (product_id) GROUP BY 1, 2)
SELECT category, product_name, {money_sql('u')} AS total_revenue,
       CAST(dense_rank() OVER (PARTITION BY category ORDER BY u DESC) AS INTEGER) AS rank_in_category
FROM pr
""")

CUSTOMER_VALUE_QUARTILES_SQL = on_loaded(_CUSTOMER_VALUE + f"""
, t AS (SELECT customer_id, v, ntile(4) OVER (ORDER BY v DESC, customer_id) AS q FROM cv)
SELECT customer_id, {money_sql('v')} AS total_value, CAST(q AS INTEGER) AS quartile,
       CASE q WHEN 1 THEN 'Platinum' WHEN 2 THEN 'Gold' WHEN 3 THEN 'Silver' ELSE 'Bronze' END AS quartile_label
FROM t
""")

CUMULATIVE_CUSTOMER_REVENUE_SQL = on_loaded(_CUSTOMER_VALUE + f"""
, c AS (SELECT customer_id, v,
               sum(v) OVER (ORDER BY v DESC, customer_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
               sum(v) OVER () AS total
        FROM cv)
SELECT customer_id, {money_sql('v')} AS revenue, {money_sql('cum')} AS cumulative_revenue,
       {ratio_sql('cum * 100', 'total', 2)} AS cumulative_percent
FROM c
""")
