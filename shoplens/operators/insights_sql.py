"""DuckDB statements of the further sales views (defaults), for tests."""

from __future__ import annotations

from shoplens.sqltext import money_sql, on_loaded, ratio_sql

RFM_SCORES_SQL = on_loaded(f"""
, b AS (SELECT o.customer_id, max(o.order_date) AS last_order, count(*) AS frequency, sum(u.u) AS monetary
        FROM l_orders o JOIN (SELECT order_id, sum(rev_u) AS u FROM l_lines GROUP BY order_id) u USING (order_id)
        WHERE o.customer_id <> 'UNKNOWN' AND o.order_date < TIMESTAMP '2026-07-01 00:00:00'
        GROUP BY o.customer_id)
, s AS (SELECT customer_id, frequency, monetary,
               CAST(floor(date_diff('second', last_order, TIMESTAMP '2026-07-01 00:00:00') / 86400) AS BIGINT) AS recency_days
        FROM b)
, q AS (SELECT *, 6 - ntile(5) OVER (ORDER BY recency_days, customer_id) AS r_score,
               6 - ntile(5) OVER (ORDER BY frequency DESC, customer_id) AS f_score,
               6 - ntile(5) OVER (ORDER BY monetary DESC, customer_id) AS m_score FROM s)
SELECT customer_id, recency_days, CAST(frequency AS BIGINT) AS frequency, {money_sql('monetary')} AS monetary,
       CAST(r_score AS INTEGER) AS r_score, CAST(f_score AS INTEGER) AS f_score, CAST(m_score AS INTEGER) AS m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code
FROM q
""")

DISCOUNT_IMPACT_BY_CATEGORY_SQL = on_loaded(f"""
, c AS (SELECT p.category, sum(CAST(l.quantity AS HUGEINT) * CAST(l.unit_price * 100 AS HUGEINT) * 1000) AS g,
               sum(l.rev_u) AS n
        FROM l_lines l JOIN l_products p USING (product_id) GROUP BY p.category)
SELECT category, {money_sql('g')} AS gross_revenue, {money_sql('g - n')} AS discount_given,
       {money_sql('n')} AS net_revenue, {ratio_sql('(g - n) * 100', 'g', 2)} AS discount_share_percent
FROM c
""")

ORDER_STATUS_BY_MONTH_SQL = on_loaded(f"""
, c AS (SELECT strftime(order_date, '%Y-%m') AS order_month, status, count(*) AS order_count
        FROM l_orders GROUP BY 1, 2)
SELECT order_month, status, order_count,
       {ratio_sql('order_count * 100', 'sum(order_count) OVER (PARTITION BY order_month)', 2)} AS share_percent
FROM c
""")

BASKET_SIZE_DISTRIBUTION_SQL = on_loaded(f"""
, s AS (SELECT strftime(o.order_date, '%Y-%m') AS order_month, CAST(count(*) AS INTEGER) AS basket_lines
        FROM l_orders o JOIN l_items l USING (order_id) GROUP BY o.order_id, 1)
, c AS (SELECT order_month, basket_lines, count(*) AS order_count FROM s GROUP BY 1, 2)
SELECT order_month, basket_lines, order_count,
       {ratio_sql('order_count * 100', 'sum(order_count) OVER (PARTITION BY order_month)', 2)} AS share_percent
FROM c
""")

PRODUCT_MARGINS_SQL = on_loaded(f"""
, s AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS n, CAST(sum(rev_u) AS HUGEINT) AS r FROM l_lines GROUP BY product_id)
, c AS (SELECT p.product_id, product_name, category, n, r, CAST(n AS HUGEINT) * CAST(cost_price * 100 AS HUGEINT) * 1000 AS c
        FROM s JOIN l_products p USING (product_id))
SELECT product_id, product_name, category, n, {money_sql('r')}, {money_sql('c')}, {money_sql('(r - c)')},
       CASE WHEN r > 0 THEN {ratio_sql('((r - c) * 100)', 'r', 2)} END
FROM c
""")

REPEAT_PURCHASE_RATE_SQL = on_loaded(f"""
, k AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS place,
               first_value(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS first
        FROM l_orders WHERE customer_id <> 'UNKNOWN')
, g AS (SELECT customer_id, first, min(order_date - first) FILTER (WHERE place > 1) AS gap FROM k GROUP BY customer_id, first)
, m AS (SELECT strftime(first, '%Y-%m') AS month, count(*) AS n, count(*) FILTER (WHERE gap <= INTERVAL 30 DAY) AS a,
               count(*) FILTER (WHERE gap <= INTERVAL 60 DAY) AS b, count(*) FILTER (WHERE gap <= INTERVAL 90 DAY) AS c
        FROM g GROUP BY month)
SELECT month, n, {ratio_sql('(a * 100)', 'n', 2)}, {ratio_sql('(b * 100)', 'n', 2)}, {ratio_sql('(c * 100)', 'n', 2)} FROM m
""")

SQL_OVER_LOADED_TABLES_SQL = on_loaded(f"""
, r AS (SELECT order_id, sum(rev_u) AS u FROM l_lines GROUP BY order_id)
, g AS (SELECT customer_type, region_code, count(*) AS n, count(DISTINCT o.customer_id) AS c,
               CAST(coalesce(sum(u), 0) AS HUGEINT) AS u
        FROM l_orders o JOIN l_customers c ON CAST(c.customer_id AS VARCHAR) = o.customer_id LEFT JOIN r USING (order_id)
        GROUP BY customer_type, region_code)
SELECT customer_type, region_code, n, c, {money_sql('u')} FROM g
""")

SALES_CUBE_SQL = on_loaded(f"""
, f AS (SELECT strftime(o.order_date, '%Y-%m') AS month, o.region_code, p.category, l.order_id, l.quantity, l.rev_u,
               CASE WHEN o.customer_id <> 'UNKNOWN' THEN o.customer_id END AS customer_id
        FROM l_lines l JOIN l_orders o USING (order_id) JOIN l_products p USING (product_id))
, g AS (SELECT month, region_code, category, count(DISTINCT order_id) AS n, count(DISTINCT customer_id) AS c,
               CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(rev_u) AS HUGEINT) AS u
        FROM f GROUP BY CUBE (month, region_code, category))
SELECT month, region_code, category, n, c, units, {money_sql('u')} FROM g
""")

REVENUE_CHANGE_DRIVERS_SQL = on_loaded(f"""
, f AS (SELECT p.category, l.product_id, o.order_date >= TIMESTAMP '2025-03-01' AS now, l.quantity, l.rev_u
        FROM l_lines l JOIN l_orders o USING (order_id) JOIN l_products p USING (product_id)
        WHERE o.order_date >= TIMESTAMP '2025-01-29' AND o.order_date < TIMESTAMP '2025-04-01')
, g AS (SELECT category, product_id, CAST(coalesce(sum(quantity) FILTER (WHERE now), 0) AS HUGEINT) AS q1,
               CAST(coalesce(sum(quantity) FILTER (WHERE NOT now), 0) AS HUGEINT) AS q0,
               CAST(coalesce(sum(rev_u) FILTER (WHERE now), 0) AS HUGEINT) AS r1,
               CAST(coalesce(sum(rev_u) FILTER (WHERE NOT now), 0) AS HUGEINT) AS r0
        FROM f GROUP BY ALL)
, e AS (SELECT *, q1 > 0 AND q0 > 0 AS lasting, r0 / 100000.0 AS old, r1 / 100000.0 AS new FROM g)
SELECT category, {money_sql('sum(r0)')}, {money_sql('sum(r1)')},
       round(sum(CASE WHEN lasting THEN old / q0 * (q1 - q0) ELSE 0 END), 2),
       round(sum(CASE WHEN lasting THEN q1 * (new / q1 - old / q0) ELSE 0 END), 2),
       round(sum(CASE WHEN lasting THEN 0 ELSE new - old END), 2)
FROM e GROUP BY category
""")
