"""DuckDB statements of the combined category and month views, for tests."""

from __future__ import annotations

from shoplens.sqltext import money_sql, on_loaded, ratio_sql

CATEGORY_SCORECARD_SQL = on_loaded(f"""
, pc AS (SELECT category, count(*) AS product_count FROM l_products GROUP BY category)
, lc AS (SELECT p.category, sum(l.rev_u) AS u,
                sum(CASE WHEN l.quantity < 0 THEN -l.quantity ELSE 0 END) AS r, sum(abs(l.quantity)) AS t
         FROM l_lines l JOIN l_products p USING (product_id) GROUP BY p.category)
, nm AS (SELECT p.category, p.product_name, sum(l.rev_u) AS u
         FROM l_lines l JOIN l_products p USING (product_id) GROUP BY 1, 2)
, rk AS (SELECT category, product_name, dense_rank() OVER (PARTITION BY category ORDER BY u DESC) AS r FROM nm)
, top AS (SELECT category, min(product_name) AS top_product_name FROM rk WHERE r = 1 GROUP BY category)
SELECT pc.category, pc.product_count, {money_sql('lc.u')} AS total_revenue,
       CAST(lc.r AS BIGINT) AS returned_items, CAST(lc.t AS BIGINT) AS total_items,
       {ratio_sql('lc.r', 'lc.t', 4)} AS return_rate, top.top_product_name
FROM pc LEFT JOIN lc USING (category) LEFT JOIN top USING (category)
""")

MONTHLY_KPIS_SQL = on_loaded(f"""
, ou AS (SELECT o.order_id, o.customer_id, strftime(o.order_date, '%Y-%m') AS month,
                year(o.order_date) AS y, month(o.order_date) AS m,
                (SELECT sum(l.rev_u) FROM l_lines l WHERE l.order_id = o.order_id) AS u
         FROM l_orders o)
, mr AS (SELECT y, m, sum(u) AS u FROM ou WHERE u IS NOT NULL GROUP BY 1, 2)
, yoy AS (SELECT c.y, c.m, {ratio_sql('(c.u - p.u) * 100', 'p.u', 2)} AS g
          FROM mr c LEFT JOIN mr p ON p.y = c.y - 1 AND p.m = c.m)
SELECT month, count(*) AS order_count, {money_sql('coalesce(sum(u), 0)')} AS revenue,
       count(DISTINCT customer_id) AS unique_customers, any_value(yoy.g) AS yoy_growth_percent
FROM ou LEFT JOIN yoy USING (y, m)
GROUP BY month
""")
