"""DuckDB statement of the product clusters (default k = 3), for tests."""

from __future__ import annotations

from shoplens.sqltext import on_loaded

PRODUCT_AFFINITY_CLUSTERS_SQL = on_loaded("""
, b AS (SELECT DISTINCT l.order_id, l.product_id FROM l_items l JOIN l_products p USING (product_id))
, links AS (SELECT x.product_id AS a, y.product_id AS b FROM b x JOIN b y
            ON x.order_id = y.order_id AND x.product_id < y.product_id
            GROUP BY 1, 2 HAVING count(*) >= 3)
, und AS (SELECT a, b FROM links UNION SELECT b, a FROM links)
, reach AS (SELECT DISTINCT a AS node, b AS other FROM und)
, cc AS (SELECT node, least(node, min(other)) AS cluster_id FROM (
           WITH RECURSIVE r(node, other) AS (
             SELECT node, other FROM reach
             UNION SELECT r.node, u.b FROM r JOIN und u ON u.a = r.other)
           SELECT * FROM r) GROUP BY node)
SELECT node AS product_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM cc
""")
