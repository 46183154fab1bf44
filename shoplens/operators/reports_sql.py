"""DuckDB statements of the period reports (default parameters), for tests."""

from __future__ import annotations

import datetime as dt

from shoplens.sqltext import money_sql, on_loaded, ratio_sql, strip_sql, typed_date_sql

_ORDER_UNITS = """
, ou AS (SELECT o.order_id, o.customer_id, o.order_date, CAST(o.order_date AS DATE) AS d,
                (SELECT sum(l.rev_u) FROM l_lines l WHERE l.order_id = o.order_id) AS u
         FROM l_orders o)
"""


def _summary(name: str, start: dt.date, end: dt.date) -> str:
    nxt = end + dt.timedelta(days=1)
    return (f", {name} AS (SELECT count(*) AS n, coalesce(sum(u), 0) AS u, count(DISTINCT customer_id) AS c "
            f"FROM ou WHERE order_date >= TIMESTAMP '{start} 00:00:00' AND order_date < TIMESTAMP '{nxt} 00:00:00')\n")


def _pct(cur: str, prev: str) -> str:
    return ratio_sql(f"(({cur}) - ({prev})) * 100", prev, 2)


_S, _E = dt.date(2025, 3, 1), dt.date(2025, 3, 31)
_PS, _PE = dt.date(2025, 1, 29), dt.date(2025, 2, 28)

PERIOD_SUMMARY_SQL = on_loaded(_ORDER_UNITS + _summary("cur", _S, _E) + f"""
SELECT n AS total_orders, {money_sql('u')} AS total_revenue, c AS unique_customers FROM cur
""")

_TOP = f"""
, pr AS (SELECT l.product_id, p.product_name, sum(l.rev_u) AS u
         FROM l_lines l JOIN l_orders o USING (order_id) JOIN l_products p USING (product_id)
         WHERE o.order_date >= TIMESTAMP '{_S} 00:00:00' AND o.order_date < TIMESTAMP '{_E + dt.timedelta(days=1)} 00:00:00'
         GROUP BY 1, 2)
, top AS (SELECT CAST(row_number() OVER (ORDER BY u DESC, product_id) AS INTEGER) AS rank,
                 product_id, product_name, u FROM pr ORDER BY u DESC, product_id LIMIT 3)
"""

PERIOD_TOP_PRODUCTS_SQL = on_loaded(_TOP + f"""
SELECT rank, product_id, product_name, {money_sql('u')} AS revenue FROM top
""")

PERIOD_COMPARISON_SQL = on_loaded(_ORDER_UNITS + _summary("cur", _S, _E) + _summary("prev", _PS, _PE) + f"""
SELECT 'orders' AS metric, CAST(cur.n AS DOUBLE) AS current, CAST(prev.n AS DOUBLE) AS previous,
       {_pct('cur.n', 'prev.n')} AS change_percent FROM cur, prev
UNION ALL SELECT 'revenue', {money_sql('cur.u')}, {money_sql('prev.u')}, {_pct('cur.u', 'prev.u')} FROM cur, prev
UNION ALL SELECT 'customers', CAST(cur.c AS DOUBLE), CAST(prev.c AS DOUBLE), {_pct('cur.c', 'prev.c')} FROM cur, prev
""")


def _signed(cur: str, prev: str) -> str:
    return (f"CASE WHEN ({prev}) = 0 THEN 'N/A (no data in previous period)' "
            f"ELSE printf('%+.2f%%', {_pct(cur, prev)}) END")


PERIOD_REPORT_SQL = on_loaded(_ORDER_UNITS + _summary("cur", _S, _E) + _summary("prev", _PS, _PE) + _TOP + f"""
SELECT 'monthly' AS report_type, DATE '{_S}' AS start_date, DATE '{_E}' AS end_date,
       cur.n AS total_orders, {money_sql('cur.u')} AS total_revenue, cur.c AS unique_customers,
       coalesce((SELECT list(product_name ORDER BY rank) FROM top), []) AS top_products,
       {_signed('cur.n', 'prev.n')} AS orders_change,
       {_signed('cur.u', 'prev.u')} AS revenue_change,
       {_signed('cur.c', 'prev.c')} AS customers_change
FROM cur, prev
""")

PERIOD_REPORTS_SQL = on_loaded(_ORDER_UNITS + f"""
, days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2025-01-01', DATE '2025-07-01', INTERVAL 1 DAY) t(d))
, b AS (SELECT greatest(CAST(date_trunc('week', d) AS DATE), DATE '2025-01-01') AS bs, max(d) AS be
        FROM days GROUP BY 1)
, bp AS (SELECT bs, be, bs - CAST(be - bs + 1 AS INTEGER) AS ps, bs - 1 AS pe FROM b)
, cur AS (SELECT bp.bs, count(ou.order_id) AS n, coalesce(sum(ou.u), 0) AS u, count(DISTINCT ou.customer_id) AS c
          FROM bp LEFT JOIN ou ON ou.d BETWEEN bp.bs AND bp.be GROUP BY bp.bs)
, prev AS (SELECT bp.bs, count(ou.order_id) AS n, coalesce(sum(ou.u), 0) AS u, count(DISTINCT ou.customer_id) AS c
           FROM bp LEFT JOIN ou ON ou.d BETWEEN bp.ps AND bp.pe GROUP BY bp.bs)
SELECT bp.bs AS bucket_start, bp.be AS bucket_end, cur.n AS total_orders, {money_sql('cur.u')} AS total_revenue,
       cur.c AS unique_customers, {_pct('cur.n', 'prev.n')} AS orders_change_percent,
       {_pct('cur.u', 'prev.u')} AS revenue_change_percent, {_pct('cur.c', 'prev.c')} AS customers_change_percent
FROM bp JOIN cur USING (bs) JOIN prev USING (bs)
""")

ANSWER_REPORT_REQUESTS_SQL = on_loaded(_ORDER_UNITS + f"""
, req AS (SELECT request_id, lower({strip_sql('report_type')}) AS k,
                 {typed_date_sql('start_date')} AS s, {typed_date_sql('end_date')} AS e
          FROM report_requests)
, chk AS (SELECT *, CASE WHEN k IS NULL OR k NOT IN ('daily', 'weekly', 'monthly') THEN 'bad_type'
                         WHEN s IS NULL OR e IS NULL THEN 'bad_date'
                         WHEN s > e THEN 'start_after_end' END AS reason FROM req)
, v AS (SELECT request_id, s, e, s - CAST(e - s + 1 AS INTEGER) AS ps, s - 1 AS pe FROM chk WHERE reason IS NULL)
, cur AS (SELECT v.request_id, count(ou.order_id) AS n, coalesce(sum(ou.u), 0) AS u, count(DISTINCT ou.customer_id) AS c
          FROM v LEFT JOIN ou ON ou.d BETWEEN v.s AND v.e GROUP BY v.request_id)
, prev AS (SELECT v.request_id, count(ou.order_id) AS n, coalesce(sum(ou.u), 0) AS u, count(DISTINCT ou.customer_id) AS c
           FROM v LEFT JOIN ou ON ou.d BETWEEN v.ps AND v.pe GROUP BY v.request_id)
, tp AS (SELECT v.request_id, l.product_id, p.product_name, sum(l.rev_u) AS u
         FROM v JOIN ou ON ou.d BETWEEN v.s AND v.e JOIN l_lines l ON l.order_id = ou.order_id
         JOIN l_products p ON p.product_id = l.product_id GROUP BY 1, 2, 3)
, tpr AS (SELECT request_id, product_name, row_number() OVER (PARTITION BY request_id ORDER BY u DESC, product_id) AS rk FROM tp)
, tpl AS (SELECT request_id, list(product_name ORDER BY rk) AS names FROM tpr WHERE rk <= 3 GROUP BY 1)
SELECT chk.request_id, CASE WHEN chk.reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, chk.reason,
       CASE WHEN chk.k IN ('daily', 'weekly', 'monthly') THEN chk.k END AS report_type,
       chk.s AS start_date, chk.e AS end_date, cur.n AS total_orders, {money_sql('cur.u')} AS total_revenue,
       cur.c AS unique_customers,
       CASE WHEN chk.reason IS NULL THEN coalesce(tpl.names, []) END AS top_products,
       {_pct('cur.n', 'prev.n')} AS orders_change_percent, {_pct('cur.u', 'prev.u')} AS revenue_change_percent,
       {_pct('cur.c', 'prev.c')} AS customers_change_percent
FROM chk LEFT JOIN cur USING (request_id) LEFT JOIN prev USING (request_id) LEFT JOIN tpl USING (request_id)
""")
