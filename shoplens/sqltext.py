"""Building blocks for the DuckDB SQL that states what each job returns.

The SQL constants beside the operators (``*_sql.py``) run in DuckDB over the raw
exports registered as views under their file names (``shop_orders`` and so on).
They restate each job's definition independently of the Spark plan and are used
by the test-suite as an oracle.  Money is carried as exact HUGEINT units of
1e-5 (``rev_u``): price cents x tenths of a percent kept x quantity.
"""

from __future__ import annotations

from shoplens.functions.text import WHITE_SPACE_CLASS

_WS = WHITE_SPACE_CLASS


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def blank_sql(x: str) -> str:
    return f"({x} IS NULL OR {strip_sql(x)} = '')"


def year_first_sql(x: str) -> str:
    t = strip_sql(x)
    return (rf"(CASE WHEN regexp_full_match({t}, '\d{{4}}-\d{{1,2}}-\d{{1,2}} \d{{1,2}}:\d{{1,2}}:\d{{1,2}}') "
            rf"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END)")


def day_first_sql(x: str) -> str:
    t = strip_sql(x)
    return (rf"(CASE WHEN regexp_full_match({t}, '\d{{1,2}}-\d{{1,2}}-\d{{4}}') "
            rf"THEN try_strptime({t}, '%d-%m-%Y') END)")


def order_date_sql(x: str) -> str:
    return f"coalesce({year_first_sql(x)}, {day_first_sql(x)})"


def date_fixed_sql(x: str) -> str:
    return f"({year_first_sql(x)} IS NULL AND {day_first_sql(x)} IS NOT NULL)"


def typed_date_sql(x: str) -> str:
    t = strip_sql(x)
    return (rf"(CASE WHEN regexp_full_match({t}, '\d{{4}}-\d{{1,2}}-\d{{1,2}}') "
            rf"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)")


def title_sql(x: str) -> str:
    return (r"array_to_string(list_transform(regexp_extract_all(" + x + r", '(\p{L}+|\P{L}+)'), "
            r"lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) "
            r"ELSE r END), '')")


def clean_name_sql(x: str) -> str:
    return title_sql(strip_sql(x))


def revenue_units_sql(q: str = "quantity", p: str = "unit_price", d: str = "discount_percent") -> str:
    """Exact line revenue in units of 1e-5."""
    return (f"(CAST({q} AS HUGEINT) * CAST({p} * 100 AS HUGEINT) "
            f"* CAST((100 - {d}) * 10 AS HUGEINT))")


def money_sql(units: str) -> str:
    """Units of 1e-5 rounded half away from zero to cents, as a double."""
    return f"(sign({units}) * ((abs({units}) + 500) // 1000) / 100.0)"


def ratio_sql(n: str, d: str, places: int) -> str:
    """n / d rounded half away from zero to ``places``; NULL when d = 0."""
    unit = 10 ** places
    return (f"(CASE WHEN ({d}) = 0 THEN NULL ELSE sign({n}) * sign({d}) * "
            f"((2 * abs(CAST({n} AS HUGEINT)) * {unit} + abs(CAST({d} AS HUGEINT))) "
            f"// (2 * abs(CAST({d} AS HUGEINT)))) / {float(unit)} END)")


STATUSES_SQL = "('PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED')"
TYPES_SQL = "('REGULAR', 'PREMIUM', 'VIP')"

#: CTEs of the loaded tables: l_customers, l_products, l_orders, l_items and
#: l_lines (loaded lines with ``rev_u``), plus the rule tables *_ruled.
LOADED_TABLES_SQL = f"""
WITH
o_distinct AS (SELECT DISTINCT order_id, customer_id, order_date, status, region_code FROM shop_orders),
o_ruled AS (
  SELECT order_id,
         CASE WHEN {blank_sql('customer_id')} THEN 'UNKNOWN' ELSE customer_id END AS customer_id,
         {order_date_sql('order_date')} AS order_date, status, region_code,
         CASE WHEN count(*) OVER (PARTITION BY order_id) > 1 THEN 'duplicate_key'
              WHEN {order_date_sql('order_date')} IS NULL THEN 'unparseable_date'
              WHEN region_code IS NULL THEN 'null_region'
              WHEN status IS NULL OR status NOT IN {STATUSES_SQL} THEN 'bad_status' END AS rule
  FROM o_distinct),
l_orders AS (SELECT order_id, customer_id, order_date, status, region_code FROM o_ruled WHERE rule IS NULL),
c_distinct AS (SELECT DISTINCT customer_id, customer_name, email, registration_date, customer_type FROM shop_customers),
c_ruled AS (
  SELECT *, CASE WHEN count(*) OVER (PARTITION BY customer_id) > 1 THEN 'duplicate_key'
                 WHEN customer_name IS NULL THEN 'null_name'
                 WHEN customer_type IS NULL OR customer_type NOT IN {TYPES_SQL} THEN 'bad_customer_type' END AS rule
  FROM c_distinct),
l_customers AS (SELECT customer_id, customer_name, email, registration_date, customer_type FROM c_ruled WHERE rule IS NULL),
p_distinct AS (SELECT DISTINCT product_id, product_name, category, subcategory, cost_price FROM shop_products),
p_ruled AS (
  SELECT product_id, {clean_name_sql('product_name')} AS product_name, category, subcategory, cost_price,
         CASE WHEN count(*) OVER (PARTITION BY product_id) > 1 THEN 'duplicate_key'
              WHEN product_name IS NULL THEN 'null_name' END AS rule
  FROM p_distinct),
l_products AS (SELECT product_id, product_name, category, subcategory, cost_price FROM p_ruled WHERE rule IS NULL),
i_distinct AS (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, discount_percent FROM shop_order_items),
i_ruled AS (
  SELECT i.*, CASE WHEN count(*) OVER (PARTITION BY i.item_id) > 1 THEN 'duplicate_key'
                   WHEN i.order_id IN (SELECT order_id FROM o_ruled WHERE rule IS NOT NULL) THEN 'order_quarantined' END AS rule
  FROM i_distinct i WHERE i.order_id IN (SELECT order_id FROM shop_orders)),
l_items AS (SELECT item_id, order_id, product_id, quantity, unit_price, discount_percent FROM i_ruled WHERE rule IS NULL),
l_lines AS (SELECT *, {revenue_units_sql()} AS rev_u FROM l_items)
"""


def on_loaded(body: str) -> str:
    """A query over the loaded-table CTEs; ``body`` starts with ``SELECT`` or ``, name AS (``."""
    return LOADED_TABLES_SQL + body
