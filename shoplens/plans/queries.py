"""Named jobs over a folder of raw shop exports.

Every function here takes ``(spark, raw_dir)`` and the job's own parameters: it reads the raw tables from
``raw_dir``, runs the load's cleaning and rules as a lazy plan, and returns the
job's result as a DataFrame.  Jobs that must store tables write them below the
session's shared checkpoint folder.

The storing jobs (load, clean, refresh, dedupe, CSV export) live in
:mod:`shoplens.plans.jobs` and are re-exported here under their job names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import analyses as A
from shoplens.operators import approx as X
from shoplens.operators import cleaning as C
from shoplens.operators import defects as D
from shoplens.operators import history as H
from shoplens.operators import models as MD
from shoplens.operators import loading as L
from shoplens.operators import profiles as P
from shoplens.operators import quality as QC
from shoplens.operators import sales_changes as SC
from shoplens.operators.loading import loaded_tables
from shoplens.plans.jobs import (clean_raw_shop_data, deduplicate_raw_orders, export_csv_roundtrip,
                                 incremental_order_upsert, load_csv_exports, load_shop_tables, loaded_once,
                                 messy_shop_export, refresh_shop_analytics, sales_cube, sql_over_loaded_tables, table_row_counts)
from shoplens.schemas import DEFAULT_AS_OF
from shoplens.session import job_folder
from shoplens.sources.raw import (read_club_purchases, read_order_batches, read_order_item_batches, read_raw_table,
                                  read_raw_tables, read_report_requests, read_sales_ledger)
from shoplens.sources.store import read_table, write_table
from shoplens.streaming import jobs as S
from shoplens.tables import ShopTables


def loaded(spark: SparkSession, raw_dir: str) -> ShopTables:
    """The loaded tables of the raw exports in ``raw_dir``, as a lazy plan."""
    return loaded_tables(read_raw_tables(spark, raw_dir))


def line_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every loaded line with its unrounded revenue as a double. Runs on the loaded tables built
    from the raw exports."""
    return A.line_revenue_report(loaded(spark, raw_dir))


def revenue_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """``category, total_revenue``: revenue of lines of known products per category. Runs on the
    loaded tables built from the raw exports."""
    return A.revenue_by_category(loaded(spark, raw_dir))


def top_customers(spark: SparkSession, raw_dir: str, n: int = 10) -> DataFrame:
    """``rank, customer_id, total_order_value`` of the n known customers with most revenue. Runs on
    the loaded tables built from the raw exports."""
    return A.top_customers(loaded(spark, raw_dir), n=n)


def monthly_order_counts(spark: SparkSession, raw_dir: str,
                         as_of: str = DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """``order_month, order_count`` from midnight ``months`` months before ``as_of`` on. Runs on
    the loaded tables built from the raw exports."""
    return A.monthly_order_counts(loaded(spark, raw_dir), as_of=as_of, months=months)


def never_delivered_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """``customer_id`` of known customers with orders but none DELIVERED. Runs on the loaded tables
    built from the raw exports."""
    return A.never_delivered_customers(loaded(spark, raw_dir))


def over_returned_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products with strictly more units returned than bought. Runs on the loaded tables built from
    the raw exports."""
    return A.over_returned_products(loaded(spark, raw_dir))


def category_return_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """``category, returned_items, total_items, return_rate`` (returned over absolute units). Runs
    on the loaded tables built from the raw exports."""
    return A.category_return_rate(loaded(spark, raw_dir))


def regional_running_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily revenue per region with the running total over the region's days. Runs on the loaded
    tables built from the raw exports."""
    return A.regional_running_revenue(loaded(spark, raw_dir))


def product_rank_in_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Dense rank of product names by revenue within each category (ties share a rank). Runs on the
    loaded tables built from the raw exports."""
    return A.product_rank_in_category(loaded(spark, raw_dir))


def order_gap_risk(spark: SparkSession, raw_dir: str, days: int = 30) -> DataFrame:
    """Gaps between each known customer's consecutive orders and the customer's risk flag. Runs on
    the loaded tables built from the raw exports."""
    return A.order_gap_risk(loaded(spark, raw_dir), days=days)


def monthly_spend_bands(spark: SparkSession, raw_dir: str, high: int = 10000, medium: int = 5000) -> DataFrame:
    """Known customers per month and spend band (High > high, Medium >= medium, else Low). Runs on
    the loaded tables built from the raw exports."""
    return A.monthly_spend_bands(loaded(spark, raw_dir), high=high, medium=medium)


def customer_value_quartiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Known customers in four equal tiles by lifetime revenue, highest first. Runs on the loaded
    tables built from the raw exports."""
    return A.customer_value_quartiles(loaded(spark, raw_dir))


def yoy_monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly revenue against the same month a year earlier (left self-join on year - 1). Runs on
    the loaded tables built from the raw exports."""
    return A.yoy_monthly_revenue(loaded(spark, raw_dir))


def category_shift(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each known customer's first and last purchased category and whether it changed. Runs on the
    loaded tables built from the raw exports."""
    return A.category_shift(loaded(spark, raw_dir))


def cumulative_customer_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pareto curve: customers by descending revenue with cumulative revenue and share. Runs on the
    loaded tables built from the raw exports."""
    return A.cumulative_customer_revenue(loaded(spark, raw_dir))


def cohort_retention(spark: SparkSession, raw_dir: str, max_offset: int = 3) -> DataFrame:
    """Registration-month cohorts with the share of customers ordering 0..max_offset months later.
    Runs on the loaded tables built from the raw exports."""
    return A.cohort_retention(loaded(spark, raw_dir), max_offset=max_offset)


def bought_together(spark: SparkSession, raw_dir: str, n: int = 50) -> DataFrame:
    """The n product pairs most often on the same order, counting pairs of lines. Runs on the
    loaded tables built from the raw exports."""
    return A.bought_together(loaded(spark, raw_dir), n=n)


# ---------------------------------------------------------------- cleaning and checks

def normalize_order_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """``order_id, raw_order_date, order_date, date_fixed`` for every raw order row. Runs on the
    raw exports as stored."""
    return C.normalize_order_dates(read_raw_table(spark, raw_dir, "orders"))


def fill_missing_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """``order_id, customer_id, customer_filled``: blank ids become ``UNKNOWN``. Runs on the raw
    exports as stored."""
    return C.fill_missing_customers(read_raw_table(spark, raw_dir, "orders"))


def normalize_product_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    """``product_id, product_name, name_changed`` with trimmed, title-cased names. Runs on the raw
    exports as stored."""
    return C.normalize_product_names(read_raw_table(spark, raw_dir, "products"))


def invalid_emails(spark: SparkSession, raw_dir: str) -> DataFrame:
    """``customer_id, email`` of customers whose email fails the validity rule. Runs on the raw
    exports as stored."""
    return C.invalid_emails(read_raw_table(spark, raw_dir, "customers"))


def orphan_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lines whose order_id matches no raw order row (repeats kept). Runs on the raw exports as
    stored."""
    raw = read_raw_tables(spark, raw_dir)
    return C.orphan_items(raw.orders, raw.order_items)


def drop_orphan_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lines whose order exists; with :func:`orphan_items` it partitions the lines. Runs on the raw
    exports as stored."""
    raw = read_raw_tables(spark, raw_dir)
    return C.drop_orphan_items(raw.orders, raw.order_items)


def constraint_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """``table_name, rule, column_name, row_key`` for every broken table rule. Runs on the raw
    exports as stored."""
    return QC.constraint_violations(read_raw_tables(spark, raw_dir))


def flag_excess_discounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lines whose discount is strictly above 100 percent (exactly 100 is valid). Runs on the raw
    exports as stored."""
    return QC.flag_excess_discounts(read_raw_table(spark, raw_dir, "order_items"))


def clip_excess_discounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cap discounts above 100 at 100.0 and mark the capped lines (idempotent). Runs on the raw
    exports as stored."""
    return QC.clip_excess_discounts(read_raw_table(spark, raw_dir, "order_items"))


def future_orders(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Raw order rows whose parsed date is strictly after ``as_of`` (repeats kept). Runs on the raw
    exports as stored."""
    return QC.future_orders(read_raw_table(spark, raw_dir, "orders"), as_of=as_of)


def edge_case_checks(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """``check, offending_rows`` for the four edge rules, over raw rows with repeats. Runs on the
    raw exports as stored."""
    return QC.edge_case_checks(read_raw_tables(spark, raw_dir), as_of=as_of)


def load_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """``table_name, row_key, rule`` for every row the load sets aside. Runs on the raw exports as
    stored."""
    return L.load_quarantine(read_raw_tables(spark, raw_dir))



# ---------------------------------------------------------------- period reports

#: Default range of the single-period reports (March 2025, both days included).
REPORT_START, REPORT_END = "2025-03-01", "2025-03-31"
#: Default range of the bucketed series (first half of 2025, Monday weeks).
SERIES_GRAIN, SERIES_START, SERIES_END = "weekly", "2025-01-01", "2025-06-30"


# ---------------------------------------------------------------- combined views

def customer_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer profiles; the profile table is stored, replacing the earlier one."""
    folder = job_folder(spark, "customer_profile", raw_dir)
    write_table(P.customer_profile(loaded_once(spark, raw_dir)), f"{folder}/customer_profile")
    return read_table(spark, f"{folder}/customer_profile")


def category_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per loaded category: products, revenue, return rate and the top-ranked product name. Runs on
    the loaded tables built from the raw exports."""
    return P.category_scorecard(loaded(spark, raw_dir))


def monthly_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per calendar month with orders: orders, revenue, distinct customers and YoY growth. Runs on
    the loaded tables built from the raw exports."""
    return P.monthly_kpis(loaded(spark, raw_dir))


def customer_risk_by_quartile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Known customers counted per value tile and gap-risk flag ('Single Order' without gaps). Runs
    on the loaded tables built from the raw exports."""
    return P.customer_risk_by_quartile(loaded(spark, raw_dir))


# ---------------------------------------------------------------- test-data defects

def corrupt_emails(spark: SparkSession, raw_dir: str,
                   modulus: int = 300, drop_at_below: int = 4, drop_domain_below: int = 6) -> DataFrame:
    """Remove every '@' where ``id % modulus < drop_at_below``; keep only the local part and '@'
    where it is below ``drop_domain_below``. NULL emails and other rows are unchanged. Runs on
    the raw exports as stored."""
    return D.corrupt_emails(read_raw_table(spark, raw_dir, "customers"),
                            modulus=modulus, drop_at_below=drop_at_below, drop_domain_below=drop_domain_below)


def corrupt_product_names(spark: SparkSession, raw_dir: str, modulus: int = 20) -> DataFrame:
    """Pad and upper-case names where ``id % modulus`` is 0 or 1, pad and lower-case where it is 2,
    lower-case only where it is 3. NULL names stay NULL. Runs on the raw exports as stored."""
    return D.corrupt_product_names(read_raw_table(spark, raw_dir, "products"), modulus=modulus)


def corrupt_orders(spark: SparkSession, raw_dir: str,
                   customer_modulus: int = 20, date_modulus: int = 25) -> DataFrame:
    """Drop the customer where ``order_id % customer_modulus == 0``; rewrite a readable
    ``yyyy-MM-dd HH:mm:ss`` date as ``dd-MM-yyyy`` where ``order_id % date_modulus`` is 1 or 2.
    Runs on the raw exports as stored."""
    return D.corrupt_orders(read_raw_table(spark, raw_dir, "orders"),
                            customer_modulus=customer_modulus, date_modulus=date_modulus)


def corrupt_order_items(spark: SparkSession, raw_dir: str,
                        offset: int = D.ORPHAN_OFFSET, return_modulus: int = 100, return_below: int = 3,
                        orphan_modulus: int = 331) -> DataFrame:
    """Negate the quantity where ``item_id % return_modulus < return_below``; add ``offset`` to the
    order id where ``item_id % orphan_modulus == 0`` (the offset must exceed every id). Runs on
    the raw exports as stored."""
    return D.corrupt_order_items(read_raw_table(spark, raw_dir, "order_items"),
                                 offset=offset, return_modulus=return_modulus, return_below=return_below,
                                 orphan_modulus=orphan_modulus)


# ---------------------------------------------------------------- sketches

def approx_monthly_unique_customers(spark: SparkSession, raw_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct known customers per order month (HyperLogLog++, ``rsd`` standard error).
    Runs on the loaded tables built from the raw exports."""
    return X.approx_monthly_unique_customers(loaded(spark, raw_dir), rsd=rsd)


def approx_customer_value_quantiles(spark: SparkSession, raw_dir: str,
                                    quantiles: tuple[float, ...] = X.QUARTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of known customers' lifetime revenue. Runs on the loaded tables built
    from the raw exports."""
    return X.approx_customer_value_quantiles(loaded(spark, raw_dir), quantiles=quantiles, accuracy=accuracy)


def approx_product_heavy_hitters(spark: SparkSession, raw_dir: str, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all units bought, with their unit counts. Runs on the
    loaded tables built from the raw exports."""
    return X.approx_product_heavy_hitters(loaded(spark, raw_dir), share=share)


# ---------------------------------------------------------------- basket mining


# ---------------------------------------------------------------- streaming jobs

def stream_clean_orders(spark: SparkSession, raw_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a cleaned, deduplicated orders table current from arriving order files. Reads the raw
    export files as streams."""
    return S.stream_clean_orders(spark, raw_dir, max_files_per_trigger=max_files_per_trigger)


def stream_future_order_alerts(spark: SparkSession, raw_dir: str,
                               as_of: str = DEFAULT_AS_OF, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append an alert for every arriving order dated after ``as_of`` (fixed for the run). Reads
    the raw export files as streams."""
    return S.stream_future_order_alerts(spark, raw_dir, as_of=as_of, max_files_per_trigger=max_files_per_trigger)


def stream_hourly_order_counts(spark: SparkSession, raw_dir: str,
                               as_of: str = DEFAULT_AS_OF, max_files_per_trigger: int | None = None) -> DataFrame:
    """Orders per hour of order time, updated as rows arrive up to 120 days late. Reads the raw
    export files as streams."""
    return S.stream_hourly_order_counts(spark, raw_dir, as_of=as_of, max_files_per_trigger=max_files_per_trigger)


def stream_orphan_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lines whose order never arrives; a line stops being pending when its order arrives. Reads
    the raw export files as streams."""
    return S.stream_orphan_items(spark, raw_dir)


def stream_quality_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Running issue counters over all four raw tables read as streams. Reads the raw export files
    as streams."""
    return S.stream_quality_counts(spark, raw_dir)


def stream_regional_daily_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily revenue per region, kept current while orders and lines arrive in any order. Reads the
    raw export files as streams."""
    return S.stream_regional_daily_revenue(spark, raw_dir)


def stream_daily_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per order day: orders, revenue and distinct customers, kept current as data arrives. Reads
    the raw export files as streams."""
    return S.stream_daily_summary(spark, raw_dir)


# ---------------------------------------------------------------- models

def customer_spend_segments(spark: SparkSession, raw_dir: str, k: int = 4) -> DataFrame:
    """Cluster known customers by revenue, order count, mean gap and return share. Runs on the
    loaded tables built from the raw exports."""
    return MD.customer_spend_segments(loaded(spark, raw_dir), k=k)


def churn_risk_model(spark: SparkSession, raw_dir: str,
                     as_of: str = DEFAULT_AS_OF, horizon_days: int = 90) -> DataFrame:
    """Chance that each known customer places no order in the ``horizon_days`` after ``as_of``.
    Runs on the loaded tables built from the raw exports."""
    return MD.churn_risk_model(loaded(spark, raw_dir), as_of=as_of, horizon_days=horizon_days)


def return_risk_model(spark: SparkSession, raw_dir: str,
                      as_of: str = DEFAULT_AS_OF, holdout_days: int = 180) -> DataFrame:
    """Chance that each loaded line is a return, learned from lines with negative quantities. Runs
    on the loaded tables built from the raw exports."""
    return MD.return_risk_model(loaded(spark, raw_dir), as_of=as_of, holdout_days=holdout_days)


def monthly_revenue_forecast(spark: SparkSession, raw_dir: str,
                             as_of: str = DEFAULT_AS_OF, horizon: int = 3, full_share: float = 0.1) -> DataFrame:
    """Revenue of the next ``horizon`` months per region and category from a linear trend. Runs on
    the loaded tables built from the raw exports."""
    return MD.monthly_revenue_forecast(loaded_once(spark, raw_dir), as_of=as_of, horizon=horizon, full_share=full_share)


def product_recommendations(spark: SparkSession, raw_dir: str, k: int = 1, n: int = 5) -> DataFrame:
    """Up to ``n`` products per known customer, scored by co-purchase with what they bought. Runs
    on the loaded tables built from the raw exports."""
    return MD.product_recommendations(loaded_once(spark, raw_dir), k=k, n=n)


# ---------------------------------------------------------------- further sales views


def order_version_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All versions of each order, from the raw export and the batches after it."""
    return H.order_version_history(read_raw_table(spark, raw_dir, "orders"), read_order_batches(spark, raw_dir))


def revenue_change_drivers(spark: SparkSession, raw_dir: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Why each category's revenue changed against the previous range: volume, prices or product range."""
    return SC.revenue_change_drivers(loaded(spark, raw_dir), start, end)


def monthly_restatements(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Months whose order count or revenue each later batch changes, before and after."""
    return SC.monthly_restatements(read_raw_tables(spark, raw_dir), read_order_batches(spark, raw_dir),
                                   read_order_item_batches(spark, raw_dir))
