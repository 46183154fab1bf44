"""Jobs that store tables: load, clean-and-report, refresh, dedupe and CSV export.

Each job writes below its own folder under the session's shared checkpoint folder
(see :func:`shoplens.session.job_folder`) and replaces earlier output, so a rerun
after a stop produces the same tables.  Intermediate results that several writes
reuse are cached (memory and disk) or written once as staging tables.
"""

from __future__ import annotations

import traceback
from dataclasses import replace
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators import analyses as A
from shoplens.operators import cleaning as C
from shoplens.operators import insights as I
from shoplens.operators import loading as L
from shoplens.operators import reports as R
from shoplens.operators.cube import sales_cube as cube
from shoplens.operators.messy import damaged_values, orphan_lines, with_defects
from shoplens.operators.models import stored
from shoplens.operators.upsert import merge_order_batch, newest_changes, unplaced_lines, with_changes
from shoplens.schemas import DEFAULT_AS_OF, LOADED_TABLES, RAW_TABLES, TABLE_KEYS
from shoplens.session import brief_shuffles, job_folder, partitions_for, run_folder
from shoplens.sources.csv import read_csv, write_csv
from shoplens.sources.raw import (read_order_batches, read_order_item_batches, read_raw_csv_tables, read_raw_table,
                                  read_raw_tables)
from shoplens.sources.store import (current_folder, read_shop_tables, read_table, replace_tables, stored_row_counts,
                                    write_shop_tables, write_table)
from shoplens.tables import ShopTables


# ---------------------------------------------------------------- load

def loaded_once(spark: SparkSession, raw_dir: str) -> ShopTables:
    """The loaded tables for jobs that read orders and lines several times: both are checked once and kept."""
    raw = read_raw_tables(spark, raw_dir)
    with brief_shuffles(spark):
        checked = stored(L.order_rules(raw.orders), "loaded-orders")
        lines = L.item_rules(raw.order_items, checked).filter("rule is null").drop("rule")
        return replace(L.loaded_tables(raw), orders=checked.filter("rule is null").drop("rule"),
                       order_items=stored(lines.select(*LOADED_TABLES["order_items"].fieldNames()), "loaded-lines"))


def store_loaded_tables(spark: SparkSession, raw: ShopTables, folder: str,
                        on_violation: str = "quarantine") -> str:
    """Check, load and store the raw tables below ``folder``; return the tables folder.

    ``folder/tables`` holds the loaded tables, replaced as a whole once all are written;
    ``folder/quarantined/<table>`` holds the raw rows set aside with the rule they break, and
    ``folder/quarantine`` a list of them as ``table_name, row_key, rule``.  The checked tables (every distinct
    row with the rule it breaks) are cached while both are written, so each raw
    table is read and checked once; a lost cache block is recomputed from the raw
    files.  With ``on_violation='fail'`` the job stops with ``ValueError`` before
    storing anything if a row breaks a rule.
    """
    if on_violation not in ("quarantine", "fail"):
        raise ValueError("on_violation must be 'quarantine' or 'fail'")
    with partitions_for(spark, raw.order_items.count()):
        orders = L.order_rules(raw.orders).persist(StorageLevel.MEMORY_AND_DISK)
        checked = {
            "customers": L.customer_rules(raw.customers).persist(StorageLevel.MEMORY_AND_DISK),
            "products": L.product_rules(raw.products).persist(StorageLevel.MEMORY_AND_DISK),
            "orders": orders,
            "order_items": L.item_rules(raw.order_items, orders).persist(StorageLevel.MEMORY_AND_DISK),
        }
        try:
            if on_violation == "fail":
                broken = [n for n, df in checked.items() if df.filter(F.col("rule").isNotNull()).limit(1).count()]
                if broken:
                    raise ValueError(f"rows break table rules in {broken}")
            write_shop_tables(ShopTables(**{name: df.filter(F.col("rule").isNull()) for name, df in checked.items()}),
                              f"{folder}/tables")
            quarantine = None
            for name, df in checked.items():
                part = (df.filter(F.col("rule").isNotNull())
                          .select(F.lit(name).alias("table_name"), F.col(TABLE_KEYS[name]).alias("row_key"), "rule")
                          .distinct())
                quarantine = part if quarantine is None else quarantine.unionByName(part)
            write_table(quarantine, f"{folder}/quarantine")
            listed = read_table(spark, f"{folder}/quarantine", quarantine.schema)
            for name, df in checked.items():
                write_table(set_aside(raw.as_dict()[name], df, name, listed), f"{folder}/quarantined/{name}")
        finally:
            for df in checked.values():
                df.unpersist()
    return f"{folder}/tables"


#: Tables whose rows the load takes as they are; it only collapses copies.
UNCHANGED_BY_LOAD = ("customers", "order_items")


def set_aside(raw: DataFrame, checked: DataFrame, name: str, listed: DataFrame) -> DataFrame:
    """The distinct raw rows of table ``name``, contents untouched, whose key breaks a rule, with that ``rule``.

    ``listed`` is the stored list of such keys.  Its size is known, so the raw table is not shuffled to find a few
    rows in it.  Where the load changes nothing, only keys with several rows are looked up at all.
    """
    broken = listed.filter(F.col("table_name") == name)
    conflict = F.col("rule") == L.DUPLICATE_KEY
    if name in UNCHANGED_BY_LOAD:
        broken = broken.filter(conflict)
    broken = broken.select(F.col("row_key").alias("_key"), "rule")
    found = raw.join(broken, F.col(TABLE_KEYS[name]).eqNullSafe(F.col("_key"))).drop("_key").distinct()
    if name in UNCHANGED_BY_LOAD:
        found = found.unionByName(checked.filter(F.col("rule").isNotNull() & ~conflict).select(*raw.columns, "rule"))
    return found


def load_csv_lines(spark: SparkSession, csv_dir: str, folder: str) -> DataFrame:
    """Load the CSV exports in ``csv_dir``, store the tables below ``folder`` and return all
    loaded lines with their order, product and customer."""
    tables = store_loaded_tables(spark, read_raw_csv_tables(spark, csv_dir), folder)
    return I.loaded_lines(read_shop_tables(spark, tables))


def load_csv_exports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Hand the raw tables over as headered CSV files, load those alone and return the loaded lines.

    The files list their columns in reverse, as the load finds columns by name.  An empty text has
    no form of its own in such files and is exported as an absent one.
    """
    exports = run_folder(spark, "csv-exports")
    for name, df in read_raw_tables(spark, raw_dir).as_dict().items():
        fields = [F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
                  for f in reversed(df.schema.fields)]
        write_csv(df.select(*fields), f"{exports}/{name}.csv")
    return load_csv_lines(spark, exports, job_folder(spark, "load_csv_exports", raw_dir))


def messy_shop_export(spark: SparkSession, raw_dir: str, seed: int = 42, rates: dict[str, float] | None = None) -> DataFrame:
    """Write a messy CSV export of the loaded shop and return every damaged value.

    Defects hit random values, the same ones for the same ``seed``, at the shares in
    :data:`shoplens.operators.messy.RATES` or ``rates``; eight lines of missing orders are added.
    The files ``<table>.csv`` in the job's folder replace earlier ones.
    """
    folder, work = job_folder(spark, "messy_shop_export", raw_dir), run_folder(spark, "messy")
    tables = L.loaded_tables(read_raw_tables(spark, raw_dir)).as_dict()
    tables["orders"] = tables["orders"].withColumn("order_date", F.date_format("order_date", "yyyy-MM-dd HH:mm:ss"))
    report = []
    for name, df in tables.items():
        with_defects(df, name, seed, rates).write.parquet(f"{work}/{name}")
        messy = read_table(spark, f"{work}/{name}")
        export = messy.drop("defects")
        write_csv(export.unionByName(orphan_lines(export, seed=seed)) if name == "order_items" else export, f"{folder}/{name}.csv")
        report.append(damaged_values(messy, name))
    return reduce(DataFrame.unionByName, report)


def sales_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild the stored sales cube, which dashboards can read all the while, and return it."""
    root = job_folder(spark, "sales_cube", raw_dir)
    replace_tables({"cube": cube(loaded_once(spark, raw_dir))}, root)
    return read_table(spark, f"{current_folder(spark, root)}/cube")


#: Orders, customers and revenue per customer type and region.
SALES_BY_TYPE_AND_REGION = """
WITH order_revenue AS (
  SELECT order_id, sum(CAST(quantity AS DECIMAL(10,0)) * unit_price * (100.0 - discount_percent) * 0.01) AS revenue
  FROM order_items GROUP BY order_id)
SELECT c.customer_type, o.region_code, count(*) AS order_count, count(DISTINCT o.customer_id) AS customer_count,
       CAST(round(coalesce(sum(r.revenue), 0), 2) AS DOUBLE) AS revenue
FROM orders o
JOIN customers c ON CAST(c.customer_id AS STRING) = o.customer_id
LEFT JOIN order_revenue r ON r.order_id = o.order_id
GROUP BY c.customer_type, o.region_code
"""


def sql_over_loaded_tables(spark: SparkSession, raw_dir: str, statement: str = SALES_BY_TYPE_AND_REGION) -> DataFrame:
    """Answer a SELECT over the loaded tables ``customers``, ``products``, ``orders`` and ``order_items``.

    The tables are loaded and stored first, and stay in the session as temporary views.
    """
    tables = store_loaded_tables(spark, read_raw_tables(spark, raw_dir), job_folder(spark, "sql_over_loaded_tables", raw_dir))
    for name, df in read_shop_tables(spark, tables).as_dict().items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)


def load_shop_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean and load the raw tables; return each stored table's row count, read back."""
    folder = job_folder(spark, "load_shop_tables", raw_dir)
    tables = store_loaded_tables(spark, read_raw_tables(spark, raw_dir), folder)
    return stored_row_counts(spark, tables)


def table_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row counts of the loaded tables, counted from the stored files after a load."""
    folder = job_folder(spark, "load_shop_tables", raw_dir)
    tables = store_loaded_tables(spark, read_raw_tables(spark, raw_dir), folder)
    return stored_row_counts(spark, tables)


# ---------------------------------------------------------------- cleaning job

def cleaned_tables(raw: ShopTables) -> ShopTables:
    """Repaired tables in their fixed column order; only orphan lines are removed."""
    orders = C.clean_orders(raw.orders).select(*LOADED_TABLES["orders"].fieldNames())
    products = C.clean_products(raw.products).select(*LOADED_TABLES["products"].fieldNames())
    return ShopTables(customers=raw.customers.select(*LOADED_TABLES["customers"].fieldNames()),
                      products=products, orders=orders,
                      order_items=C.drop_orphan_items(raw.orders, raw.order_items))


def clean_raw_shop_data(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write cleaned tables, side tables of invalid emails and orphans, and the quality report.

    Each raw table is read and repaired once: the report's figures are counted while the tables
    are written.
    """
    folder, raw, found = job_folder(spark, "clean_raw_shop_data", raw_dir), read_raw_tables(spark, raw_dir), []

    def write(df: DataFrame, table: str, path: str, **metrics: Column) -> None:
        """Write the columns of the loaded ``table`` and note its ``metrics``."""
        counted = Observation()
        columns = [c for c in LOADED_TABLES[table].fieldNames() if c in df.columns]
        write_table(df.observe(counted, *[m.alias(name) for name, m in metrics.items()]).select(*columns), f"{folder}/{path}")
        found.extend((table, name, counted.get[name]) for name in metrics)

    rows = F.count(F.lit(1))
    write(C.clean_orders(raw.orders), "orders", "cleaned/orders", dates_fixed=F.count_if("date_fixed"),
          dates_unparseable=F.count_if(F.col("order_date").isNull()), customers_filled=F.count_if("customer_filled"), row_count=rows)
    write(C.clean_products(raw.products), "products", "cleaned/products", names_changed=F.count_if("name_changed"), row_count=rows)
    write(raw.customers, "customers", "cleaned/customers", row_count=rows)
    customers, orders = (read_table(spark, f"{folder}/cleaned/{name}") for name in ("customers", "orders"))
    write(C.invalid_emails(customers).select("customer_id"), "customers", "invalid_email_customers", invalid_emails=rows)
    known = orders.select("order_id").distinct().withColumn("known", F.lit(True))
    lines = raw.order_items.join(known, "order_id", "left").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write(lines.filter("known"), "order_items", "cleaned/order_items", row_count=rows)
        write(lines.filter("known is null").select("item_id"), "order_items", "orphan_items", orphans_dropped=rows)
    finally:
        lines.unpersist()
    write_table(spark.createDataFrame(found, "table_name string, metric string, value long").coalesce(1), f"{folder}/quality_report")
    return read_table(spark, f"{folder}/quality_report")


def deduplicate_raw_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw orders with copies collapsed; conflicting order ids go to a quarantine table."""
    folder = job_folder(spark, "deduplicate_raw_orders", raw_dir)
    kept, conflicting = L.deduplicate_raw_orders(read_raw_table(spark, raw_dir, "orders"))
    write_table(conflicting, f"{folder}/conflicting_orders")
    return kept


# ---------------------------------------------------------------- refresh

REFRESH_RESULT = T.StructType([
    T.StructField("analysis", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("error", T.StringType()),
])


def run_analyses(spark: SparkSession, tables: ShopTables, folder: str,
                 analyses: dict | None = None) -> DataFrame:
    """Run each analysis on ``tables`` and store its result; report row counts or errors.

    A failing analysis is recorded with its message and the others still run.  The
    report has one row per analysis, so it is built on the driver.
    """
    rows = []
    for name, fn in (analyses or A.ANALYSES).items():
        try:
            path = f"{folder}/analyses/{name}"
            write_table(fn(tables), path)
            rows.append((name, read_table(spark, path).count(), None))
        except Exception as exc:  # the report carries the failure instead
            message = "".join(traceback.format_exception_only(type(exc), exc)).strip()
            rows.append((name, None, message))
    return spark.createDataFrame(rows, REFRESH_RESULT)


def run_pipeline(spark: SparkSession, raw_dir: str, out_dir: str, as_of: str = DEFAULT_AS_OF,
                 on_violation: str = "quarantine", csv: bool = False) -> DataFrame:
    """Clean and load the raw tables, run the sixteen analyses and store every result.

    With ``csv`` the exports in ``raw_dir`` are headered CSV files (``orders.csv`` and so on).

    Loaded tables go to ``out_dir/tables``, set-aside rows to ``out_dir/quarantine``
    and each analysis to ``out_dir/analyses/<name>``.  Returns ``analysis, row_count,
    error``; a failing analysis is reported and the others still run.
    """
    raw = read_raw_csv_tables(spark, raw_dir) if csv else read_raw_tables(spark, raw_dir)
    tables_dir = store_loaded_tables(spark, raw, out_dir, on_violation)
    analyses = dict(A.ANALYSES)
    analyses["monthly_order_counts"] = lambda t: A.monthly_order_counts(t, as_of=as_of)
    return run_analyses(spark, read_shop_tables(spark, tables_dir), out_dir, analyses)


def refresh_shop_analytics(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Entry job: load the raw tables, run all sixteen analyses and store each result."""
    return run_pipeline(spark, raw_dir, job_folder(spark, "refresh_shop_analytics", raw_dir), as_of)


def stored_period_report(spark: SparkSession, tables_dir: str, report_type: str, start: str, end: str,
                         n: int = 3) -> DataFrame:
    """The period report over loaded tables, reading only the months of the range and of the one before it."""
    first, last = R.as_date(start), R.as_date(end)
    tables = read_shop_tables(spark, tables_dir, R.previous_range(first, last)[0], last)
    return R.period_report(tables, report_type, first, last, n)


# ---------------------------------------------------------------- CSV export

def rows_that_differ(one: DataFrame, other: DataFrame) -> DataFrame:
    """Distinct rows that the two frames do not hold equally often; each row is shuffled once."""
    signed = one.withColumn("_times", F.lit(1)).unionByName(other.withColumn("_times", F.lit(-1)))
    return signed.groupBy(*one.columns).agg(F.sum("_times").alias("_times")).filter("_times != 0").drop("_times")


def export_csv(spark: SparkSession, tables: ShopTables, folder: str) -> ShopTables:
    """Write each table as a headered CSV folder and read it back with the fixed schema.

    Raises ``ValueError`` when a table does not read back exactly as written.
    """
    back = {}
    for name, df in tables.as_dict().items():
        path = f"{folder}/{name}"
        write_csv(df, path)
        again = read_csv(spark, path, LOADED_TABLES[name])
        if rows_that_differ(df, again).limit(1).count():
            raise ValueError(f"{name} did not read back unchanged from {path}")
        back[name] = again
    return ShopTables(**back)


def export_csv_roundtrip(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned tables written as CSV and read back; returns the order lines read back."""
    folder = job_folder(spark, "export_csv_roundtrip", raw_dir)
    staged_dir = f"{folder}/staged"
    raw = read_raw_tables(spark, raw_dir)
    for name, df in cleaned_tables(raw).as_dict().items():
        write_table(df, f"{staged_dir}/{name}")
    staged = ShopTables(**{name: read_table(spark, f"{staged_dir}/{name}") for name in RAW_TABLES})
    return export_csv(spark, staged, f"{folder}/csv").order_items


# ---------------------------------------------------------------- incremental merge

def current_version(spark: SparkSession, root: str) -> int | None:
    """The newest committed version of the tables below ``root`` (None if there is none)."""
    try:
        marks = spark.read.schema("version int").option("recursiveFileLookup", "true").parquet(f"{root}/committed")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return marks.agg(F.max("version")).collect()[0][0]


#: Every so many versions, the changes of all versions so far are stored as one table as well.
FOLD_EVERY = 8

CHANGE_KEYS = {"orders": "order_id", "order_items": "item_id"}


def _changes_since_load(spark: SparkSession, root: str, name: str, version: int) -> DataFrame:
    """Changed rows of ``name`` up to ``version``, from the last folded table and the versions after it."""
    change = [*LOADED_TABLES[name], T.StructField("change_id", T.LongType())]
    folded = version - version % FOLD_EVERY
    parts = [read_table(spark, f"{root}/v{n}/{name}", T.StructType(change)).withColumn("version", F.lit(n))
             for n in range(folded + 1, version + 1)]
    if folded:
        parts.append(read_table(spark, f"{root}/v{folded}/folded/{name}", T.StructType([*change, T.StructField("version", T.IntegerType())])))
    return reduce(DataFrame.unionByName, parts)


def _fold(spark: SparkSession, root: str, version: int) -> None:
    """Store the newest change of each row up to ``version``, whose own changes are written already."""
    for name, key in CHANGE_KEYS.items():
        own = read_table(spark, f"{root}/v{version}/{name}").withColumn("version", F.lit(version))
        earlier = _changes_since_load(spark, root, name, version - 1) if version > 1 else own.limit(0)
        write_table(newest_changes(earlier.unionByName(own), key), f"{root}/v{version}/folded/{name}")


def read_version(spark: SparkSession, root: str, version: int) -> ShopTables:
    """The tables as of one version: the first load with the changes of every batch since."""
    base = read_shop_tables(spark, f"{root}/base")
    if not version:
        return base
    changed = {name: with_changes(base.as_dict()[name], _changes_since_load(spark, root, name, version), key)
               for name, key in CHANGE_KEYS.items()}
    return ShopTables(base.customers, base.products, **changed)


def _commit(spark: SparkSession, root: str, version: int) -> None:
    write_table(spark.createDataFrame([(version,)], "version int"), f"{root}/committed/{version}")


def start_versions(spark: SparkSession, root: str, raw: ShopTables) -> None:
    """Load the raw export as version 0 of the tables below ``root``."""
    with partitions_for(spark, raw.order_items.count()):
        write_shop_tables(L.loaded_tables(raw), f"{root}/base")
        loaded_items = read_shop_tables(spark, f"{root}/base").order_items
        write_table(unplaced_lines(raw.order_items, loaded_items).withColumn("change_id", F.lit(0).cast("long")), f"{root}/v0/waiting")
    _commit(spark, root, 0)


def upsert_order_batch(spark: SparkSession, root: str, batch_orders: DataFrame, batch_items: DataFrame) -> ShopTables:
    """Merge the next raw batch into the versioned tables below ``root``.

    Version ``n + 1`` stores the new and changed rows alone, and gets a marker of its own once
    they are written; markers are never replaced.  Every :data:`FOLD_EVERY` versions the changes so
    far are folded into one table, so a reader opens a bounded number of them.  A stop at any point therefore leaves version
    ``n`` current, and a rerun writes version ``n + 1`` again.
    """
    version = current_version(spark, root)
    if version is None:
        raise ValueError("no committed version below root; start with the first load")
    target = version + 1
    changes = merge_order_batch(read_version(spark, root, version).orders, batch_orders, batch_items,
                                read_table(spark, f"{root}/v{version}/waiting"))
    taken = [df.select(F.lit(name).alias("table_name"), "change_id") for name, df in (("orders", batch_orders), ("order_items", batch_items))]
    for name, df in {**changes._asdict(), "taken": taken[0].unionByName(taken[1]).distinct()}.items():
        write_table(df, f"{root}/v{target}/{name}")
    if target % FOLD_EVERY == 0:
        _fold(spark, root, target)
    _commit(spark, root, target)
    return read_version(spark, root, target)


def incremental_order_upsert(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loaded orders after the export and every batch that followed it.

    Batches are merged in turn.  Every version lists the changes it took in, so a rerun continues
    after a stop and takes in whatever has arrived since, late rows of earlier batches included.
    """
    root = job_folder(spark, "incremental_order_upsert", raw_dir)
    if current_version(spark, root) is None:
        start_versions(spark, root, read_raw_tables(spark, raw_dir))
    orders, items = read_order_batches(spark, raw_dir), read_order_item_batches(spark, raw_dir)
    versions = range(1, current_version(spark, root) + 1)
    if versions:
        taken = read_table(spark, [f"{root}/v{n}/taken" for n in versions], "table_name string, change_id long")
        orders, items = (df.join(taken.filter(F.col("table_name") == name), "change_id", "left_anti").select(*df.columns)
                         for name, df in (("orders", orders), ("order_items", items)))
    found = orders.select("batch_no").unionByName(items.select("batch_no")).distinct().orderBy("batch_no").collect()
    for batch, in found:
        upsert_order_batch(spark, root, orders.filter(F.col("batch_no") == batch), items.filter(F.col("batch_no") == batch))
    return read_version(spark, root, current_version(spark, root)).orders
