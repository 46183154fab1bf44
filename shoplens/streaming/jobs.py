"""Streaming jobs over raw export files as they arrive.

Single-table jobs are plain Structured Streaming queries (deduplication state,
watermarks, file sinks with their exactly-once commit log).  Jobs that combine
orders and lines, where a late order changes results already written, use one
query over the tagged union of their inputs and ``foreachBatch``:

* every micro-batch first stores its raw rows under ``bronze/<table>/batch=<id>``;
* it then recomputes only the keys the batch touches, from the stored rows of all
  batches up to its own, with the same load rules as the batch jobs;
* the recomputed rows go to ``updates/batch=<id>``; the current result is the
  latest update of each key.

A batch replayed after a stop rewrites the same folders from the same inputs, so
nothing is counted twice and nothing is lost.  All state lives in the shared
folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import (as_timestamp, clean_product_name, email_is_valid, from_epoch_seconds,
                                is_blank, line_revenue, money, month_key, seconds_between, with_parsed_order_date)
from shoplens.functions.dates import EPOCH_TEXT
from shoplens.functions.money import REVENUE_SUM_TYPE
from shoplens.operators import loading as L
from shoplens.schemas import (DEFAULT_AS_OF, RAW_ORDER_ITEMS, RAW_ORDERS, RAW_TABLES,
                              UNKNOWN_CUSTOMER)
from shoplens.session import job_folder
from shoplens.sources.store import read_table, write_table
from shoplens.streaming.sources import part_of, read_arriving, tagged_union

RAW_ORDER_COLUMNS = RAW_ORDERS.fieldNames()


def _run(writer, checkpoint: str) -> None:
    """Process everything that has arrived, then stop (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _digits(moment: str) -> str:
    """A moment as part of a folder name: a stream's progress holds for one moment only."""
    return "".join(c for c in moment if c.isdigit())


def _stateful_store(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB unless the session chose a store already."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


# ---------------------------------------------------------------- single-table streams

def clean_order_stream(orders: DataFrame) -> DataFrame:
    """Distinct raw order rows, with parsed dates and filled customers."""
    distinct = orders.dropDuplicates(RAW_ORDER_COLUMNS)
    filled = distinct.withColumn(
        "customer_id", F.when(is_blank("customer_id"), F.lit(UNKNOWN_CUSTOMER)).otherwise(F.col("customer_id")))
    parsed = with_parsed_order_date(filled.withColumnRenamed("order_date", "raw_order_date"),
                                    "raw_order_date", "order_date", "date_fixed")
    return parsed.select("order_id", "customer_id", "order_date", "date_fixed", "status", "region_code")


def stream_clean_orders(spark: SparkSession, raw_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a cleaned, deduplicated orders table current from arriving order files.

    Deduplication is exact over the whole stream (state holds every distinct row,
    kept in RocksDB); the file sink's commit log makes the appends exactly-once.
    """
    _stateful_store(spark)
    folder = job_folder(spark, "stream_clean_orders", raw_dir)
    stream = clean_order_stream(read_arriving(spark, raw_dir, "orders", max_files_per_trigger))
    _run(stream.writeStream.format("parquet").option("path", f"{folder}/orders").outputMode("append"),
         f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/orders")


def future_order_stream(orders: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    parsed = with_parsed_order_date(orders.withColumnRenamed("order_date", "raw_order_date"),
                                    "raw_order_date", "order_date", None)
    return (parsed.filter(F.col("order_date") > as_timestamp(as_of))
            .select("order_id", "customer_id", "order_date", "status", "region_code"))


def stream_future_order_alerts(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Append an alert for every arriving order dated after ``as_of`` (fixed for the run)."""
    folder = job_folder(spark, f"stream_future_order_alerts-{_digits(as_of)}", raw_dir)
    stream = future_order_stream(read_arriving(spark, raw_dir, "orders", max_files_per_trigger), as_of)
    _run(stream.writeStream.format("parquet").option("path", f"{folder}/alerts").outputMode("append"),
         f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/alerts")


def hourly_order_stream(orders: DataFrame, as_of: str = DEFAULT_AS_OF,
                        lateness: str = "120 days") -> DataFrame:
    """Distinct orders per clock hour of order time, accepting rows up to ``lateness`` late.

    Unparseable dates and dates after ``as_of`` are dropped before the watermark,
    so they never move event time.
    """
    parsed = with_parsed_order_date(orders.withColumnRenamed("order_date", "raw_order_date"),
                                    "raw_order_date", "order_time", None)
    valid = parsed.filter(F.col("order_time").isNotNull() & (F.col("order_time") <= as_timestamp(as_of)))
    # Event time is the wall-clock order time placed on the UTC time line, so hour
    # windows fall on wall-clock hours whatever the session time zone is.
    epoch = as_timestamp(EPOCH_TEXT)
    event = valid.withColumn("event_time", F.timestamp_seconds(seconds_between(epoch, F.col("order_time"))))
    distinct = (event.withWatermark("event_time", lateness)
                .dropDuplicates(["order_id", "customer_id", "raw_order_date", "status", "region_code",
                                 "event_time"]))
    window_start = from_epoch_seconds(F.unix_seconds(F.col("window.start")))
    return (distinct.groupBy(F.window("event_time", "1 hour"))
            .agg(F.count(F.lit(1)).alias("order_count"))
            .select(window_start.alias("window_start"), "order_count"))


def _latest(updates: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Current result of an update log: the newest row per key, tombstones removed."""
    newest = updates.groupBy(*keys).agg(F.max("batch").alias("batch"))
    current = updates.join(newest, [*keys, "batch"])
    if "deleted" in updates.columns:
        current = current.filter(~F.col("deleted"))
    return current.select(*keys, *values)


def stream_hourly_order_counts(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Orders per hour of order time, updated as rows arrive up to 120 days late."""
    _stateful_store(spark)
    folder = job_folder(spark, f"stream_hourly_order_counts-{_digits(as_of)}", raw_dir)
    stream = hourly_order_stream(read_arriving(spark, raw_dir, "orders", max_files_per_trigger), as_of)

    def store(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, f"{folder}/updates/batch={batch_id}")

    _run(stream.writeStream.outputMode("update").foreachBatch(store), f"{folder}/checkpoint")
    updates = read_batches(spark, f"{folder}/updates", HOURLY_UPDATES)
    return _latest(updates, ["window_start"], ["order_count"])


# ---------------------------------------------------------------- multi-table streams

def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table stored as ``batch=<id>`` folders, read with a fixed schema plus ``batch``."""
    return spark.read.schema(T.StructType(schema.fields + [T.StructField("batch", T.LongType())])).parquet(path)


REGIONAL_UPDATES = T.StructType([T.StructField("region_code", T.StringType()),
                                 T.StructField("order_day", T.DateType()),
                                 T.StructField("revenue", T.DecimalType(38, 5)),
                                 T.StructField("deleted", T.BooleanType())])
DAILY_UPDATES = T.StructType([T.StructField("order_day", T.DateType()),
                              T.StructField("total_orders", T.LongType()),
                              T.StructField("revenue", T.DecimalType(38, 5)),
                              T.StructField("unique_customers", T.LongType()),
                              T.StructField("deleted", T.BooleanType())])
HOURLY_UPDATES = T.StructType([T.StructField("window_start", T.TimestampNTZType()),
                               T.StructField("order_count", T.LongType())])
COUNTS = T.StructType([T.StructField("table_name", T.StringType()),
                       T.StructField("metric", T.StringType()),
                       T.StructField("v", T.LongType())])

def _with_order_day(orders: DataFrame) -> DataFrame:
    parsed = with_parsed_order_date(orders, "order_date", "_order_ts", None)
    return parsed.withColumn("order_day", F.to_date("_order_ts")).drop("_order_ts")


#: Order numbers per folder of stored orders and lines.  Numbers ascend roughly with time, so a
#: batch touches few of these ranges.
ORDERS_PER_RANGE = 10_000_000


def _order_range() -> Column:
    return F.floor(F.col("order_id") / F.lit(ORDERS_PER_RANGE)).cast("long")


def _ranges_of(orders: DataFrame) -> list[int]:
    """Ranges that hold the ``order_id`` values: at most one number per :data:`ORDERS_PER_RANGE` orders."""
    return sorted(r[0] for r in orders.select(_order_range()).distinct().collect())


def _within_ranges(stored: DataFrame, wanted: DataFrame) -> DataFrame:
    """Stored rows in the ranges of the ``wanted`` orders; folders of other ranges are not read."""
    return stored.filter(F.col("order_range").isin(_ranges_of(wanted)))


class _Bronze:
    """Raw rows of every batch so far, stored per batch under ``folder/bronze``.

    Orders and lines are partitioned by range of order numbers, so a batch reads the ranges it
    touches instead of all that is stored.  Orders also keep their parsed order day, are partitioned
    by its month and sorted by day, so the orders of given days are found without re-parsing any.
    A folder per day would give a large batch hundreds of small files per task.
    """

    def __init__(self, spark: SparkSession, folder: str, tables: list[str]):
        self.spark, self.folder, self.tables = spark, folder, tables

    @staticmethod
    def _schema(name: str) -> T.StructType:
        fields = list(RAW_TABLES[name][1].fields)
        if name in ("orders", "order_items"):
            fields.append(T.StructField("order_range", T.LongType()))
        if name == "orders":
            fields += [T.StructField("order_day", T.DateType()), T.StructField("order_month", T.StringType())]
        return T.StructType(fields)

    def store(self, batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        new = {}
        for name in self.tables:
            path = f"{self.folder}/bronze/{name}/batch={batch_id}"
            rows = part_of(batch, name)
            if name == "orders":
                days = _with_order_day(rows).withColumn("order_range", _order_range()).withColumn("order_month", month_key("order_day"))
                write_table(days.sortWithinPartitions("order_range", "order_month", "order_day"), path,
                            partition_by=["order_range", "order_month"])
            elif name == "order_items":
                write_table(rows.withColumn("order_range", _order_range()), path, partition_by=["order_range"])
            else:
                write_table(rows, path)
            new[name] = read_table(self.spark, path, self._schema(name))
        return new

    def upto(self, name: str, batch_id: int) -> DataFrame:
        schema = self._schema(name)
        rows = read_batches(self.spark, f"{self.folder}/bronze/{name}", schema)
        return rows.filter(F.col("batch") <= batch_id).select(*schema.fieldNames())


def _run_tagged(spark: SparkSession, raw_dir: str, folder: str, tables: list[str], handle,
                max_files_per_trigger: int | None) -> None:
    stream = tagged_union(spark, raw_dir, tables, max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            handle(batch, batch_id)
        finally:
            batch.unpersist()

    _run(stream.writeStream.foreachBatch(each), f"{folder}/checkpoint")


def _touched_days(orders_upto: DataFrame, new: dict[str, DataFrame]) -> DataFrame:
    """Order days whose result may change: days of every stored version of an order id
    that arrived in this batch or whose lines did."""
    ids = new["orders"].select("order_id").unionByName(new["order_items"].select("order_id")).distinct()
    return (_within_ranges(orders_upto, ids).join(ids, "order_id", "left_semi").select("order_day")
            .filter(F.col("order_day").isNotNull()).distinct())


def _loaded_on_days(orders_upto: DataFrame, items_upto: DataFrame, days: DataFrame):
    """Loaded orders and lines (load rules applied) of the orders dated on ``days``.

    The days come to the driver, at most one value per calendar day, and their months select folders.
    """
    wanted = [r[0] for r in days.collect()]
    months = sorted({f"{day.year:04d}-{day.month:02d}" for day in wanted})
    on_days = (orders_upto.filter(F.col("order_month").isin(months) & F.col("order_day").isin(wanted))
               .select("order_id").distinct())
    touched = F.col("order_range").isin(_ranges_of(on_days))
    versions = orders_upto.filter(touched).join(on_days, "order_id", "left_semi").select(*RAW_ORDER_COLUMNS)
    orders = L.order_rules(versions)
    lines = items_upto.filter(touched).join(on_days, "order_id", "left_semi").select(*RAW_ORDER_ITEMS.fieldNames())
    items = L.item_rules(lines, orders)
    loaded_orders = orders.filter(F.col("rule").isNull()).drop("rule")
    loaded_items = items.filter(F.col("rule").isNull()).drop("rule")
    return loaded_orders, loaded_items


def _with_tombstones(spark: SparkSession, folder: str, fresh: DataFrame, days: DataFrame,
                     keys: list[str], batch_id: int, schema: T.StructType) -> DataFrame:
    """Fresh rows for the touched days plus deletions of keys that disappeared from them."""
    out = fresh.withColumn("deleted", F.lit(False))
    if batch_id > 0:
        previous = read_batches(spark, f"{folder}/updates", schema).filter(F.col("batch") < batch_id)
        cur = _latest(previous, keys, [c for c in fresh.columns if c not in keys])
        gone = (cur.join(F.broadcast(days), "order_day", "left_semi")
                .join(fresh.select(*keys), keys, "left_anti")
                .withColumn("deleted", F.lit(True)))
        out = out.unionByName(gone)
    return out.select(*schema.fieldNames())


def regional_daily_revenue_stream(spark: SparkSession, raw_dir: str,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily revenue per region, kept current while orders and lines arrive in any order."""
    folder = job_folder(spark, "stream_regional_daily_revenue", raw_dir)
    bronze = _Bronze(spark, folder, ["orders", "order_items"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = bronze.store(batch, batch_id)
        orders_upto, items_upto = bronze.upto("orders", batch_id), bronze.upto("order_items", batch_id)
        days = _touched_days(orders_upto, new).checkpoint(eager=True)
        orders, items = _loaded_on_days(orders_upto, items_upto, days)
        per_order = (items.withColumn("revenue", line_revenue()).groupBy("order_id")
                     .agg(F.sum("revenue").cast(REVENUE_SUM_TYPE).alias("revenue")))
        fresh = (orders.select("order_id", "region_code", F.to_date("order_date").alias("order_day"))
                 .join(per_order, "order_id")
                 .groupBy("region_code", "order_day")
                 .agg(F.sum("revenue").cast(REVENUE_SUM_TYPE).alias("revenue")))
        rows = _with_tombstones(spark, folder, fresh, days, ["region_code", "order_day"], batch_id,
                                REGIONAL_UPDATES)
        write_table(rows, f"{folder}/updates/batch={batch_id}")

    _run_tagged(spark, raw_dir, folder, ["orders", "order_items"], handle, max_files_per_trigger)
    current = _latest(read_batches(spark, f"{folder}/updates", REGIONAL_UPDATES),
                      ["region_code", "order_day"], ["revenue"])
    return current.select("region_code", F.col("order_day").alias("order_date"),
                          money("revenue").alias("daily_revenue"))


def daily_summary_stream(spark: SparkSession, raw_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Per order day: orders, revenue and distinct customers, kept current as data arrives."""
    folder = job_folder(spark, "stream_daily_summary", raw_dir)
    bronze = _Bronze(spark, folder, ["orders", "order_items"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = bronze.store(batch, batch_id)
        orders_upto, items_upto = bronze.upto("orders", batch_id), bronze.upto("order_items", batch_id)
        days = _touched_days(orders_upto, new).checkpoint(eager=True)
        orders, items = _loaded_on_days(orders_upto, items_upto, days)
        per_order = (items.withColumn("revenue", line_revenue()).groupBy("order_id")
                     .agg(F.sum("revenue").cast(REVENUE_SUM_TYPE).alias("revenue")))
        fresh = (orders.select("order_id", "customer_id", F.to_date("order_date").alias("order_day"))
                 .join(per_order, "order_id", "left")
                 .groupBy("order_day")
                 .agg(F.count(F.lit(1)).alias("total_orders"),
                      F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE_SUM_TYPE).alias("revenue"),
                      F.countDistinct("customer_id").alias("unique_customers")))
        rows = _with_tombstones(spark, folder, fresh, days, ["order_day"], batch_id, DAILY_UPDATES)
        write_table(rows, f"{folder}/updates/batch={batch_id}")

    _run_tagged(spark, raw_dir, folder, ["orders", "order_items"], handle, max_files_per_trigger)
    current = _latest(read_batches(spark, f"{folder}/updates", DAILY_UPDATES), ["order_day"],
                      ["total_orders", "revenue", "unique_customers"])
    return current.select("order_day", F.col("total_orders").cast("bigint"),
                          money("revenue").alias("total_revenue"),
                          F.col("unique_customers").cast("bigint"))


def _pending_orphans(spark: SparkSession, folder: str, bronze: _Bronze, new: dict[str, DataFrame],
                     batch_id: int) -> DataFrame:
    """Lines whose order has not arrived by this batch, updated from the previous batch."""
    order_ids = _within_ranges(bronze.upto("orders", batch_id), new["order_items"]).select("order_id").distinct()
    fresh = new["order_items"].join(order_ids, "order_id", "left_anti").select(*RAW_ORDER_ITEMS.fieldNames())
    if batch_id == 0:
        return fresh
    before = read_table(spark, f"{folder}/pending/batch={batch_id - 1}", RAW_ORDER_ITEMS)
    still = before.join(new["orders"].select("order_id").distinct(), "order_id", "left_anti")
    return still.unionByName(fresh)


def _orphans_left(spark: SparkSession, folder: str, bronze: _Bronze) -> DataFrame:
    """Pending lines of the last batch that had any, without those whose order has come since.

    A batch that leaves nothing pending stores no rows, so the last rows can be out of date.
    """
    pending = read_batches(spark, f"{folder}/pending", RAW_ORDER_ITEMS)
    newest = pending.agg(F.max("batch")).scalar()
    last = pending.filter(F.col("batch") == newest)
    orders = read_batches(spark, f"{folder}/bronze/orders", bronze._schema("orders"))
    return (last.join(_within_ranges(orders, last).select("order_id").distinct(), "order_id", "left_anti")
            .select(*RAW_ORDER_ITEMS.fieldNames()))


def orphan_item_stream(spark: SparkSession, raw_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines whose order never arrives; a line stops being pending when its order arrives."""
    folder = job_folder(spark, "stream_orphan_items", raw_dir)
    bronze = _Bronze(spark, folder, ["orders", "order_items"])
    def handle(batch: DataFrame, batch_id: int) -> None:
        new = bronze.store(batch, batch_id)
        write_table(_pending_orphans(spark, folder, bronze, new, batch_id),
                    f"{folder}/pending/batch={batch_id}")

    _run_tagged(spark, raw_dir, folder, ["orders", "order_items"], handle, max_files_per_trigger)
    return _orphans_left(spark, folder, bronze)


def quality_count_stream(spark: SparkSession, raw_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Running issue counters over all four raw tables read as streams."""
    folder = job_folder(spark, "stream_quality_counts", raw_dir)
    tables = ["customers", "products", "orders", "order_items"]
    bronze = _Bronze(spark, folder, tables)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = bronze.store(batch, batch_id)
        parsed = with_parsed_order_date(new["orders"].drop("order_day", "order_month", "order_range"), "order_date", "order_ts", "date_fixed")
        names = clean_product_name("product_name")
        counts = [
            parsed.agg(F.count_if(F.col("date_fixed")).alias("v")).select(
                F.lit("orders").alias("table_name"), F.lit("dates_fixed").alias("metric"), "v"),
            parsed.agg(F.count_if(F.col("order_ts").isNull()).alias("v")).select(
                F.lit("orders").alias("table_name"), F.lit("dates_unparseable").alias("metric"), "v"),
            new["orders"].agg(F.count_if(is_blank("customer_id")).alias("v")).select(
                F.lit("orders").alias("table_name"), F.lit("customers_filled").alias("metric"), "v"),
            new["products"].agg(F.count_if(F.coalesce(names != F.col("product_name"), F.lit(False))).alias("v"))
                .select(F.lit("products").alias("table_name"), F.lit("names_changed").alias("metric"), "v"),
            new["customers"].agg(F.count_if(~email_is_valid("email")).alias("v")).select(
                F.lit("customers").alias("table_name"), F.lit("invalid_emails").alias("metric"), "v"),
        ]
        out = counts[0]
        for c in counts[1:]:
            out = out.unionByName(c)
        write_table(out.withColumn("v", F.col("v").cast("bigint")), f"{folder}/counts/batch={batch_id}")
        write_table(_pending_orphans(spark, folder, bronze, new, batch_id),
                    f"{folder}/pending/batch={batch_id}")

    _run_tagged(spark, raw_dir, folder, tables, handle, max_files_per_trigger)
    counts = (read_batches(spark, f"{folder}/counts", COUNTS).groupBy("table_name", "metric")
              .agg(F.sum("v").cast("bigint").alias("value")))
    orphans = (_orphans_left(spark, folder, bronze).agg(F.count(F.lit(1)).cast("bigint").alias("value"))
               .select(F.lit("order_items").alias("table_name"), F.lit("orphans_dropped").alias("metric"),
                       "value"))
    return counts.unionByName(orphans)


# Names under which the jobs are run.
stream_regional_daily_revenue = regional_daily_revenue_stream
stream_daily_summary = daily_summary_stream
stream_orphan_items = orphan_item_stream
stream_quality_counts = quality_count_stream
