"""Streaming jobs over export files that arrive in several parts, with a stop in between.

The raw tables are cut into parts written as separate export files; some lines
arrive before their orders.  Each job runs once on the first files, stops, and
runs again after the rest arrive.  The final result must equal the DuckDB
statement of the job over the whole tables.
"""

from __future__ import annotations

import datetime as dt
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplens.streaming import jobs as S
from shoplens.streaming import jobs_sql

TABLES = ["shop_customers", "shop_products", "shop_orders", "shop_order_items"]


def _write_part(table, folder, stem, index):
    pq.write_table(table, f"{folder}/{stem}-{index:02d}.parquet")


def _split(data_root, folder, parts=3, newest_orders_first=True):
    """Cut every raw table of sf0.001 into ``parts`` files; return the files of each phase."""
    first, later = [], []
    for stem in TABLES:
        table = pq.read_table(f"{data_root}/sf0.001/{stem}.parquet")
        size = -(-table.num_rows // parts)
        chunks = [table.slice(i * size, size) for i in range(parts)]
        if stem == "shop_orders" and newest_orders_first:
            chunks = chunks[::-1]  # the newest orders first, so early lines wait for their order
        for i, chunk in enumerate(chunks):
            (first if i == 0 else later).append((chunk, stem, i))
    return first, later


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    for t in TABLES + ["report_requests"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_root}/sf0.001/{t}.parquet'")
    return con


def _normal(rows):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


@pytest.fixture(autouse=True)
def several_ranges(monkeypatch):
    """Ranges small enough that the stored orders of these tests fill several."""
    monkeypatch.setattr(S, "ORDERS_PER_RANGE", 400)


JOBS = {
    "stream_clean_orders": S.stream_clean_orders,
    "stream_future_order_alerts": S.stream_future_order_alerts,
    "stream_hourly_order_counts": S.stream_hourly_order_counts,
    "stream_orphan_items": S.stream_orphan_items,
    "stream_quality_counts": S.stream_quality_counts,
    "stream_regional_daily_revenue": S.stream_regional_daily_revenue,
    "stream_daily_summary": S.stream_daily_summary,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_stream_with_restart(spark, duck, data_root, scratch, name):
    # Event-time jobs get the files in export order: rows are at most 90 days late there,
    # while reversing the file order would make older rows arrive far behind the watermark.
    first, later = _split(data_root, scratch, newest_orders_first=name != "stream_hourly_order_counts")
    for chunk, stem, i in first:
        _write_part(chunk, scratch, stem, i)
    JOBS[name](spark, scratch, max_files_per_trigger=1).collect()
    for chunk, stem, i in later:
        _write_part(chunk, scratch, stem, i)
    got = JOBS[name](spark, scratch, max_files_per_trigger=1).collect()
    expected = duck.execute(getattr(jobs_sql, name.upper() + "_SQL")).fetchall()
    assert _normal(got) == _normal(expected)
    again = JOBS[name](spark, scratch, max_files_per_trigger=1).collect()
    assert _normal(again) == _normal(expected)


def test_no_orphans_once_the_last_order_has_arrived(spark, data_root, scratch):
    orders = pq.read_table(f"{data_root}/sf0.001/shop_orders.parquet")
    items = pq.read_table(f"{data_root}/sf0.001/shop_order_items.parquet")
    known = set(orders["order_id"].to_pylist())
    items = items.filter(pa.array([i in known for i in items["order_id"].to_pylist()])).slice(0, 200)
    _write_part(orders.slice(0, 0), scratch, "shop_orders", 0)
    _write_part(items, scratch, "shop_order_items", 0)
    assert len(S.stream_orphan_items(spark, scratch).collect()) == 200
    _write_part(orders, scratch, "shop_orders", 1)
    assert S.stream_orphan_items(spark, scratch).collect() == []


def test_stored_orders_have_a_folder_per_month_not_per_day(spark, scratch):
    bronze = S._Bronze(spark, scratch, ["orders"])
    # orders made up for the test, one of them with a date that cannot be read
    rows = [(i, "1", f"2024-{1 + i % 2:02d}-{1 + i % 28:02d} 10:00:00", "PLACED", "N") for i in range(56)] + [(56, "1", "soon", "PLACED", "N")]
    batch = spark.createDataFrame(rows, S.RAW_TABLES["orders"][1]).coalesce(1)
    new = bronze.store(batch.select(F.lit("orders").alias("source"), F.struct(*batch.columns).alias("orders")), 0)["orders"]
    assert len(new.inputFiles()) == 3
    assert new.filter("order_day is null").count() == 1
    day = spark.createDataFrame([(dt.date(2024, 2, 4),)], "order_day date")
    orders, _ = S._loaded_on_days(bronze.upto("orders", 0), spark.createDataFrame([], S._Bronze._schema("order_items")), day)
    assert sorted(r.order_id for r in orders.collect()) == [3, 31]


@pytest.mark.parametrize("name", ["stream_daily_summary", "stream_quality_counts"])
def test_a_stream_over_many_days_stores_few_files(spark, scratch, name):
    # orders made up for the test: one on each of fifty days of two months
    days = [dt.date(2024, 1, 10) + dt.timedelta(i) for i in range(50)]
    rows = {"orders": [(i, "1", f"{day} 10:00:00", "PLACED", "N") for i, day in enumerate(days)],
            "order_items": [(i, i, 1, 1, None, None) for i in range(50)], "customers": [], "products": []}
    for table, (stem, schema) in S.RAW_TABLES.items():
        spark.createDataFrame(rows[table], schema).coalesce(1).write.parquet(f"{scratch}/raw/{stem}.parquet")
    assert JOBS[name](spark, f"{scratch}/raw").count() == {"stream_daily_summary": 50, "stream_quality_counts": 6}[name]
    stored = S.read_batches(spark, f"{S.job_folder(spark, name, f'{scratch}/raw')}/bronze/orders", S._Bronze._schema("orders"))
    assert stored.count() == 50 and len(stored.inputFiles()) == 2


def test_a_batch_reads_the_ranges_it_touches(spark, scratch):
    bronze = S._Bronze(spark, scratch, ["order_items"])
    lines = [(i, order, 1, 1, None, None) for i, order in enumerate((5, 399, 400, 9000))]
    batch = spark.createDataFrame(lines, S.RAW_ORDER_ITEMS)
    with_range = batch.withColumn("order_range", S._order_range())
    with_range.write.partitionBy("order_range").parquet(f"{scratch}/bronze/order_items/batch=0")
    found = S._within_ranges(bronze.upto("order_items", 0), spark.createDataFrame([(399,), (9100,)], "order_id long"))
    assert sorted(r.order_id for r in found.collect()) == [5, 399, 9000]
    folders = found._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: ")[1]
    assert re.search(r"order_range#\d+L? IN \(0,22\)", folders)
