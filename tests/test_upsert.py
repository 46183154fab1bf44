"""Merging batches: late orders, corrected orders and a stop before the commit."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.operators.loading import checked_orders
from shoplens.plans import jobs
from shoplens.schemas import RAW_ORDER_BATCHES, RAW_ORDER_ITEM_BATCHES
from shoplens.sources.raw import read_order_batches, read_order_item_batches, read_raw_tables

from shop_fixture import raw_shop, write_raw


def _order(number, status="PLACED", change=1):
    return change, 1, number, "1", "2025-02-01 10:00:00", status, "NORTH"


def _line(item, order, quantity=1, change=1):
    return change, 1, item, order, 10, quantity, Decimal("5.00"), Decimal("0.0")


def _merge(spark, root, orders, lines):
    t = jobs.upsert_order_batch(spark, root, spark.createDataFrame(orders, RAW_ORDER_BATCHES),
                                spark.createDataFrame(lines, RAW_ORDER_ITEM_BATCHES))
    return {r.order_id: r.status for r in t.orders.collect()}, {r.item_id: r.quantity for r in t.order_items.collect()}


def test_lines_wait_for_their_order(spark, scratch):
    jobs.start_versions(spark, scratch, raw_shop(spark))  # line 7 belongs to the missing order 999
    first = {r.item_id for r in jobs.read_version(spark, scratch, 0).order_items.collect()}
    orders, lines = _merge(spark, scratch, [_order(200, "LOST")], [_line(20, 200), _line(21, 201), _line(1, 100, 9)])
    assert 200 not in orders and set(lines) == first and lines[1] == 9
    orders, lines = _merge(spark, scratch, [_order(200), _order(201), _order(999)], [_line(21, 201, 4)])
    assert {200, 201, 999} <= set(orders)
    assert set(lines) == first | {7, 20, 21} and lines[21] == 4


def test_newest_usable_change_counts(spark, scratch):
    jobs.start_versions(spark, scratch, raw_shop(spark))
    orders, lines = _merge(spark, scratch, [_order(200, "PLACED", 1), _order(200, "SHIPPED", 2), _order(200, "LOST", 3)],
                           [_line(20, 200, 5, 2), _line(20, 200, 4, 1), _line(20, 200, 5, 2)])
    assert orders[200] == "SHIPPED" and lines[20] == 5
    orders, lines = _merge(spark, scratch, [_order(200, "LOST", 4)], [_line(22, 200, 1, 5)])
    assert orders[200] == "SHIPPED" and {20, 22} <= set(lines)  # a broken change leaves the order as it is


def test_only_changed_rows_are_written(spark, scratch):
    jobs.start_versions(spark, scratch, raw_shop(spark))
    _merge(spark, scratch, [_order(200)], [_line(20, 200)])
    assert [r.order_id for r in spark.read.parquet(f"{scratch}/v1/orders").collect()] == [200]
    assert [r.item_id for r in spark.read.parquet(f"{scratch}/v1/order_items").collect()] == [20]


def test_stop_before_commit_keeps_the_last_version(spark, scratch, monkeypatch):
    jobs.start_versions(spark, scratch, raw_shop(spark))
    _merge(spark, scratch, [_order(200)], [_line(20, 200)])
    write = jobs.write_table
    for stop in ("/v2/orders", "/v2/order_items", "/v2/waiting", "/committed/2"):
        def failing(df, path, stop=stop):
            if path.endswith(stop):
                raise RuntimeError("stopped")
            write(df, path)
        monkeypatch.setattr(jobs, "write_table", failing)
        with pytest.raises(RuntimeError):
            _merge(spark, scratch, [_order(201)], [_line(21, 201)])
        assert jobs.current_version(spark, scratch) == 1
    monkeypatch.setattr(jobs, "write_table", write)
    orders, lines = _merge(spark, scratch, [_order(201)], [_line(21, 201)])
    assert {200, 201} <= set(orders) and {20, 21} <= set(lines)


def test_late_rows_of_a_merged_batch_arrive(spark, scratch):
    raw = raw_shop(spark)
    write_raw(spark, raw, scratch)
    store = lambda orders, lines: (
        spark.createDataFrame(orders, RAW_ORDER_BATCHES).write.mode("overwrite").parquet(f"{scratch}/shop_order_batches.parquet"),
        spark.createDataFrame(lines, RAW_ORDER_ITEM_BATCHES).write.mode("overwrite").parquet(f"{scratch}/shop_order_item_batches.parquet"))
    status = lambda: {r.order_id: r.status for r in jobs.incremental_order_upsert(spark, scratch).collect()}
    store([_order(200, "SHIPPED", 5)], [])
    assert status()[200] == "SHIPPED"
    store([_order(200, "SHIPPED", 5), _order(200, "PLACED", 2), _order(201, "PLACED", 3)], [_line(20, 200)])
    found = status()
    assert found[201] == "PLACED" and found[200] == "SHIPPED"  # an older change stays older, however late it comes
    root = jobs.job_folder(spark, "incremental_order_upsert", scratch)
    version = jobs.current_version(spark, root)
    assert 20 in {r.item_id for r in jobs.read_version(spark, root, version).order_items.collect()}
    assert status() == found and jobs.current_version(spark, root) == version


def test_all_batches_give_each_order_its_newest_usable_row(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = {r.order_id: tuple(r) for r in jobs.incremental_order_upsert(spark, folder).collect()}
    raw = read_raw_tables(spark, folder)
    expected = {r.order_id: tuple(r) for r in jobs.L.loaded_tables(raw).orders.collect()}
    changes = checked_orders(read_order_batches(spark, folder).withColumn("key_conflict", F.lit(False)))
    columns = raw.orders.columns
    for r in sorted(changes.filter("rule is null").collect(), key=lambda r: r.change_id):
        expected[r.order_id] = tuple(r[c] for c in columns)
    assert got == expected
    root = jobs.job_folder(spark, "incremental_order_upsert", folder)
    merged = jobs.read_version(spark, root, jobs.current_version(spark, root)).order_items.collect()
    newest = {r.item_id: tuple(r) for r in raw.order_items.collect()}
    for r in sorted(read_order_item_batches(spark, folder).collect(), key=lambda r: r.change_id):
        newest[r.item_id] = tuple(r)[2:]
    assert {r.item_id: tuple(r) for r in merged} == {i: row for i, row in newest.items() if row[1] in expected}


def test_folded_versions_read_the_same(spark, scratch, monkeypatch):
    seen = []
    for every in (100, 2, 1):
        monkeypatch.setattr(jobs, "FOLD_EVERY", every)
        root = f"{scratch}/{every}"
        jobs.start_versions(spark, root, raw_shop(spark))
        seen.append([_merge(spark, root, [_order(200, status, change), _order(200 + change, "PLACED", change)],
                            [_line(20, 200, change, change)])
                     for change, status in ((3, "SHIPPED"), (2, "PLACED"), (5, "DELIVERED"))])
    assert seen[0] == seen[1] == seen[2]
    orders, lines = seen[0][-1]
    assert orders[200] == "DELIVERED" and {202, 203, 205} <= set(orders) and lines[20] == 5
    assert seen[0][1][0][200] == "SHIPPED"  # the older change came later
