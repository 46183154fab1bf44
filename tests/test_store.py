"""How loaded tables are stored: joins by order without a shuffle, months in files of their own."""

from __future__ import annotations

import datetime as dt

import pytest

from shop_fixture import raw_shop
from shoplens.operators import analyses as A
from shoplens.operators.loading import loaded_tables
from shoplens.plans.jobs import store_loaded_tables
from shoplens.session import LINES_PER_PARTITION, partitions_for, shuffle_partitions
from shoplens.sources.store import read_shop_tables, write_shop_tables


@pytest.fixture()
def stored(spark, scratch):
    """The folder of the loaded small shop."""
    write_shop_tables(loaded_tables(raw_shop(spark)), scratch, buckets=3)
    return scratch


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_orders_and_lines_meet_without_a_shuffle(spark, stored):
    t = read_shop_tables(spark, stored)
    joined = t.orders.hint("merge").join(A.order_revenue(t), "order_id")
    assert "SortMergeJoin" in plan(joined) and "Exchange" not in plan(joined)
    assert joined.count() == t.order_items.select("order_id").distinct().count()


def test_tables_read_back_in_a_session_that_does_not_know_them(spark, stored):
    before = {name: sorted(map(str, df.collect())) for name, df in read_shop_tables(spark, stored).as_dict().items()}
    for table in spark.catalog.listTables():
        if table.name.startswith("shoplens_order"):
            spark.sql(f"DROP TABLE {table.name}")
    t = read_shop_tables(spark, stored)
    assert {name: sorted(map(str, df.collect())) for name, df in t.as_dict().items()} == before
    assert before == {name: sorted(map(str, df.collect())) for name, df in loaded_tables(raw_shop(spark)).as_dict().items()}
    assert "Exchange" not in plan(A.order_revenue(t))


def test_a_load_has_buckets_for_its_size_not_for_the_session(spark, scratch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        tables = store_loaded_tables(spark, raw_shop(spark), scratch)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "64"
        assert read_shop_tables(spark, tables).orders.hint("merge").join(
            read_shop_tables(spark, tables).order_items, "order_id").rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_partitions_grow_with_the_lines(spark):
    before, cores = shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    for lines, expected in ((0, cores), (100 * LINES_PER_PARTITION, 100), (100 * LINES_PER_PARTITION + 1, 101)):
        with partitions_for(spark, lines):
            assert shuffle_partitions(spark) == expected
    assert shuffle_partitions(spark) == before


def test_nothing_stored_yet(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_shop_tables(spark, scratch)
