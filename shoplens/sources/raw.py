"""Readers for the shop's raw exports, always with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.schemas import (RAW_CLUB_PURCHASES, RAW_ORDER_BATCHES, RAW_ORDER_ITEM_BATCHES, RAW_REPORT_REQUESTS,
                              RAW_SALES_LEDGER, RAW_TABLES)
from shoplens.tables import ShopTables


def raw_table_path(raw_dir: str, table: str) -> str:
    """Path of one raw export (``customers``, ``products``, ``orders``, ``order_items``)."""
    stem, _ = RAW_TABLES[table]
    return f"{raw_dir.rstrip('/')}/{stem}.parquet"


def read_raw_table(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """One raw export as stored, read with its declared schema (no inference)."""
    _, schema = RAW_TABLES[table]
    return spark.read.schema(schema).parquet(raw_table_path(raw_dir, table))


def read_raw_tables(spark: SparkSession, raw_dir: str) -> ShopTables:
    """The four raw exports found in ``raw_dir``."""
    return ShopTables(**{name: read_raw_table(spark, raw_dir, name) for name in RAW_TABLES})


def read_report_requests(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Report requests typed by staff, as stored."""
    return spark.read.schema(RAW_REPORT_REQUESTS).parquet(
        f"{raw_dir.rstrip('/')}/report_requests.parquet")


def read_order_batches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders that arrived in batches after the export, as stored."""
    return spark.read.schema(RAW_ORDER_BATCHES).parquet(f"{raw_dir.rstrip('/')}/shop_order_batches.parquet")


def read_order_item_batches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order lines that arrived in batches after the export, as stored."""
    return spark.read.schema(RAW_ORDER_ITEM_BATCHES).parquet(f"{raw_dir.rstrip('/')}/shop_order_item_batches.parquet")


def read_sales_ledger(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lines sold in the years before the export, as stored."""
    return spark.read.schema(RAW_SALES_LEDGER).parquet(f"{raw_dir.rstrip('/')}/shop_sales_ledger.parquet")


def read_club_purchases(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products bought by club members, as stored."""
    return spark.read.schema(RAW_CLUB_PURCHASES).parquet(f"{raw_dir.rstrip('/')}/shop_club_purchases.parquet")


def read_raw_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A raw export delivered as a headered CSV file or folder, its columns found by name.

    Padding is kept and order dates and order customer ids stay text; only an
    absent field is NULL.
    """
    from shoplens.sources.csv import read_csv

    _, schema = RAW_TABLES[table]
    return read_csv(spark, path, schema)


def read_raw_csv_tables(spark: SparkSession, folder: str) -> ShopTables:
    """The four raw exports as ``customers.csv``, ``products.csv``, ``orders.csv`` and
    ``order_items.csv`` in ``folder``."""
    return ShopTables(**{name: read_raw_csv(spark, f"{folder.rstrip('/')}/{name}.csv", name)
                         for name in RAW_TABLES})
