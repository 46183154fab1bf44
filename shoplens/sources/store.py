"""Stored (loaded) tables: Parquet folders that each job run replaces.

Sets of tables that others read meanwhile are replaced as a whole.  A new generation goes to a
folder of its own, and a small mark written last makes it the current one.  Readers see all of
the old tables or all of the new ones, also while a job writes or after it stopped half-way.
Earlier generations stay until their owner deletes them, so readers that began earlier can finish.

Orders and order lines are both stored in buckets of their order number, so joins between them and
sums per order need no shuffle, and in a folder per order month, so that readers of a few months skip
the files of all others.  Spark knows buckets by a catalog table alone, so each generation has one of
its own for both; it is registered again in a session whose catalog lacks it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import month_key
from shoplens.schemas import LOADED_TABLES
from shoplens.session import shuffle_partitions
from shoplens.tables import ShopTables

#: Loaded tables stored by order number and month.
BY_ORDER = ("orders", "order_items")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet table at ``path`` with ``df``.

    Overwrite mode makes a rerun after a stop produce the same table.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str | list[str], schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*([path] if isinstance(path, str) else path))


def _current(spark: SparkSession, root: str) -> tuple[int, str | None, int | None]:
    """Number, folder name and buckets of the current generation below ``root``; 0 and None without one."""
    try:
        marks = (spark.read.schema("generation int, folder string, buckets int")
                 .option("recursiveFileLookup", "true").parquet(f"{root}/current"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, None, None
    newest = marks.orderBy(F.col("generation").desc(), F.col("folder").desc()).first()
    return tuple(newest) if newest else (0, None, None)


def replace_tables(frames: dict[str, DataFrame], root: str, buckets: int | None = None) -> None:
    """Replace all tables below ``root`` at once; ``frames`` may read the current ones.

    With ``buckets``, frames that have an ``order_month`` are stored by order number and month.
    """
    spark = next(iter(frames.values())).sparkSession
    generation, folder = _current(spark, root)[0] + 1, uuid.uuid4().hex
    for name, df in frames.items():
        path = f"{root}/generations/{folder}/{name}"
        if buckets and "order_month" in df.columns:
            (df.write.format("parquet").partitionBy("order_month").bucketBy(buckets, "order_id")
             .option("path", path).saveAsTable(_table_name(name, folder)))
        else:
            df.write.parquet(path)
    mark = spark.createDataFrame([(generation, folder, buckets)], "generation int, folder string, buckets int")
    mark.coalesce(1).write.parquet(f"{root}/current/{folder}")


def current_folder(spark: SparkSession, root: str) -> str:
    """The folder that holds the current tables below ``root``, one sub-folder each."""
    folder = _current(spark, root)[1]
    if folder is None:
        raise FileNotFoundError(f"no complete tables below {root}")
    return f"{root}/generations/{folder}"


def _table_name(name: str, folder: str) -> str:
    return f"shoplens_{name}_{folder}"


def _table_by_order(spark: SparkSession, name: str, path: str, folder: str, buckets: int) -> DataFrame:
    """A table stored by order number and month, with its buckets known to Spark."""
    table = _table_name(name, folder)
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LOADED_TABLES[name])
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, order_month string) USING parquet "
                  f"PARTITIONED BY (order_month) CLUSTERED BY (order_id) INTO {buckets} BUCKETS LOCATION '{path}'")
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return spark.table(table)


def write_shop_tables(tables: ShopTables, folder: str, buckets: int | None = None) -> None:
    """Replace the four loaded tables below ``folder`` at once.

    Orders and lines get ``buckets`` buckets, by default as many as the session's shuffles have
    partitions.  A line lies in the month of its order.
    """
    buckets = buckets or shuffle_partitions(tables.orders.sparkSession)
    frames = {name: df.select(*LOADED_TABLES[name].fieldNames()) for name, df in tables.as_dict().items()}
    # one task per bucket, so a bucket has one file a month
    orders, items = (frames[name].repartition(buckets, "order_id") for name in BY_ORDER)
    frames["orders"] = orders.withColumn("order_month", month_key("order_date"))
    frames["order_items"] = items.join(frames["orders"].select("order_id", "order_month"), "order_id", "left")
    replace_tables(frames, folder, buckets)


def read_shop_tables(spark: SparkSession, folder: str, since: dt.date | None = None,
                     until: dt.date | None = None) -> ShopTables:
    """The four loaded tables stored below ``folder``.

    With ``since`` or ``until``, orders of earlier or later months and their lines are left out, and
    their files are not read.
    """
    _, generation, buckets = _current(spark, folder)
    if generation is None:
        raise FileNotFoundError(f"no complete tables below {folder}")
    current, tables = f"{folder}/generations/{generation}", {}
    for name, schema in LOADED_TABLES.items():
        if name not in BY_ORDER:
            tables[name] = read_table(spark, f"{current}/{name}", schema)
            continue
        df = _table_by_order(spark, name, f"{current}/{name}", generation, buckets)
        if since is not None:
            df = df.filter(F.col("order_month") >= f"{since:%Y-%m}")
        if until is not None:
            df = df.filter(F.col("order_month") <= f"{until:%Y-%m}")
        tables[name] = df.select(*schema.fieldNames())
    return ShopTables(**tables)


def stored_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``table_name, row_count`` counted from the stored tables themselves."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in read_shop_tables(spark, folder).as_dict().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
