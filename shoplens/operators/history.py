"""Every version an order has had, from the export and the batches that followed it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.loading import deduplicate_raw_orders

CONTENTS = ("customer_id", "order_date", "status", "region_code")


def order_version_history(raw_orders: DataFrame, order_batches: DataFrame) -> DataFrame:
    """One row per order and version, numbered from 1, with the change that replaced it.

    The exported row comes first (change 0); an order exported with conflicting rows starts
    with its first change instead.  Re-sent changes count once, and a change that leaves all
    contents as they were is no version.  Nothing is cleaned.
    """
    exported, _ = deduplicate_raw_orders(raw_orders)
    columns = ["order_id", "change_id", "batch_no", *CONTENTS]
    rows = (exported.withColumn("change_id", F.lit(0).cast("long")).withColumn("batch_no", F.lit(0)).select(*columns)
            .unionByName(order_batches.select(*columns).dropDuplicates(["change_id"])))
    w = Window.partitionBy("order_id").orderBy("change_id")
    changed = F.lag("change_id").over(w).isNull()
    for c in CONTENTS:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    versions = rows.withColumn("_changed", changed).filter("_changed")
    return (versions.withColumn("version", F.row_number().over(w)).withColumn("replaced_by", F.lead("change_id").over(w))
            .select("order_id", "version", "change_id", "batch_no", *CONTENTS, "replaced_by",
                    F.col("replaced_by").isNull().alias("is_current")))
