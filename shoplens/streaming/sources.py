"""Raw export files arriving in a folder, read as streams with fixed schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.schemas import RAW_TABLES


def arriving_files(raw_dir: str, table: str) -> str:
    """Glob of a raw table's export files: ``<stem>*.parquet`` in ``raw_dir``."""
    stem, _ = RAW_TABLES[table]
    return f"{raw_dir.rstrip('/')}/{stem}*.parquet"


def read_arriving(spark: SparkSession, raw_dir: str, table: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table as a stream of the export files that land in ``raw_dir``."""
    _, schema = RAW_TABLES[table]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(arriving_files(raw_dir, table))


def tagged_union(spark: SparkSession, raw_dir: str, tables: list[str],
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Several raw tables as one stream: ``source`` names the table, one struct per table.

    One query then tracks the progress of all inputs in one checkpoint, so its
    micro-batches are the unit of exactly-once processing for every table.
    """
    frames = []
    for name in tables:
        df = read_arriving(spark, raw_dir, name, max_files_per_trigger)
        cols = [F.lit(name).alias("source")]
        for other in tables:
            _, schema = RAW_TABLES[other]
            cols.append((F.struct(*df.columns) if other == name
                         else F.lit(None).cast(schema)).alias(other))
        frames.append(df.select(*cols))
    return reduce(lambda a, b: a.unionByName(b), frames)


def part_of(batch: DataFrame, table: str) -> DataFrame:
    """The rows of one table inside a micro-batch of :func:`tagged_union`."""
    return batch.filter(F.col("source") == table).select(f"{table}.*")
