"""Shards of near-equal size through fixed virtual slots and a versioned slot map.

Records are hashed into a fixed number of slots by their text, so copies of a text share a
slot.  Only bytes per slot are gathered; a map says which shard holds each slot.  Growing or
rebalancing edits the map and keeps every older version.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir, run_folder, shuffle_partitions

SLOTS = 4096
#: A slot above a shard's fair share is spread over this many finer slots by record id.
SPLITS = 64


def text_bytes(text: Column) -> Column:
    """Stored size of a record: UTF-8 bytes of its text (null: none) and one separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def slotted(docs: DataFrame, shards: int, slots: int = SLOTS) -> DataFrame:
    """``doc_id, size, text_crc32, virtual_slot, lane`` for every row, nulls and repeated rows included.

    A slot that holds more than one shard's fair share of bytes cannot be placed whole; its
    records go to finer slots chosen by ``doc_id``, numbered from ``slots`` on.  Each slot is
    numbered in lanes, the more the larger it is.
    """
    parts = shuffle_partitions(docs.sparkSession)
    rows = docs.select("doc_id", text_bytes(F.col("text")).alias("size"),
                       F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                       F.pmod(F.xxhash64("text"), F.lit(slots)).alias("virtual_slot"),
                       F.spark_partition_id().alias("part")).checkpoint()
    size = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    # One row per slot, and about as many lanes in all as there are slots and tasks.
    plan = size.join(F.broadcast(size.agg(F.sum("bytes").alias("total"))), F.lit(True)).select(
        "virtual_slot", (F.col("bytes") * shards > F.col("total")).alias("heavy"),
        F.ceil(F.col("bytes") * parts / F.col("total")).alias("lanes"))
    finer = F.lit(slots) + F.col("virtual_slot") * SPLITS + F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SPLITS))
    return rows.join(F.broadcast(plan), "virtual_slot").select(
        "doc_id", "size", "text_crc32", F.when(F.col("heavy"), finer).otherwise(F.col("virtual_slot")).alias("virtual_slot"),
        (F.col("part") % F.when(F.col("heavy"), F.ceil(F.col("lanes") / SPLITS)).otherwise(F.col("lanes"))).alias("lane"))


def dealt_map(slot_bytes: DataFrame, shards: int, stored: DataFrame | None = None) -> DataFrame:
    """A map of ``slot_bytes`` (``virtual_slot, bytes``): slots keep their ``stored`` shard, others are dealt in turn."""
    turn = F.pmod("virtual_slot", F.lit(shards)).cast("int")
    if stored is None:
        return slot_bytes.select("virtual_slot", "bytes", turn.alias("shard"))
    known = stored.select("virtual_slot", "shard")
    return slot_bytes.join(known, "virtual_slot", "left").select("virtual_slot", "bytes", F.coalesce("shard", turn).alias("shard"))


def rebalanced(slot_map: DataFrame, shards: int) -> DataFrame:
    """Edit a map so that shards hold nearly the same bytes; use more ``shards`` to grow.

    Slots are taken from the largest to the smallest.  Each stays where it is while its shard
    has room below the mean; otherwise it moves to the emptiest shard, or when the map grows, to
    the emptiest of the new ones.  The map has a fixed number of rows, so it is folded as one array.
    """
    slot = F.struct(F.col("bytes"), F.col("virtual_slot"), F.col("shard"))
    whole = slot_map.agg(F.sort_array(F.collect_list(slot), asc=False).alias("slots"),
                         (F.sum("bytes") / shards).alias("mean"), (F.max("shard") + 1).alias("used"))
    first = F.when(F.col("used") < shards, F.col("used")).otherwise(0)  # of the shards that take moved slots

    def place(state: Column, s: Column) -> Column:
        load = state["load"]
        stays = (s["shard"] < shards) & (F.get(load, s["shard"]) + s["bytes"] <= F.col("mean"))
        taking = F.slice(load, first + 1, F.lit(shards) - first)
        to = F.when(stays, s["shard"]).otherwise(
            (first + F.array_position(taking, F.array_min(taking)) - 1).cast("int"))
        return F.struct(to.alias("to"), load.alias("load"))

    def step(state: Column, s: Column) -> Column:
        placed = place(state, s)
        load = F.transform(state["load"], lambda x, i: x + F.when(i == placed["to"], s["bytes"]).otherwise(F.lit(0)))
        return F.struct(load.alias("load"), F.concat(state["moves"], F.array(placed["to"])).alias("moves"))

    start = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("load"),
                     F.array().cast("array<int>").alias("moves"))
    folded = whole.select("slots", F.aggregate("slots", start, step, lambda s: s["moves"]).alias("moves"))
    return (folded.select(F.explode(F.arrays_zip("slots", "moves")).alias("z"))
            .select("z.slots.virtual_slot", "z.slots.bytes", F.col("z.moves").alias("shard")))


def stored_map(spark: SparkSession, folder: str) -> tuple[DataFrame | None, int]:
    """The newest map below ``folder`` and its version; none and 0 in a new folder."""
    try:
        maps = spark.read.schema("virtual_slot long, bytes long, shard int, version int").parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None, 0
    version = maps.agg(F.max("version")).first()[0]
    return (maps.filter(F.col("version") == version), version) if version else (None, 0)


def store_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Write one version of the map below ``folder`` (older ones stay) and read it back."""
    path = f"{folder}/version={version}"
    slot_map.coalesce(1).write.mode("append").parquet(path)  # a stopped write may have left the folder, empty
    return slot_map.sparkSession.read.parquet(path)


def assign_shards(docs: DataFrame, shards: int = 8, slots: int = SLOTS, map_folder: str | None = None) -> DataFrame:
    """Place every row of ``docs`` (``doc_id, text``; other columns are ignored) in a shard.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard, virtual_slot``.  Shards
    hold nearly equal bytes (``law`` is "bytes"), ``slot`` numbers the rows of a shard from 0
    without gaps, and equal texts stay together unless they outgrow a shard.  An empty table
    gives an empty result.

    The slot map is kept in ``map_folder``, by default a new folder in the shared one.  Where the
    folder has a map, its newest version is edited for the bytes and ``shards`` of now and stored
    as the next one, so only slots that must move do.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    folder = map_folder or run_folder(docs.sparkSession, "slot-map")
    rows = slotted(docs, shards, slots)
    sizes = rows.groupBy("virtual_slot", "lane").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).checkpoint()
    per_slot = sizes.groupBy("virtual_slot").agg(F.sum("bytes").alias("bytes"))
    stored, version = stored_map(docs.sparkSession, folder)
    slot_map = store_map(rebalanced(dealt_map(per_slot, shards, stored), shards), folder, version + 1).select("virtual_slot", "shard")
    # Rows before each lane of each slot in its shard; one row per slot and lane at most.
    before = Window.partitionBy("shard").orderBy("virtual_slot", "lane").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.join(slot_map, "virtual_slot").select(
        "virtual_slot", "lane", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    order = Window.partitionBy("virtual_slot", "lane").orderBy("doc_id", "text_crc32")
    return (rows.withColumn("n", F.row_number().over(order))
            .join(F.broadcast(starts), ["virtual_slot", "lane"])
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("start") + F.col("n") - 1).cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"))


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight shards of near-equal bytes over the whole document table."""
    return assign_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"), shards=8)
