"""Shards: equal sizes, whole groups of copies, gapless numbering, odd rows."""

from __future__ import annotations

import zlib

from shoplens.llm.sharding import assign_shards, rebalanced

SCHEMA = "doc_id long, text string, shard string"


def test_shards_are_even_and_numbered_without_gaps(spark):
    rows = [(i, "word " * (i % 90), "x") for i in range(1500)] + [(None, None, None), (3, None, "y"), (3, "", "y")]
    out = assign_shards(spark.createDataFrame(rows, SCHEMA), shards=8).collect()
    assert len(out) == len(rows)
    load, numbers, of_text = {}, {}, {}
    for r in out:
        load[r.shard] = load.get(r.shard, 0) + r.size
        numbers.setdefault(r.shard, []).append(r.slot)
        of_text.setdefault(r.text_crc32, set()).add(r.shard)
    assert set(load) == set(range(8))
    assert max(load.values()) - min(load.values()) < 0.15 * max(load.values())
    assert all(sorted(n) == list(range(len(n))) for n in numbers.values())
    assert all(len(s) == 1 for s in of_text.values())
    assert {(r.doc_id, r.text_crc32) for r in out} == {(i, zlib.crc32((t or "").encode())) for i, t, _ in rows}


def test_a_text_larger_than_a_shard_is_spread(spark):
    rows = [(i, "the same text in most rows", "x") for i in range(2000)] + [(i, f"own {i}", "x") for i in range(2000, 2400)]
    load = {r.shard: r.n for r in assign_shards(spark.createDataFrame(rows, SCHEMA), shards=4)
            .groupBy("shard").agg({"size": "sum"}).toDF("shard", "n").collect()}
    assert len(load) == 4 and max(load.values()) < 1.2 * min(load.values())


def test_growing_moves_few_slots(spark):
    slots = spark.range(400).selectExpr("id as virtual_slot", "id % 7 + 10 as bytes", "cast(id % 4 as int) as shard")
    grown = slots.withColumnRenamed("shard", "old").join(rebalanced(slots, 5), "virtual_slot").collect()
    moved = [r for r in grown if r.old != r.shard]
    total = sum(id % 7 + 10 for id in range(400))
    assert all(r.shard == 4 for r in moved)
    assert sum(r.virtual_slot % 7 + 10 for r in moved) < 1.1 * total / 5


def test_a_later_run_goes_on_from_the_stored_map(spark, scratch):
    rows = [(i, f"text {i} " * (i % 50), "x") for i in range(3000)]
    shards = lambda docs, n: {r.doc_id: r.shard for r in assign_shards(
        spark.createDataFrame(docs, SCHEMA), n, slots=500, map_folder=f"{scratch}/map").collect()}
    first, again, grown = shards(rows, 4), shards(rows, 4), shards(rows, 5)
    assert first == again
    assert {s for i, s in grown.items() if s != first[i]} == {4}
    more = shards([*rows, *[(5000 + i, f"new {i}", "x") for i in range(100)]], 5)
    assert sum(more[i] != grown[i] for i in grown) < 0.1 * len(rows)
    assert sorted(r.version for r in spark.read.parquet(f"{scratch}/map").select("version").distinct().collect()) == [1, 2, 3, 4]


def test_numbers_of_a_very_long_text_and_its_copies(spark):
    rows = [(1, "long " * 300_000, None), (1, "long " * 300_000, None), *[(i, "short", None) for i in range(50)]]
    out = assign_shards(spark.createDataFrame(rows, SCHEMA), shards=2).collect()
    for shard in {r.shard for r in out}:
        assert sorted(r.slot for r in out if r.shard == shard) == list(range(sum(r.shard == shard for r in out)))


def test_empty_table(spark):
    assert assign_shards(spark.createDataFrame([], SCHEMA)).count() == 0
