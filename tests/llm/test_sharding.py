"""Shards by jump consistent hashing: their laws, and gapless places."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gridcast.llm import sharding
from gridcast.session import run_dir


def plain_jump(draws, shards):
    """The shard of a key by its definition, with ``draws`` as its random numbers from 1 to 2^31."""
    at, after = -1, 0
    for drawn in draws:
        if after >= shards:
            break
        at, after = after, int((after + 1) * (2.0**31 / drawn))
    return at


@pytest.mark.parametrize("shards", [1, 2, 24, 39, 40, 500])
def test_jumps_follow_the_definition_and_one_more_shard_takes_rows_only_into_itself(spark, shards):
    steps = F.sequence(F.lit(1), F.lit(shards + 1))
    drawn = F.transform(steps, lambda i: F.shiftrightunsigned(F.xxhash64("id", i), 33) + 1)
    keys = spark.range(3000).select("id", sharding.jump(F.col("id"), shards).alias("at"), drawn.alias("drawn"))
    moved, sizes = 0, Counter()
    for row in keys.collect():
        assert row["at"].shard == plain_jump(row.drawn, shards)
        assert row["at"].grown_shard == plain_jump(row.drawn, shards + 1)
        assert row["at"].grown_shard in (row["at"].shard, shards)
        moved += row["at"].grown_shard == shards
        sizes[row["at"].shard] += 1
    assert abs(moved - 3000 / (shards + 1)) < 5 * (3000 / (shards + 1)) ** 0.5 + 1
    assert len(sizes) >= 0.9 * shards and set(sizes) <= set(range(shards))


def test_growing_again_and_again_agrees_with_one_step(spark):
    ids = spark.range(500)
    for shards in (1, 5, 23):
        both = ids.select(sharding.jump(F.col("id"), shards)["grown_shard"].alias("a"), sharding.jump(F.col("id"), shards + 1)["shard"].alias("b"))
        assert both.where("a != b").count() == 0


def test_every_row_keeps_a_place_of_its_own(spark, monkeypatch):
    # Short stretches, a key with a third of the rows, missing keys and clashing column names.
    monkeypatch.setattr(sharding, "STRETCH_BITS", 4)
    rows = [(7 if i % 3 == 0 else None if i % 50 == 1 else i, f"t{i}", i, "old", "x") for i in range(900)] + [(1, None, 900, "old", "x")] * 2
    data = spark.createDataFrame(rows, "doc_id long, text string, row long, shard string, start string").repartition(7)
    found = sharding.assign_shards(data, "doc_id", 6)
    assert found.columns == ["doc_id", "text", "row", "start", "shard", "slot", "grown_shard"]
    slots, shards = defaultdict(list), defaultdict(set)
    for r in found.collect():
        slots[r.shard].append(r.slot)
        shards[r.doc_id].add(r.shard)
    assert sum(map(len, slots.values())) == len(rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())
    assert sharding.assign_shards(data.limit(0), "doc_id", 6).count() == 0


def test_written_shards_hold_all_rows(spark):
    data = spark.range(200).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    found = sharding.write_shards(data, "doc_id", 5, f"{run_dir(spark, 'test_shards')}/out")
    assert {(r.doc_id, r.text) for r in found.collect()} == {(i, str(i)) for i in range(200)}
    assert all(r.last + 1 == r.rows for r in found.groupBy("shard").agg(F.max("slot").alias("last"), F.count("*").alias("rows")).collect())
