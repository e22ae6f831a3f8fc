"""Stable shards by jump consistent hashing, with a gapless place for every row.

A key visits a rising series of shard numbers, each drawn from a hash of the
key and the step, and stays in the last one below the number of shards.  No
table of ranges is kept, and one more shard takes rows only into itself.

Places within a shard are numbered in short stretches of the input, whose
starts come from the counts of the stretches before, so no task ever holds a
whole shard, however many rows one key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.session import run_dir, write_and_reload

#: Steps tried for every key; more are tried only for keys that need them.
FIRST_STEPS = 40
#: Rows of one input task that are numbered together are at most 2 to this power.
STRETCH_BITS = 20


def jump(key: Column, shards: int) -> Column:
    """Struct of the key's ``shard`` among ``shards`` and its ``grown_shard`` among one more."""
    begin = F.struct(F.lit(-1).alias("shard"), F.lit(-1).alias("grown_shard"), F.lit(0).cast("long").alias("next"))

    def step(state: Column, number: Column) -> Column:
        drawn = F.shiftrightunsigned(F.xxhash64(key, number), 33) + 1
        at = state["next"]
        moved = F.struct(
            F.when(at < shards, at.cast("int")).otherwise(state["shard"]).alias("shard"),
            at.cast("int").alias("grown_shard"),
            F.floor((at + 1) * (F.lit(2.0**31) / drawn)).alias("next"),
        )
        return F.when(at <= shards, moved).otherwise(state)

    state = F.aggregate(F.sequence(F.lit(1), F.lit(min(FIRST_STEPS, shards + 1))), begin, step)
    if shards >= FIRST_STEPS:
        more = F.when(state["next"] <= shards, F.sequence(F.lit(FIRST_STEPS + 1), F.lit(shards + 1))).otherwise(F.array().cast("array<int>"))
        state = F.aggregate(more, state, step)
    return state


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Adds ``shard`` (from 0), ``slot`` (from 0 within the shard, without gaps) and ``grown_shard``.

    ``grown_shard`` is the row's shard if one more is added: its old one or the
    new one.  Equal keys share a shard, NULL being a key like any other; keys of
    different types may differ.  Repeated rows keep a slot each, and an empty
    table gives no rows.  Input columns with the names of the added ones are
    replaced.
    """
    others = [c for c in rows.columns if c not in ("shard", "slot", "grown_shard")]
    # The rows are written once, since their numbers hold for one reading only.
    numbered = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"),
        jump(F.col(f"`{key}`"), shards).alias("place"),
        F.monotonically_increasing_id().alias("number"),
    ).select("row", "place.shard", "place.grown_shard", "number", F.shiftright("number", STRETCH_BITS).alias("stretch"))
    numbered = write_and_reload(numbered, f"{run_dir(rows.sparkSession, 'shards')}/numbered")
    before = Window.partitionBy("shard").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = numbered.groupBy("shard", "stretch").count().select("shard", "stretch", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "stretch").orderBy("number")
    placed = numbered.withColumn("position", F.row_number().over(within) - 1).join(starts, ["shard", "stretch"])
    return placed.select("row.*", "shard", (F.col("start") + F.col("position")).alias("slot"), "grown_shard")


def write_shards(rows: DataFrame, key: str, shards: int, path: str) -> DataFrame:
    """Write ``rows`` as Parquet below the new folder ``path``, one folder per shard, and read them back.

    Rows are in the order of their slots, in files of about equal row counts.
    """
    placed = assign_shards(rows, key, shards)
    ordered = placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)
    return rows.sparkSession.read.parquet(path)
