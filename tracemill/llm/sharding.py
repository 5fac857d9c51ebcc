"""Shards of near-equal size by way of fixed virtual slots.

Every record hashes into one of a fixed number of slots, for good. A small versioned table
maps slots to shards; it is balanced by the bytes in each slot and edited, slot by slot, when
sizes change or shards are added, so most records stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

N_SLOTS = 4096


def slot_of(key: str, text: str = "text", n_slots: int = N_SLOTS) -> Column:
    """Slot of a record by its key, or by its text where the key is null."""
    by_key, by_text = F.xxhash64(key), F.xxhash64(text)
    return F.pmod(F.when(F.col(key).isNull(), by_text).otherwise(by_key), F.lit(n_slots)).cast("int")


def slot_sizes(records: DataFrame, n_slots: int = N_SLOTS) -> DataFrame:
    """Bytes and rows of every slot (``slot``, ``bytes``, ``n_rows``), empty slots included.

    ``records`` has ``slot`` and ``size``.
    """
    filled = records.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n_rows"))
    every = records.sparkSession.range(n_slots).select(F.col("id").cast("int").alias("slot"))
    return every.join(filled, "slot", "left").na.fill(0, ["bytes", "n_rows"])


def balanced_map(sizes: DataFrame, n_shards: int, current: DataFrame | None = None) -> DataFrame:
    """The next version of the slot map: ``version``, ``slot``, ``shard``, for ``n_shards`` shards.

    ``sizes`` has ``slot`` and ``bytes``. Slots are dealt from large to small, each to the shard
    with the fewest bytes so far. With a ``current`` map, a shard keeps its slots, largest first, up
    to an equal share of all bytes, and only the others are dealt. The work is bounded by the fixed
    number of slots.
    """
    if current is None:
        placed = sizes.select("slot", "bytes", F.lit(None).cast("int").alias("shard"), F.lit(0).alias("version"))
    else:
        placed = sizes.join(current, "slot", "left").select("slot", "bytes", "shard", "version")
        share = F.sum("bytes").over(Window.partitionBy()) / n_shards
        filled = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "slot"))
        stays = (F.col("shard") < n_shards) & (filled <= share)
        placed = placed.withColumn("shard", F.when(stays, F.col("shard")))
    # Slots that stay come first, so the others see what each shard already holds.
    order = F.struct(F.col("shard").isNull().alias("moves"), (-F.col("bytes")).alias("less"), "slot", "shard", "bytes")
    one = placed.agg(F.array_sort(F.collect_list(order)).alias("slots"), F.max("version").alias("version"))
    start = F.struct(
        F.array_repeat(F.lit(0).cast("long"), n_shards).alias("loads"),
        F.array().cast("array<int>").alias("shards"),
    )

    def deal(state: Column, slot: Column) -> Column:
        least = (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int")
        shard = F.coalesce(slot["shard"], least)
        loads = F.transform(state["loads"], lambda load, i: load + F.when(i == shard, slot["bytes"]).otherwise(0))
        return F.struct(loads.alias("loads"), F.concat(state["shards"], F.array(shard)).alias("shards"))

    dealt = one.select("version", "slots", F.aggregate("slots", start, deal, lambda s: s["shards"]).alias("shards"))
    return dealt.select("version", F.explode(F.arrays_zip("slots", "shards")).alias("x")).select(
        (F.coalesce("version", F.lit(0)) + 1).alias("version"),
        F.col("x.slots.slot").alias("slot"),
        F.col("x.shards").alias("shard"),
    )


def place_records(records: DataFrame, slot_map: DataFrame, sizes: DataFrame, order: list[str]) -> DataFrame:
    """``records`` with their ``shard`` and ``place``, a gapless number from 0 within the shard.

    Records are numbered slot by slot: each slot starts after the rows of the shard's earlier
    slots and numbers its own rows by ``order``, so no task sorts a whole shard.
    """
    earlier = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.join(sizes, "slot").select(
        "slot", "shard", F.coalesce(F.sum("n_rows").over(earlier), F.lit(0)).alias("start")
    )
    numbered = records.withColumn("_row", F.row_number().over(Window.partitionBy("slot").orderBy(*order)))
    return (
        numbered.join(F.broadcast(starts), "slot")  # one row per slot, a fixed number
        .withColumn("place", F.col("start") + F.col("_row") - 1)
        .drop("_row", "start")
    )
