"""Sharding by fixed virtual slots and a stored, versioned slot-to-shard map.

Records hash into a few thousand slots that never change. A small map says which
shard holds each slot; rebalancing edits the map and moves whole slots.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 8192


def slot_of(*key: str | Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record, decided by its key alone (null keys included)."""
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slot: str, size: str) -> dict[int, int]:
    """Total size of each slot in use; at most one entry per slot reaches the driver."""
    totals = records.groupBy(slot).agg(F.sum(size).alias("total")).collect()
    return {row[slot]: int(row["total"] or 0) for row in totals}


def assign_slots(sizes: dict[int, int], shards: int, slots: int = SLOTS) -> list[int]:
    """A first map: each slot, largest first, goes to the shard with the least so far."""
    loads = [(0, 0, shard) for shard in range(shards)]
    owner = [0] * slots
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        load, held, shard = heapq.heappop(loads)
        owner[slot] = shard
        heapq.heappush(loads, (load + sizes.get(slot, 0), held + 1, shard))
    return owner


def rebalance_slots(owner: list[int], sizes: dict[int, int], shards: int, tolerance: float = 0.01) -> list[int]:
    """Edit a map for new sizes or more shards, moving as little as evens them out.

    Slots leave the fullest shard for the emptiest while the two differ by more
    than ``tolerance`` of the mean and a move narrows the gap.
    """
    edited, held = list(owner), [[] for _ in range(shards)]
    for slot, shard in enumerate(owner):
        held[shard].append(slot)
    loads = [sum(sizes.get(s, 0) for s in own) for own in held]
    mean = sum(loads) / shards
    for _ in range(len(owner)):
        full, empty = loads.index(max(loads)), loads.index(min(loads))
        gap = loads[full] - loads[empty]
        movable = [s for s in held[full] if 0 < sizes.get(s, 0) < gap]
        if gap <= tolerance * mean or not movable:
            break
        slot = min(movable, key=lambda s: (abs(sizes[s] - gap / 2), s))
        held[full].remove(slot)
        held[empty].append(slot)
        loads[full] -= sizes[slot]
        loads[empty] += sizes[slot]
        edited[slot] = empty
    return edited


def save_slot_map(spark: SparkSession, owner: list[int], folder: str, version: int) -> None:
    """Write one version of the map; a version that exists is never overwritten."""
    rows = spark.createDataFrame(list(enumerate(owner)), "slot int, shard int")
    rows.coalesce(1).write.parquet(f"{folder}/version={version}")


def load_slot_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """(slot, shard) of one version."""
    return spark.read.schema("slot int, shard int").parquet(f"{folder}/version={version}")


def place_records(records: DataFrame, slot: str, slot_map: DataFrame) -> DataFrame:
    """Add ``shard``. The map has one row per slot, so it is small enough to broadcast."""
    return records.join(F.broadcast(slot_map.withColumnRenamed("slot", slot)), slot)


def write_shards(placed: DataFrame, slot: str, folder: str) -> None:
    """Write a folder ``shard=<n>`` per shard; slots, not shards, spread the writing."""
    placed.repartition(slot).write.partitionBy("shard").parquet(folder)
