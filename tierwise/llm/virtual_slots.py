"""Spread records over shards of near equal bytes through a fixed set of virtual slots.

A record's hash picks one of a few thousand slots; a small, versioned table maps slots to
shards. Placing a record needs its hash and that table only. To rebalance, bytes are summed
per slot and some slots change their shard in the table's next version; records in all
other slots stay where they are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 8192
MAP_SCHEMA = "virtual_slot int, shard int, first_row long, slot_bytes long"


def slot_of(*keys: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame) -> dict[int, tuple[int, int]]:
    """slot -> (bytes, rows) of `records` (virtual_slot, size): at most one entry for each slot."""
    sums = records.groupBy("virtual_slot").agg(F.sum("size").alias("b"), F.count("*").alias("n"))
    return {r.virtual_slot: (r.b, r.n) for r in sums.collect()}


def rebalance(sizes: dict[int, int], shards: int, previous: dict[int, int] | None = None) -> dict[int, int]:
    """slot -> shard with near equal bytes.

    Slots that `previous` doesn't place go, largest first, to the shard with the fewest bytes.
    Then, while it narrows the gap between the fullest and the emptiest shard, the slot
    nearest to half that gap moves from one to the other. Ties go to lower numbers.
    """
    placed = {s: k for s, k in (previous or {}).items() if s in sizes and k < shards}
    held: list[set[int]] = [set() for _ in range(shards)]
    load = [0] * shards
    for slot, shard in placed.items():
        held[shard].add(slot)
        load[shard] += sizes[slot]
    heap = [(b, k) for k, b in enumerate(load)]
    heapq.heapify(heap)
    for slot in sorted(sizes.keys() - placed.keys(), key=lambda s: (-sizes[s], s)):
        _, shard = heapq.heappop(heap)
        held[shard].add(slot)
        load[shard] += sizes[slot]
        heapq.heappush(heap, (load[shard], shard))
    while True:
        full, low = max(range(shards), key=lambda k: (load[k], -k)), min(range(shards), key=lambda k: (load[k], k))
        gap = load[full] - load[low]
        movable = [s for s in held[full] if 0 < sizes[s] < gap]
        if not movable:
            break
        slot = min(movable, key=lambda s: (abs(2 * sizes[s] - gap), s))
        held[full].remove(slot)
        held[low].add(slot)
        load[full] -= sizes[slot]
        load[low] += sizes[slot]
    return {slot: shard for shard, slots in enumerate(held) for slot in slots}


def write_map(records: DataFrame, path: str, version: int, shards: int, previous: dict[int, int] | None = None) -> DataFrame:
    """Balance the slots of `records`, store the map as `path`/version=N and return it.

    `first_row` is the number of rows that the slot's shard holds in lower slots.
    """
    sizes = slot_sizes(records)
    where = rebalance({s: b for s, (b, _) in sizes.items()}, shards, previous)
    rows, seen = [], [0] * shards
    for slot in sorted(where):
        shard = where[slot]
        rows.append((slot, shard, seen[shard], sizes[slot][0]))
        seen[shard] += sizes[slot][1]
    spark, target = records.sparkSession, f"{path}/version={version}"
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.parquet(target)
    return spark.read.schema(MAP_SCHEMA).parquet(target)


def read_map(records: DataFrame, path: str, version: int) -> dict[int, int]:
    """slot -> shard of a stored version (as many rows as slots)."""
    stored = records.sparkSession.read.schema(MAP_SCHEMA).parquet(f"{path}/version={version}")
    return {r.virtual_slot: r.shard for r in stored.collect()}


def place(records: DataFrame, path: str, shards: int, version: int = 1, previous: dict[int, int] | None = None) -> DataFrame:
    """`records` (doc_id, virtual_slot, size and more) with `shard` and `row`, their place in it from 0 without gaps.

    Rows are numbered within their slot by doc_id, after the rows of the shard's lower slots,
    so no task has to order a whole shard.
    """
    slots = write_map(records, path, version, shards, previous)
    order = Window.partitionBy("virtual_slot").orderBy("doc_id", "size")
    numbered = records.withColumn("_row", F.row_number().over(order) - 1)
    placed = numbered.join(F.broadcast(slots.drop("slot_bytes")), "virtual_slot")  # as many rows as slots
    return placed.withColumn("row", F.col("first_row") + F.col("_row")).drop("_row", "first_row")
