"""Sharding with fixed virtual slots, using only DataFrame operations.

Each record is hashed to one of a few thousand slots, and that assignment is stable. A small persisted map
assigns slots to shards. Rebalancing or changing the shard count updates a few entries and commits a new
version of the map; records in all other slots keep their shard.

Identical texts hash to the same slot, so duplicates are co-located in one shard. The exception is a skewed
text whose duplicates would fill more than half a shard: it is salted with doc_id to keep the shards balanced.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftworks.errors import InputError
from siftworks.llm.columns import literal, unused_name
from siftworks.operators.frames import materialize_counted
from siftworks.sources.commits import CommitStore

N_SLOTS = 4096
TOLERANCE = 0.01
PART_BYTES = 16 << 20


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping and the statistics used to build it."""

    version: int
    n_shards: int
    shards: list[int]
    slot_bytes: list[int]
    spread_texts: list[int]
    moved_slots: list[int]

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> SlotMap | None:
        """Load the given version (the latest by default), or return None if nothing has been committed."""
        metadata = CommitStore(spark, folder).facts(version)
        return cls(**metadata) if metadata else None


def record_size() -> Column:
    """Return the UTF-8 byte length of the ``text`` column (0 for null), plus 1 for the record terminator."""
    return F.zeroifnull(F.octet_length("text")).cast("long") + 1


def plan_shards(
    docs: DataFrame,
    folder: str,
    n_shards: int,
    *,
    n_slots: int = N_SLOTS,
    tolerance: float = TOLERANCE,
) -> SlotMap:
    """Sum the bytes of ``docs`` (doc_id, text) per slot and commit a map that balances them across shards.

    If ``folder`` already contains a map, the new version updates it and keeps its slot count. Slots move only
    while a shard's relative deviation from the mean size exceeds ``tolerance``. For an empty table, slots
    are assigned round-robin.
    """
    spark = docs.sparkSession
    previous = SlotMap.load(spark, folder)
    n_slots = len(previous.shards) if previous else n_slots
    if not 1 <= n_shards <= n_slots:
        raise InputError(
            f"The number of shards must lie between 1 and that of the slots, {n_slots}."
        )
    sizes = docs.select(
        "doc_id", F.xxhash64("text").alias("digest"), record_size().alias("size")
    )
    sizes, totals = materialize_counted(sizes, size=F.sum("size"))

    # Both results are safe to collect: fewer than two texts per shard can be this large, and there is one row per slot.
    text_sizes = sizes.groupBy("digest").agg(F.sum("size").alias("size"))
    hot_keys = sorted(
        row.digest
        for row in text_sizes.filter(
            F.col("size") > totals["size"] / (2 * n_shards)
        ).collect()
    )
    bytes_by_slot = dict(
        sizes.groupBy(_slot(F.col("digest"), hot_keys, n_slots))
        .agg(F.sum("size"))
        .collect()
    )
    slot_bytes = [bytes_by_slot.get(slot, 0) for slot in range(n_slots)]

    shards = rebalance(
        slot_bytes, n_shards, previous.shards if previous else None, tolerance
    )
    moved_slots = (
        [slot for slot, shard in enumerate(previous.shards) if shard != shards[slot]]
        if previous
        else []
    )
    slot_map = SlotMap(
        previous.version + 1 if previous else 0,
        n_shards,
        shards,
        slot_bytes,
        hot_keys,
        moved_slots,
    )
    CommitStore(spark, folder).commit(lambda _: vars(slot_map), slot_map.version)
    return slot_map


def with_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add or overwrite the virtual_slot and shard columns without a shuffle."""
    slot = _slot(F.xxhash64("text"), slot_map.spread_texts, len(slot_map.shards))
    with_slots = docs.withColumn("virtual_slot", slot)
    return with_slots.withColumn(
        "shard", F.get(literal(slot_map.shards, "array<int>"), "virtual_slot")
    )


def write_shards(
    docs: DataFrame, slot_map: SlotMap, folder: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Write all rows to ``shard=N`` partitions in a new ``folder`` and return the written data.

    Input columns are preserved, and virtual_slot, shard and position (a contiguous, zero-based row index
    within the shard) are added or overwritten. Each shard is indexed and written in parts of about
    ``part_bytes``, so no task has to hold an entire shard or slot. Null texts and ids are hashed like any
    other value, duplicate rows get consecutive positions, and an empty table produces no data files.
    """
    part_col = unused_name(docs, "part")
    offset_col = unused_name(docs, "first")
    n_parts = sum(slot_map.slot_bytes) // (slot_map.n_shards * part_bytes) + 1
    rows = with_shards(docs, slot_map).withColumn(
        part_col, F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_parts))
    )
    part_counts = rows.groupBy("shard", part_col).count()
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy(part_col)) - F.col(
        "count"
    )
    part_window = Window.partitionBy("shard", part_col).orderBy(
        "virtual_slot", "doc_id", "text"
    )
    indexed = rows.join(
        part_counts.select("shard", part_col, offset.alias(offset_col)),
        ["shard", part_col],
    ).withColumn("position", F.col(offset_col) + F.row_number().over(part_window) - 1)
    indexed = indexed.drop(part_col, offset_col)
    indexed.write.partitionBy("shard").parquet(folder, compression="zstd")
    return docs.sparkSession.read.schema(indexed.schema).parquet(folder)


def rebalance(
    slot_bytes: Sequence[int],
    n_shards: int,
    previous: Sequence[int] | None = None,
    tolerance: float = TOLERANCE,
) -> list[int]:
    """Return the shard for each slot, balancing the load while staying close to the ``previous`` assignment."""
    shard_slots: list[set[int]] = [set() for _ in range(n_shards)]
    unassigned_slots = []
    for slot, size in enumerate(slot_bytes):
        if previous is not None and previous[slot] < n_shards:
            shard_slots[previous[slot]].add(slot)
        elif size:
            unassigned_slots.append(slot)
        else:
            shard_slots[slot % n_shards].add(slot)
    loads = [sum(slot_bytes[slot] for slot in slots) for slots in shard_slots]

    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in sorted(unassigned_slots, key=lambda slot: -slot_bytes[slot]):
        _, shard = load_heap[0]
        shard_slots[shard].add(slot)
        loads[shard] += slot_bytes[slot]
        heapq.heapreplace(load_heap, (loads[shard], shard))

    while move := _best_move(slot_bytes, shard_slots, loads, tolerance):
        slot, source, target = move
        shard_slots[source].remove(slot)
        shard_slots[target].add(slot)
        loads[source] -= slot_bytes[slot]
        loads[target] += slot_bytes[slot]
    return [
        shard
        for _, shard in sorted(
            (slot, shard) for shard, slots in enumerate(shard_slots) for slot in slots
        )
    ]


def _best_move(
    slot_bytes: Sequence[int],
    shard_slots: list[set[int]],
    loads: list[int],
    tolerance: float,
) -> tuple[int, int, int] | None:
    """Return a (slot, source, target) move to the least-loaded shard, or None if balanced or no move helps."""
    mean = sum(loads) / len(loads)
    if max(max(loads) - mean, mean - min(loads)) <= tolerance * mean:
        return None
    target, *sources = sorted(range(len(loads)), key=loads.__getitem__)
    for source in reversed(sources):
        gap = loads[source] - loads[target]
        ideal_size = max(
            min(loads[source] - mean, mean - loads[target]), tolerance * mean
        )
        candidates = [
            (abs(slot_bytes[s] - ideal_size), s)
            for s in shard_slots[source]
            if 0 < slot_bytes[s] < gap
        ]
        if candidates:
            return min(candidates)[1], source, target
    return None


def _slot(digest: Column, hot_keys: list[int], n_slots: int) -> Column:
    key = F.when(digest.isin(hot_keys), F.xxhash64("doc_id", digest)).otherwise(digest)
    return F.pmod(key, F.lit(n_slots)).cast("int")
