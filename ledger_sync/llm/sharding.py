"""Size-balanced sharding using a fixed number of virtual slots.

Each record is hashed to a fixed slot. A small, versioned map assigns slots to shards, so rebalancing or changing the
shard count updates the map and moves only the necessary slots. Records are processed entirely with DataFrame
functions, and only each slot's row count and byte total are collected to the driver.
"""

import heapq
import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledger_sync.llm import corpus
from ledger_sync.sources.store import Store

# Bytes added to each record's text size to account for its id.
RECORD_OVERHEAD = 8


@dataclass(frozen=True)
class SlotMap:
    """A mapping of virtual slots to shards, where ``owners[slot]`` is the assigned shard."""

    shards: int
    owners: tuple[int, ...]


class SlotMapStore:
    """Versioned storage for a slot map. Old versions remain readable for the shards written with them."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._store = Store(spark, path)

    def versions(self) -> list[int]:
        return self._store.versions()

    def read(self, version: int) -> SlotMap:
        reader = self._store.spark.read.schema("slot int, shard int, shards int")
        rows = sorted(reader.parquet(f"{self._store.root}/version={version}").collect())
        return SlotMap(rows[0].shards, tuple(row.shard for row in rows))

    def update(
        self, loads: Sequence[int], num_shards: int, tolerance: float
    ) -> SlotMap:
        """Rebalance the latest map for ``loads`` (bytes per slot) and commit a new version if it changed."""
        version = self._store.next_version()
        current = self.read(version - 1) if version else None
        updated = rebalance(current, loads, num_shards, tolerance)
        if updated != current:
            df = self._store.spark.range(0, len(loads), 1, 1).select(
                F.col("id").cast("int").alias("slot")
            )
            map_df = df.withColumns(
                {
                    "shard": _lookup_by_slot(updated.owners, "int", "slot"),
                    "shards": F.lit(num_shards),
                }
            )
            self._store.commit(map_df.write.parquet, version=version)
        return updated


def rebalance(
    current: SlotMap | None,
    loads: Sequence[int],
    num_shards: int,
    tolerance: float = 0.01,
) -> SlotMap:
    """Rebalance a slot map for the given bytes per slot and shard count, or create the initial map.

    All slots of removed shards are released. If the shard count changed, or any shard deviates from the mean size by
    more than ``tolerance``, shards above the mean also release their excess. Unassigned slots then go to the
    least-loaded shard, largest first.
    """
    if not 0 < num_shards <= len(loads):
        raise ValueError("there must be at least one shard, and at least as many slots")
    if current and len(current.owners) != len(loads):
        raise ValueError(
            f"the stored map has {len(current.owners)} slots, and that number is fixed"
        )
    previous_owners = current.owners if current else [num_shards] * len(loads)
    owners = {
        slot: shard for slot, shard in enumerate(previous_owners) if shard < num_shards
    }
    slots_by_load = sorted(range(len(loads)), key=lambda slot: -loads[slot])
    totals = _totals(owners, loads, num_shards)
    mean = sum(loads) / num_shards
    if current and (
        current.shards != num_shards
        or any(abs(total - mean) > tolerance * mean for total in totals)
    ):
        for slot in slots_by_load:
            if slot in owners and 0 < loads[slot] <= totals[owners[slot]] - mean:
                totals[owners.pop(slot)] -= loads[slot]
    _assign_unowned_slots(
        owners, [slot for slot in slots_by_load if loads[slot]], loads, num_shards
    )
    # Use empty slots to balance the slot count per shard, so future records are distributed evenly.
    _assign_unowned_slots(owners, slots_by_load, [1] * len(loads), num_shards)
    return SlotMap(num_shards, tuple(owners[slot] for slot in range(len(loads))))


def assign_shards(
    docs: DataFrame,
    map_store: SlotMapStore,
    num_shards: int,
    slots: int = 8192,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add ``size``, ``virtual_slot``, ``shard`` and ``position`` (contiguous from 0 within each shard) columns.

    The size is the text's UTF-8 byte length plus 8, so a null or empty text has size 8. The slot is a hash of both id
    and text, which avoids skew from hot sources, duplicate texts and null ids. Duplicate rows get adjacent positions.
    Texts are never split, so one that exceeds the target shard size produces an oversized shard. Existing columns
    with these four names are overwritten and all others are preserved. Empty input produces no rows and a map with
    evenly distributed slots.

    Sorting and rebalancing operate on whole slots, so set ``slots`` to allow a few hundred per shard.
    """
    record_hash = F.xxhash64(*corpus.row_key())
    slotted_df = docs.withColumns(
        {
            "size": F.octet_length(corpus.text_or_empty()).cast("long")
            + RECORD_OVERHEAD,
            "virtual_slot": F.pmod(record_hash, F.lit(slots)).cast("int"),
        }
    )
    counts, loads = [0] * slots, [0] * slots
    for slot, count, load in (
        slotted_df.groupBy("virtual_slot").agg(F.count("*"), F.sum("size")).collect()
    ):
        counts[slot], loads[slot] = count, load
    owners = map_store.update(loads, num_shards, tolerance).owners

    shard_row_counts, offsets = [0] * num_shards, []
    for shard, count in zip(owners, counts):
        offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += count
    rank = (
        F.row_number().over(
            Window.partitionBy("virtual_slot").orderBy("doc_id", record_hash)
        )
        - 1
    )
    shard = _lookup_by_slot(owners, "int", "virtual_slot")
    offset = _lookup_by_slot(offsets, "long", "virtual_slot")
    return slotted_df.withColumns({"shard": shard, "position": offset + rank})


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write assigned rows to ``shard=<n>`` partitions. Each file holds a sorted, contiguous range of positions."""
    sorted_df = assigned_df.repartitionByRange(
        "shard", "position"
    ).sortWithinPartitions("shard", "position")
    sorted_df.write.partitionBy("shard").parquet(path)


def _totals(
    owners: dict[int, int], weights: Sequence[int], num_shards: int
) -> list[int]:
    totals = [0] * num_shards
    for slot, shard in owners.items():
        totals[shard] += weights[slot]
    return totals


def _assign_unowned_slots(
    owners: dict[int, int], slots: Iterable[int], loads: Sequence[int], num_shards: int
) -> None:
    """Greedily assign each unowned slot to the least-loaded shard, updating ``owners`` in place."""
    shard_heap = sorted(
        (total, shard) for shard, total in enumerate(_totals(owners, loads, num_shards))
    )
    for slot in slots:
        if slot not in owners:
            total, owners[slot] = shard_heap[0]
            heapq.heapreplace(shard_heap, (total + loads[slot], owners[slot]))


def _lookup_by_slot(values: Sequence[int], dtype: str, slot_col: str) -> Column:
    """Index a constant array by slot. Encoding it as JSON adds one literal to the query plan instead of thousands."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{dtype}>")[F.col(slot_col)]
