"""Distribute records across size-balanced shards using a fixed number of virtual slots.

A record's key always hashes to the same slot. Only the small slot-to-shard map ever changes, so
rebalancing or adding a shard moves a few whole slots and leaves all other records in place.
"""

import heapq
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, when, xxhash64

from cohortlake.llm.batches import passthrough_columns
from cohortlake.llm.numbering import with_global_row_number
from cohortlake.sources import storage
from cohortlake.sources.metadata import collect_metadata, metadata_frame

VIRTUAL_SLOTS = 8192
# Capped because the slot map is broadcast, with one row per slot.
MAX_VIRTUAL_SLOTS = 1 << 20
# A shard within this fraction of the mean size is considered balanced.
TOLERANCE = 0.005
# Duplicates are co-located as long as they fill at most this fraction of a shard.
MAX_GROUP_FRACTION = 0.5


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard map: slot `i` is assigned to shard `shards[i]`."""

    version: int
    shard_count: int
    shards: tuple[int, ...]

    def moved_since(self, previous: "SlotMap") -> list[int]:
        """Return the slots whose records must be copied to migrate from `previous` to this map."""
        return [
            slot
            for slot, shard in enumerate(self.shards)
            if shard != previous.shards[slot]
        ]


class SlotMapStore:
    """Versioned slot map storage, with one immutable table per version under `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def versions(self) -> list[int]:
        """Return the committed versions, i.e. those with a `_SUCCESS` marker."""
        return [
            version
            for version in self._begun()
            if storage.exists(
                self.spark, storage.join_path(self._path(version), "_SUCCESS")
            )
        ]

    def load(self, version: int) -> SlotMap:
        df = self.spark.read.parquet(storage.literal_path(self._path(version)))
        rows = sorted(collect_metadata(df, "virtual slots", MAX_VIRTUAL_SLOTS))
        return SlotMap(version, rows[0].shard_count, tuple(row.shard for row in rows))

    def rebalance(self, slot_sizes: Sequence[int], shard_count: int) -> SlotMap:
        """Rebalance the latest map for `slot_sizes` and write a new version if it changed."""
        versions = self.versions()
        latest = self.load(versions[-1]) if versions else None
        shards = rebalance_slots(slot_sizes, shard_count, latest and latest.shards)
        if latest and (latest.shard_count, latest.shards) == (shard_count, shards):
            return latest
        updated = SlotMap(max(self._begun(), default=0) + 1, shard_count, shards)
        rows = ((slot, shard, shard_count) for slot, shard in enumerate(shards))
        df = metadata_frame(
            self.spark, rows, "virtual_slot int, shard int, shard_count int"
        )
        df.coalesce(1).write.parquet(self._path(updated.version))
        return updated

    def _begun(self) -> list[int]:
        entries = storage.list_folder(self.spark, self.folder)
        return sorted(
            int(version)
            for entry in entries
            if (version := entry.partition_value("version"))
        )

    def _path(self, version: int) -> str:
        return storage.partition_path(self.folder, "version", version)


def with_group_key(
    records: DataFrame, content_col: str, id_col: str, size_col: str, shard_count: int
) -> DataFrame:
    """Add a `group_key` that co-locates records with equal `content_col` in one slot and shard.

    No slot map could balance a group larger than `MAX_GROUP_FRACTION` of a shard, so its key is
    salted with `id_col`. There are fewer than two such groups per shard, which bounds the
    broadcast size. Null content forms a regular group, and a null size counts as 0.
    """
    record = struct(*passthrough_columns(records.columns, ["group_key"]))
    hashed = records.select(
        xxhash64(content_col), xxhash64(content_col, id_col), size_col, record
    )
    hashed = hashed.toDF("together", "apart", "size", "record")
    total_size = hashed.agg(F.sum("size")).first()[0] or 0
    group_sizes = hashed.groupBy("together").agg(F.sum("size").alias("weight"))
    oversized_groups = group_sizes.where(
        col("weight") * shard_count > MAX_GROUP_FRACTION * total_size
    )
    group_key = when(col("weight").isNull(), col("together")).otherwise(col("apart"))
    joined = hashed.join(broadcast(oversized_groups), "together", "left")
    return joined.select("record.*", group_key.alias("group_key"))


def virtual_slot(key_col: Column | str, slot_count: int) -> Column:
    return pmod(xxhash64(key_col), lit(slot_count)).cast("int").alias("virtual_slot")


def compute_slot_sizes(
    records: DataFrame,
    key_col: Column | str,
    size_col: Column | str,
    slot_count: int = VIRTUAL_SLOTS,
) -> list[int]:
    """Return the total bytes per slot. Null sizes count as 0, and null keys are hashed as usual."""
    if not 0 < slot_count <= MAX_VIRTUAL_SLOTS:
        raise ValueError(
            f"the number of slots must lie between 1 and {MAX_VIRTUAL_SLOTS}"
        )
    size_by_slot = dict(
        records.groupBy(virtual_slot(key_col, slot_count))
        .agg(F.sum(size_col))
        .collect()
    )
    return [size_by_slot.get(slot) or 0 for slot in range(slot_count)]


def rebalance_slots(
    slot_sizes: Sequence[int],
    shard_count: int,
    previous_shards: Sequence[int] | None = None,
) -> tuple[int, ...]:
    """Return each slot's shard, changing `previous_shards` only as needed to balance the load.

    Unassigned slots go to the least-loaded shard, largest first. Slots then move from overloaded
    shards to the least-loaded one until all are within tolerance or no move helps. Ties go to the
    lower index. Empty unassigned slots are distributed round-robin, ready for future records.
    """
    if (
        shard_count < 1
        or previous_shards is not None
        and len(previous_shards) != len(slot_sizes)
    ):
        raise ValueError(
            "a layout needs at least one shard and a fixed number of slots"
        )
    previous_shards = previous_shards or [shard_count] * len(slot_sizes)
    shards = [
        old if old < shard_count else slot % shard_count
        for slot, old in enumerate(previous_shards)
    ]
    nonempty_slots = sorted(
        (size, slot) for slot, size in enumerate(slot_sizes) if size
    )
    slots_by_shard: list[list[tuple[int, int]]] = [[] for _ in range(shard_count)]
    for size, slot in nonempty_slots:
        if previous_shards[slot] < shard_count:
            slots_by_shard[previous_shards[slot]].append((size, slot))

    load_heap = sorted(
        (sum(size for size, _ in slots), shard)
        for shard, slots in enumerate(slots_by_shard)
    )
    for size, slot in reversed(nonempty_slots):
        if previous_shards[slot] >= shard_count:
            load, shard = load_heap[0]
            heapq.heapreplace(load_heap, (load + size, shard))
            insort(slots_by_shard[shard], (size, slot))

    shard_loads = {
        shard: load for load, shard in sorted(load_heap, key=lambda pair: pair[1])
    }
    while _move_one_slot(slots_by_shard, shard_loads):
        continue
    for shard, slots in enumerate(slots_by_shard):
        for _, slot in slots:
            shards[slot] = shard
    return tuple(shards)


def _move_one_slot(
    slots_by_shard: list[list[tuple[int, int]]], shard_loads: dict[int, int]
) -> bool:
    """Move a slot to the least-loaded shard if that reduces skew. Return whether a slot moved."""
    mean_load = sum(shard_loads.values()) / len(shard_loads)
    target = min(shard_loads, key=shard_loads.get)
    for source in sorted(shard_loads, key=shard_loads.get, reverse=True):
        excess = shard_loads[source] - mean_load
        deficit = mean_load - shard_loads[target]
        if max(excess, deficit) <= TOLERANCE * mean_load or not slots_by_shard[source]:
            return False
        index = max(
            bisect_left(slots_by_shard[source], (min(excess, deficit) + 1,)) - 1, 0
        )
        size, _ = slots_by_shard[source][index]
        if size < shard_loads[source] - shard_loads[target]:
            insort(slots_by_shard[target], slots_by_shard[source].pop(index))
            shard_loads[source] -= size
            shard_loads[target] += size
            return True
    return False


def assign_shards(
    records: DataFrame,
    key_col: Column | str,
    slot_map: SlotMap,
    folder: str | None = None,
) -> DataFrame:
    """Add `virtual_slot`, `shard` and `position` to the records of a materialized table.

    Positions are consecutive from 0 within each shard, ordered by slot and then key, so rows with
    equal keys are adjacent. No shard, slot or hot key has to be processed by a single task.
    """
    spark = records.sparkSession
    slot_lookup = metadata_frame(
        spark, enumerate(slot_map.shards), "virtual_slot int, shard int"
    )
    record = struct(
        *passthrough_columns(records.columns, ["virtual_slot", "shard", "position"])
    )
    keyed = records.select(virtual_slot(key_col, len(slot_map.shards)), key_col, record)
    sharded = keyed.toDF("virtual_slot", "key", "record").join(
        broadcast(slot_lookup), "virtual_slot"
    )

    numbered = with_global_row_number(sharded, ["shard", "virtual_slot", "key"], folder)
    shard_offsets = broadcast(
        numbered.groupBy("shard").agg(F.min("number").alias("first"))
    )
    position = (col("number") - col("first")).alias("position")
    return numbered.join(shard_offsets, "shard").select(
        "record.*", "virtual_slot", "shard", position
    )


def write_partitioned_by_slot(sharded: DataFrame, path: str) -> None:
    """Write sharded records partitioned by slot, so a new slot map requires no file rewrites."""
    sharded.drop("shard", "position").write.partitionBy("virtual_slot").parquet(path)


def read_shard(
    spark: SparkSession, path: str, slot_map: SlotMap, shard: int
) -> DataFrame:
    """Read one shard from the output of `write_partitioned_by_slot`, using partition pruning."""
    slots = [
        slot
        for slot, assigned_shard in enumerate(slot_map.shards)
        if assigned_shard == shard
    ]
    return spark.read.parquet(storage.literal_path(path)).where(
        col("virtual_slot").isin(slots)
    )
