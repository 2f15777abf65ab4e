"""Size-balanced sharding over a fixed set of virtual slots, using only built-in Spark functions.

Each key always hashes to the same slot. A small, versioned map assigns slots to shards, so
rebalancing or changing the shard count updates the map and moves only the reassigned slots.
"""

from __future__ import annotations

import heapq
import json
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    xxhash64,
)

from arealens.functions.sql import quote
from arealens.runtime.storage import list_child_names, commit, is_committed

VIRTUAL_SLOTS = 8_192
RECORD_OVERHEAD = 16

_VERSION_PATTERN = re.compile(r"version-(\d+)-\w+")


@dataclass(frozen=True)
class SlotLoads:
    """Row count and size in bytes of each virtual slot."""

    rows: tuple[int, ...]
    sizes: tuple[int, ...]


@dataclass(frozen=True)
class SlotMap:
    """Versioned mapping from virtual slot to shard."""

    version: int
    shards: tuple[int, ...]


def shard_records(
    docs: DataFrame,
    n_shards: int,
    map_dir: str,
    n_slots: int = VIRTUAL_SLOTS,
    tolerance: float = 0.01,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``size``, ``virtual_slot``, ``shard``, ``position`` (gapless from 0) and ``map_version``.

    Uses the latest slot map in ``map_dir``, whose slot count overrides ``n_slots``. If there is no
    map, or its skew exceeds ``tolerance``, a new version is saved first. ``size`` is the text's
    UTF-8 byte length (0 if null) plus 16. Rows with the same key, including null, share a slot but
    get distinct positions. Duplicate texts with different keys may land in different shards, and
    long texts are never split. Existing columns with these five names are replaced. Empty input
    still saves an evenly distributed map.
    """
    spark = docs.sparkSession
    current_map = load_slot_map(spark, map_dir)
    n_slots = len(current_map.shards) if current_map else n_slots
    text_bytes = coalesce(octet_length(quote(text_col)).cast("long"), lit(0))
    slot = pmod(xxhash64(quote(key_col)), lit(n_slots)).cast("int")
    records = docs.withColumns(
        {"size": text_bytes + RECORD_OVERHEAD, "virtual_slot": slot}
    )

    loads = compute_slot_loads(records, n_slots)
    slot_map = rebalance(current_map, loads, n_shards, tolerance)
    if slot_map != current_map:
        save_slot_map(spark, slot_map, map_dir)

    shard_row_counts = [0] * n_shards
    slot_offsets = []
    for shard, row_count in zip(slot_map.shards, loads.rows):
        slot_offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += row_count
    row_num = row_number().over(
        Window.partitionBy("virtual_slot").orderBy(quote(key_col), "size")
    )
    shard_columns = {
        "shard": _lookup_by_slot(slot_map.shards).cast("int"),
        "position": _lookup_by_slot(slot_offsets) + row_num - 1,
        "map_version": lit(slot_map.version),
    }
    return records.withColumns(shard_columns)


def compute_slot_loads(records: DataFrame, n_slots: int) -> SlotLoads:
    """Collect row and byte totals per ``virtual_slot``. The result size is fixed by ``n_slots``."""
    row_counts, sizes = [0] * n_slots, [0] * n_slots
    totals = records.groupBy("virtual_slot").agg(F.count("*"), F.sum("size"))
    for slot, count, size in totals.collect():
        row_counts[slot], sizes[slot] = count, size
    return SlotLoads(tuple(row_counts), tuple(sizes))


def rebalance(
    current_map: SlotMap | None,
    loads: SlotLoads,
    n_shards: int,
    tolerance: float = 0.01,
) -> SlotMap:
    """Rebalance a slot map, or create the initial one. An unchanged map keeps its version.

    Unassigned slots go to the least-loaded shard, largest first. Slots then move one at a time from
    heavier shards to the least-loaded one, until every shard is within ``tolerance`` of the mean
    or no move reduces the skew.
    """
    slot_sizes = loads.sizes
    if not 0 < n_shards <= len(slot_sizes):
        raise ValueError(f"{len(slot_sizes)} slots cannot make {n_shards} shards.")
    slots_by_shard = [set() for _ in range(n_shards)]
    unassigned_slots = set()
    for slot in range(len(slot_sizes)):
        if current_map and current_map.shards[slot] < n_shards:
            slots_by_shard[current_map.shards[slot]].add(slot)
        else:
            unassigned_slots.add(slot)
    shard_sizes = [sum(slot_sizes[slot] for slot in slots) for slots in slots_by_shard]

    shard_heap = sorted((size, shard) for shard, size in enumerate(shard_sizes))
    for slot in sorted(unassigned_slots, key=lambda slot: (-slot_sizes[slot], slot)):
        if slot_sizes[slot]:
            shard = shard_heap[0][1]
            shard_sizes[shard] += slot_sizes[slot]
            heapq.heapreplace(shard_heap, (shard_sizes[shard], shard))
        else:
            # Assign empty slots round-robin so that future records are spread evenly.
            shard = slot % n_shards
        slots_by_shard[shard].add(slot)

    mean = sum(shard_sizes) / n_shards
    while max(max(shard_sizes) - mean, mean - min(shard_sizes)) > tolerance * mean:
        if not (
            move := _find_rebalance_move(slots_by_shard, shard_sizes, slot_sizes, mean)
        ):
            break
        slot, source, target = move
        slots_by_shard[source].remove(slot)
        slots_by_shard[target].add(slot)
        shard_sizes[source] -= slot_sizes[slot]
        shard_sizes[target] += slot_sizes[slot]

    shard_by_slot = {
        slot: shard for shard, slots in enumerate(slots_by_shard) for slot in slots
    }
    shards = tuple(shard_by_slot[slot] for slot in range(len(slot_sizes)))
    if current_map and current_map.shards == shards:
        return current_map
    return SlotMap(current_map.version + 1 if current_map else 1, shards)


def save_slot_map(spark: SparkSession, slot_map: SlotMap, map_dir: str) -> None:
    """Write a new slot map version as a Parquet table of ``virtual_slot`` and ``shard``.

    Each attempt writes to a unique directory, so an interrupted write is ignored by readers and
    does not block a retry.
    """
    if slot_map.version in _list_committed_versions(spark, map_dir):
        raise FileExistsError(f"{map_dir} already holds version {slot_map.version}.")
    path = f"{map_dir}/version-{slot_map.version}-{uuid.uuid4().hex}"
    entries = posexplode(_array_literal(slot_map.shards).cast("array<int>"))
    spark.range(0, 1, 1, 1).select(
        entries.alias("virtual_slot", "shard")
    ).write.parquet(path)
    commit(spark, path)


def load_slot_map(
    spark: SparkSession, map_dir: str, version: int | None = None
) -> SlotMap | None:
    """Load a slot map version (default: latest). Return None if no map has been committed."""
    paths = _list_committed_versions(spark, map_dir)
    if not paths:
        return None
    version = version or max(paths)
    entries = sorted(spark.read.parquet(paths[version]).collect())
    return SlotMap(version, tuple(entry.shard for entry in entries))


def _list_committed_versions(spark: SparkSession, map_dir: str) -> dict[int, str]:
    matches = filter(
        None, map(_VERSION_PATTERN.fullmatch, sorted(list_child_names(spark, map_dir)))
    )
    paths = ((int(match[1]), f"{map_dir}/{match[0]}") for match in matches)
    return {version: path for version, path in paths if is_committed(spark, path)}


def _find_rebalance_move(
    slots_by_shard: list[set[int]],
    shard_sizes: list[int],
    slot_sizes: tuple[int, ...],
    mean: float,
) -> tuple[int, int, int] | None:
    """Find a slot whose move to the least-loaded shard narrows the gap between the two shards.

    Returns ``(slot, source, target)``, or None if there is no such slot.
    """
    *sources, target = sorted(
        range(len(shard_sizes)), key=lambda shard: -shard_sizes[shard]
    )
    for source in sources:
        ideal_size = min(shard_sizes[source] - mean, mean - shard_sizes[target])
        gap = shard_sizes[source] - shard_sizes[target]
        if candidates := [
            slot for slot in slots_by_shard[source] if 0 < slot_sizes[slot] < gap
        ]:
            return (
                min(
                    candidates,
                    key=lambda slot: (abs(slot_sizes[slot] - ideal_size), slot),
                ),
                source,
                target,
            )
    return None


def _lookup_by_slot(values: tuple[int, ...] | list[int]) -> Column:
    return _array_literal(values)[col("virtual_slot")]


def _array_literal(values: tuple[int, ...] | list[int]) -> Column:
    """Build a large array from one JSON literal; ``F.array`` would add a plan node per element."""
    return from_json(lit(json.dumps(values)), "array<long>")
