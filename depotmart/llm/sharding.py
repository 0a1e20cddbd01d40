"""Split a corpus into byte-balanced shards using a fixed number of virtual slots.

Each document id hashes to a fixed virtual slot, and a small, versioned map assigns each slot to a
shard. Rebalancing updates the map, so only documents in reassigned slots change shards.

A document's size is the UTF-8 length of its text (zero if null) plus one byte for a separator.
Documents with identical text are distributed like any others. A row with a null id is hashed by its
text, and duplicate rows get distinct positions in the same shard. Long texts are never split, and
ties between equally loaded shards go to the lowest shard number. Extra columns are ignored
regardless of their names, and empty input produces empty output.
"""

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotmart.errors import SettingError
from depotmart.llm import corpus
from depotmart.sources import files

VIRTUAL_SLOTS = 4096


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping: virtual slot ``i`` is assigned to shard ``shard_of[i]``."""

    version: int
    shards: int
    shard_of: list[int]

    @property
    def slots(self) -> int:
        return len(self.shard_of)


class SlotLoads(NamedTuple):
    """Row and byte counts per virtual slot."""

    rows: np.ndarray
    bytes: np.ndarray


class SlotMapStore:
    """A directory containing every version of a slot map. Stored versions are immutable."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, str(root)

    def read(self, version: int) -> SlotMap:
        """Read the given version of the slot map. Versions start at 1."""
        return SlotMap(
            **json.loads(files.read_text_file(self.spark, self._path(version)))
        )

    def latest(self) -> SlotMap | None:
        """Return the latest slot map, or ``None`` if the store is empty."""
        latest_version = next(
            n for n in count() if not files.exists(self.spark, self._path(n + 1))
        )
        return self.read(latest_version) if latest_version else None

    def save(self, slot_map: SlotMap) -> None:
        """Write a new version atomically; fails if another job has already written it."""
        files.create_text_file_atomically(
            self.spark, self._path(slot_map.version), json.dumps(asdict(slot_map))
        )

    def _path(self, version: int) -> str:
        return f"{self.root}/slot-map-{version}.json"


def shard_documents(
    docs: DataFrame,
    store: SlotMapStore,
    num_shards: int,
    num_slots: int = VIRTUAL_SLOTS,
    tolerance: float = 0.02,
) -> DataFrame:
    """Update the stored slot map for ``docs`` and assign each row a shard and position.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard`` and a contiguous
    ``position`` within the shard. The first map fixes ``num_slots``. A new version is saved only if
    the shard count changes or shard sizes differ by more than ``tolerance`` times their mean.
    """
    slot_map = store.latest()
    num_slots = slot_map.slots if slot_map else num_slots
    if not 1 <= num_shards <= num_slots:
        raise SettingError(f"the number of shards must be between 1 and {num_slots}")
    records = corpus.stage(
        docs.select(
            corpus.doc_id(),
            (F.octet_length(corpus.text()).cast("bigint") + 1).alias("size"),
            F.crc32(corpus.text().cast("binary")).alias("text_crc32"),
            virtual_slot(num_slots).alias("virtual_slot"),
        )
    )
    loads = compute_slot_loads(records, num_slots)
    if slot_map:
        updated_map = rebalance(slot_map, loads.bytes, num_shards, tolerance)
    else:
        updated_map = build_initial_slot_map(loads.bytes, num_shards)
    if updated_map != slot_map:
        store.save(updated_map)

    # Number rows within each slot and add the slot's offset, so no task processes a whole shard.
    slot_window = Window.partitionBy("virtual_slot").orderBy(
        "doc_id", "text_crc32", "size"
    )
    slot = F.col("virtual_slot")
    position = (
        _lookup_by_slot(_slot_row_offsets(updated_map, loads.rows), slot)
        + F.row_number().over(slot_window)
        - 1
    )
    return records.withColumns(
        {"shard": _lookup_shard(updated_map, slot), "position": position}
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write each row as a ``doc`` struct to a new Parquet dataset partitioned by ``shard``."""
    shard = _lookup_shard(slot_map, virtual_slot(slot_map.slots)).alias("shard")
    sharded = docs.select(F.struct("*").alias("doc"), shard)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def virtual_slot(num_slots: int) -> Column:
    """Hash a document to a slot by id, so text edits do not move it. Null ids hash the text instead."""
    fallback_hash = F.when(corpus.doc_id().isNull(), F.xxhash64(corpus.text()))
    return F.pmod(
        fallback_hash.otherwise(F.xxhash64(corpus.doc_id())), F.lit(num_slots)
    ).cast("int")


def compute_slot_loads(records: DataFrame, num_slots: int) -> SlotLoads:
    """Count rows and bytes per slot. Collects at most one row per slot, regardless of table size."""
    loads = np.zeros((2, num_slots), np.int64)
    for slot, *load in (
        records.groupBy("virtual_slot").agg(F.count("*"), F.sum("size")).collect()
    ):
        loads[:, slot] = load
    return SlotLoads(*loads)


def build_initial_slot_map(sizes: np.ndarray, num_shards: int) -> SlotMap:
    """Greedily assign slots, largest first, to the least-loaded shard."""
    return SlotMap(
        1,
        num_shards,
        _place_unassigned_slots(
            np.full(len(sizes), num_shards), sizes, num_shards
        ).tolist(),
    )


def rebalance(
    slot_map: SlotMap, sizes: np.ndarray, num_shards: int, tolerance: float
) -> SlotMap:
    """Return the next map version with little data movement, or the same map if nothing changes.

    Slots from removed shards are reassigned first. Slots then move one at a time from the most- to
    the least-loaded shard, choosing the slot closest in size to the smaller of surplus and deficit.
    """
    shard_of = _place_unassigned_slots(np.array(slot_map.shard_of), sizes, num_shards)
    while True:
        loads = np.bincount(shard_of, sizes, num_shards)
        source = loads.argmax()
        target = loads.argmin()
        mean_load = loads.mean()
        imbalance = loads[source] - loads[target]
        candidates = np.flatnonzero(
            (shard_of == source) & (sizes > 0) & (sizes < imbalance)
        )
        if imbalance <= tolerance * mean_load or not len(candidates):
            break
        ideal_size = min(loads[source] - mean_load, mean_load - loads[target])
        shard_of[candidates[np.abs(sizes[candidates] - ideal_size).argmin()]] = target
    if num_shards == slot_map.shards and shard_of.tolist() == slot_map.shard_of:
        return slot_map
    return SlotMap(slot_map.version + 1, num_shards, shard_of.tolist())


def _place_unassigned_slots(
    shard_of: np.ndarray, sizes: np.ndarray, num_shards: int
) -> np.ndarray:
    """Assign a shard to each slot whose shard is out of range. Empty slots are assigned round-robin."""
    unassigned = np.flatnonzero(shard_of >= num_shards)
    loads = np.bincount(shard_of, sizes, num_shards)[:num_shards]
    load_heap = sorted(zip(loads.tolist(), range(num_shards), strict=True))
    for slot in unassigned[np.argsort(-sizes[unassigned], kind="stable")]:
        load, shard = load_heap[0]
        shard_of[slot] = shard if sizes[slot] else slot % num_shards
        heapq.heapreplace(load_heap, (load + sizes[slot], shard))
    return shard_of


def _slot_row_offsets(slot_map: SlotMap, row_counts: np.ndarray) -> list[int]:
    shard_totals, offsets = [0] * slot_map.shards, []
    for shard, row_count in zip(slot_map.shard_of, row_counts.tolist(), strict=True):
        offsets.append(shard_totals[shard])
        shard_totals[shard] += row_count
    return offsets


def _lookup_shard(slot_map: SlotMap, slot: Column) -> Column:
    return _lookup_by_slot(slot_map.shard_of, slot).cast("int")


def _lookup_by_slot(values: Sequence[int], slot: Column) -> Column:
    # One string is much faster to send to the JVM than thousands of literals, and is constant-folded.
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")[slot]
