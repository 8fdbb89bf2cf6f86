"""Sharding with a fixed number of virtual slots and a versioned slot-to-shard map.

A record's slot is a hash of its text and never changes. Rebalancing and changing the shard count
only update the small map, so only the records in reassigned slots have to move.
"""

import bisect
import json
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caselake.llm.ordering import with_exclusive_running_total
from caselake.storage import Location, materialize


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards.

    Identical texts share a slot, except for the hot keys in `spread_texts`. These are hashes of
    texts whose duplicates alone would overfill a shard, so their rows are hashed by id instead.
    """

    version: int
    shards: int
    shard_of_slot: tuple[int, ...]
    spread_texts: tuple[int, ...]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write this version to `folder`. Existing versions are never overwritten."""
        target = Location(spark, folder) / _slot_map_file_name(self.version)
        if target.exists():
            raise FileExistsError(
                f"{target} exists; rebalance the latest version instead"
            )
        target.write_text(json.dumps(asdict(self)))

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> "SlotMap":
        """Load the given version from `folder`, defaulting to the latest."""
        location = Location(spark, folder)
        name = (
            _slot_map_file_name(version)
            if version
            else max(location.data_files(), default=_slot_map_file_name(1))
        )
        if not (location / name).exists():
            raise FileNotFoundError(f"{location / name} does not exist")
        fields = json.loads((location / name).read_text())
        return cls(
            **{key: tuple(v) if isinstance(v, list) else v for key, v in fields.items()}
        )


def plan_shards(
    documents: DataFrame,
    n_shards: int,
    n_slots: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SlotMap:
    """Build the initial slot map, balancing shards by size in bytes.

    A record's size is the UTF-8 byte length of its text (0 if null) plus 1. Duplicate rows are
    each counted. Set `n_slots` well above the largest shard count you expect to need.
    """
    if not 0 < n_shards <= n_slots:
        raise ValueError(
            "there must be at least one shard, and no more shards than slots"
        )
    initial_map = SlotMap(
        0, n_shards, tuple(slot % n_shards for slot in range(n_slots)), ()
    )
    return rebalance(documents, initial_map, n_shards, 0.0, id_column, text_column)


def rebalance(
    documents: DataFrame,
    previous: SlotMap,
    n_shards: int | None = None,
    tolerance: float = 0.01,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SlotMap:
    """Build the next slot map version for the current documents, optionally with a new shard count.

    Slots move from larger shards to the least loaded one until shard sizes differ by at most
    `tolerance` times their mean, or no move reduces the skew. Ties go to the lower shard id.
    """
    n_shards = n_shards or previous.shards
    text = _text_or_empty(text_column)
    hashed = documents.select(
        F.xxhash64(text), F.xxhash64(id_column), _record_size(text)
    )
    records = materialize(hashed.toDF("text_hash", "id_hash", "size"))
    target_size = (records.agg(F.sum("size")).first()[0] or 0) / n_shards
    # Safe to collect: fewer than `n_shards` texts can each exceed the target shard size.
    oversized = (
        records.groupBy("text_hash")
        .agg(F.sum("size").alias("size"), F.count("*").alias("copies"))
        .filter((F.col("size") > target_size) & (F.col("copies") > 1))
    )
    hot_keys = {*previous.spread_texts, *(row.text_hash for row in oversized.collect())}
    next_map = SlotMap(
        previous.version + 1, n_shards, previous.shard_of_slot, tuple(sorted(hot_keys))
    )

    sizes = [0] * len(next_map.shard_of_slot)
    by_slot = records.groupBy(
        _virtual_slot(next_map, F.col("text_hash"), F.col("id_hash"))
    )
    for slot, size in by_slot.sum("size").collect():
        sizes[slot] = size
    return replace(
        next_map,
        shard_of_slot=_rebalance_slots(next_map, sizes, tolerance * target_size),
    )


def assign_shards(
    documents: DataFrame,
    slot_map: SlotMap,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `size`, `virtual_slot` and `shard` to every row, without a shuffle.

    Null texts are treated as empty, long texts are never split, and ids may be null or duplicated.
    Existing columns with the three output names are overwritten.
    """
    text = _text_or_empty(text_column)
    slot = _virtual_slot(slot_map, F.xxhash64(text), F.xxhash64(id_column))
    shard_of_slot = F.from_json(F.lit(json.dumps(slot_map.shard_of_slot)), "array<int>")
    with_slots = documents.withColumns(
        {"size": _record_size(text), "virtual_slot": slot}
    )
    return with_slots.withColumn("shard", shard_of_slot[F.col("virtual_slot")])


def number_within_shards(assigned: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Add a contiguous, zero-based `position` within each shard, ordered by virtual slot and id.

    Ties are broken arbitrarily. Large shards are split across multiple tasks.
    """
    order = F.struct("virtual_slot", id_column)
    return with_exclusive_running_total(
        assigned, "position", F.lit(1), order, within=F.col("shard")
    )


def write_shards(assigned: DataFrame, path: str, id_column: str = "doc_id") -> None:
    """Write sorted Parquet files partitioned by `shard`. `path` must not already exist."""
    assigned.orderBy("shard", "virtual_slot", id_column).write.partitionBy(
        "shard"
    ).parquet(path)


def _rebalance_slots(
    slot_map: SlotMap, sizes: list[int], max_gap: float
) -> tuple[int, ...]:
    """Greedily reassign slots to balance the shards, moving only as many bytes as needed."""
    shards = range(slot_map.shards)
    owners = list(slot_map.shard_of_slot)
    shard_slots = [[] for _ in shards]
    loads = [0] * len(shards)

    def find_least_loaded() -> int:
        return min(shards, key=lambda shard: (loads[shard], len(shard_slots[shard])))

    def assign_slot(slot: int, shard: int) -> None:
        owners[slot] = shard
        loads[shard] += sizes[slot]
        bisect.insort(shard_slots[shard], (sizes[slot], slot))

    def find_best_move(source: int, target: int) -> tuple[int, int] | None:
        """Return the (size, slot) closest to the source's surplus, if moving it narrows the gap."""
        gap = loads[source] - loads[target]
        mean = sum(loads) / len(shards)
        ideal_size = min(gap / 2, max(loads[source] - mean, 1))
        index = bisect.bisect(shard_slots[source], (ideal_size,))
        candidates = [
            entry
            for entry in shard_slots[source][max(index - 1, 0) : index + 1]
            if 0 < entry[0] < gap
        ]
        return min(
            candidates, key=lambda entry: abs(entry[0] - ideal_size), default=None
        )

    for slot in sorted(
        range(len(sizes)), key=lambda s: (owners[s] not in shards, -sizes[s])
    ):
        assign_slot(
            slot, owners[slot] if owners[slot] in shards else find_least_loaded()
        )
    while max(loads) - min(loads) > max_gap:
        target = find_least_loaded()
        moves = (
            find_best_move(source, target)
            for source in sorted(shards, key=lambda s: -loads[s])
        )
        if not (move := next(filter(None, moves), None)):
            break
        size, slot = move
        shard_slots[owners[slot]].remove(move)
        loads[owners[slot]] -= size
        assign_slot(slot, target)
    return tuple(owners)


def _virtual_slot(slot_map: SlotMap, text_hash: Column, id_hash: Column) -> Column:
    is_hot_key = text_hash.isin(list(slot_map.spread_texts))
    key = F.when(is_hot_key, id_hash).otherwise(text_hash)
    return F.pmod(key, len(slot_map.shard_of_slot)).cast("int")


def _text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def _record_size(text: Column) -> Column:
    return F.octet_length(text).cast("long") + 1


def _slot_map_file_name(version: int) -> str:
    return f"slot-map-{version:08d}.json"
