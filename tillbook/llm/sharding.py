"""Hash-based sharding with a fixed number of virtual slots.

Each row hashes to a stable slot; only the small slot-to-shard map changes. The map is computed from
slot sizes in bytes, versioned, and updated incrementally when the data or shard count changes, so
rebalancing moves few slots. Rows are processed with built-in Spark functions only.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.files import SharedPath
from tillbook.llm.tables import typed_literal, create_literal_df
from tillbook.operators.ordering import with_serial_ids

_SLOT_MAP_SCHEMA = (
    "virtual_slot int, shard int, bytes bigint, spread boolean, n_shards int"
)


@dataclass(frozen=True)
class RecordColumns:
    """Names of the columns holding a row's key, size and co-location group.

    Rows in the same ``group`` share a slot, unless that slot is too skewed to balance, in which case its rows are
    redistributed across all slots by ``key``. Nulls hash like any other value, and a null size counts as 0.
    """

    key: str
    size: str
    group: str


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard map, with each slot's size in bytes at planning time."""

    version: int
    n_shards: int
    shards: list[int]
    sizes: list[int]
    spread: list[int]


@dataclass(frozen=True)
class SlotMapStore:
    """Versioned slot map storage, with one immutable Parquet directory per version."""

    spark: SparkSession
    folder: str

    def versions(self) -> list[int]:
        """Return the saved versions in ascending order."""
        base_dir = SharedPath(self.spark, self.folder)
        names = base_dir.names() if base_dir.exists() else []
        return sorted(
            int(name.removeprefix("version="))
            for name in names
            if name.startswith("version=")
        )

    def load(self, version: int | None = None) -> SlotMap | None:
        """Load the given version. By default, return the latest, or None if nothing has been saved."""
        version = max(self.versions(), default=None) if version is None else version
        if version is None:
            return None
        slots = sorted(
            self.spark.read.schema(_SLOT_MAP_SCHEMA)
            .parquet(f"{self.folder}/version={version}")
            .collect()
        )
        spread_slots = [slot.virtual_slot for slot in slots if slot.spread]
        return SlotMap(
            version,
            slots[0].n_shards,
            [s.shard for s in slots],
            [s.bytes for s in slots],
            spread_slots,
        )

    def save(self, slot_map: SlotMap) -> None:
        """Save a new version via a staging directory, so it is only visible once fully written."""
        spread_slots = set(slot_map.spread)
        n_shards = slot_map.n_shards
        slots = (
            {
                "virtual_slot": slot,
                "shard": shard,
                "bytes": size,
                "spread": slot in spread_slots,
                "n_shards": n_shards,
            }
            for slot, (shard, size) in enumerate(zip(slot_map.shards, slot_map.sizes))
        )
        base_dir = SharedPath(self.spark, self.folder)
        with base_dir.temporary_folder() as staging_dir:
            create_literal_df(self.spark, slots, _SLOT_MAP_SCHEMA).write.parquet(
                str(staging_dir / "map")
            )
            (staging_dir / "map").rename_to(base_dir / f"version={slot_map.version}")


def rebalance(
    df: DataFrame,
    record_columns: RecordColumns,
    store: SlotMapStore,
    n_shards: int,
    n_slots: int = 4096,
    tolerance: float = 0.005,
) -> SlotMap:
    """Compute slot sizes, balance the shards by bytes, then save and return the next slot map version.

    The first version fixes ``n_slots``. Later versions keep each slot's assignment unless its shard was removed
    or two shards differ by more than ``tolerance`` times the mean shard size. Empty input produces a valid map.
    """
    previous = store.load()
    n_slots = len(previous.shards) if previous else n_slots
    if not 0 < n_shards <= n_slots:
        raise ValueError(f"n_shards must be between 1 and the {n_slots} slots")
    spread_slots = previous.spread if previous else []
    sizes = _compute_slot_sizes(df, record_columns, n_slots, spread_slots)
    skew_threshold = sum(sizes) / n_shards / 2
    skewed_slots = {slot for slot, size in enumerate(sizes) if size > skew_threshold}
    if not skewed_slots.issubset(spread_slots):
        spread_slots = sorted(skewed_slots.union(spread_slots))
        sizes = _compute_slot_sizes(df, record_columns, n_slots, spread_slots)
    shards = _rebalance_slots(
        previous.shards if previous else [n_shards] * n_slots,
        sizes,
        n_shards,
        tolerance,
    )
    slot_map = SlotMap(
        previous.version + 1 if previous else 1, n_shards, shards, sizes, spread_slots
    )
    store.save(slot_map)
    return slot_map


def assign_shards(
    df: DataFrame, record_columns: RecordColumns, slot_map: SlotMap
) -> DataFrame:
    """Add or replace the ``virtual_slot`` and ``shard`` columns. Duplicate rows are preserved."""
    slot = _virtual_slot(record_columns, len(slot_map.shards), slot_map.spread)
    return df.withColumns(
        {
            "virtual_slot": slot,
            "shard": typed_literal(slot_map.shards, "array<int>")[slot],
        }
    )


def with_positions(sharded: DataFrame, record_columns: RecordColumns) -> DataFrame:
    """Add or replace ``position``, a zero-based row number per shard by slot and key. Ties get consecutive numbers."""
    counts = dict(sharded.groupBy("shard").count().collect())
    shard_offsets = accumulate(
        (counts.get(shard, 0) for shard in range(max(counts, default=0))), initial=0
    )
    nested = sharded.select(
        "shard",
        "virtual_slot",
        F.col(record_columns.key).alias("key"),
        F.struct("*").alias("row"),
    )
    numbered = with_serial_ids(
        nested, "position", ["shard", "virtual_slot", "key"], after=-1
    )
    position = (
        F.col("position")
        - typed_literal(list(shard_offsets), "array<bigint>")[F.col("shard")]
    )
    return numbered.select(
        F.col("row").withField("position", position).alias("row")
    ).select("row.*")


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard``. Large shards are written by multiple tasks."""
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)


def _virtual_slot(
    record_columns: RecordColumns, n_slots: int, spread_slots: list[int]
) -> Column:
    group_slot, key_slot = (
        F.pmod(F.xxhash64(name), n_slots).cast("int")
        for name in (record_columns.group, record_columns.key)
    )
    return (
        F.when(group_slot.isin(spread_slots), key_slot).otherwise(group_slot)
        if spread_slots
        else group_slot
    )


def _compute_slot_sizes(
    df: DataFrame, record_columns: RecordColumns, n_slots: int, spread_slots: list[int]
) -> list[int]:
    sizes = dict(
        df.groupBy(_virtual_slot(record_columns, n_slots, spread_slots))
        .agg(F.sum(record_columns.size))
        .collect()
    )
    return [sizes.get(slot) or 0 for slot in range(n_slots)]


def _rebalance_slots(
    shards: list[int], sizes: list[int], n_shards: int, tolerance: float
) -> list[int]:
    """Place unassigned slots, largest first, then move slots from overloaded shards to the least loaded one."""
    slots_by_shard: list[list[tuple[int, int]]] = [[] for _ in range(n_shards)]
    loads = [0] * n_shards
    shards = list(shards)

    def assign_slot(slot: int, shard: int) -> None:
        insort(slots_by_shard[shard], (sizes[slot], slot))
        loads[shard] += sizes[slot]
        shards[slot] = shard

    def get_least_loaded_shard() -> int:
        return loads.index(min(loads))

    for slot in sorted(
        range(len(shards)), key=lambda slot: (shards[slot] >= n_shards, -sizes[slot])
    ):
        if shards[slot] < n_shards:
            assign_slot(slot, shards[slot])
        else:
            assign_slot(
                slot, get_least_loaded_shard() if sizes[slot] else slot % n_shards
            )

    mean_load = sum(sizes) / n_shards
    source_shards = set(range(n_shards))
    while source_shards:
        source, target = (
            max(source_shards, key=loads.__getitem__),
            get_least_loaded_shard(),
        )
        imbalance = loads[source] - loads[target]
        if imbalance <= tolerance * mean_load:
            break
        # Pick the largest slot that fits the source's excess load, falling back to its smallest non-empty slot.
        excess_load = min(imbalance / 2, loads[source] - mean_load)
        insertion_points = [
            bisect_right(slots_by_shard[source], (size, len(shards)))
            for size in (excess_load, 0)
        ]
        candidate_idx = max(insertion_points[0] - 1, insertion_points[1])
        if slots_by_shard[source][candidate_idx][0] >= imbalance:
            source_shards.remove(source)
            continue
        size, slot = slots_by_shard[source].pop(candidate_idx)
        loads[source] -= size
        assign_slot(slot, target)
    return shards
