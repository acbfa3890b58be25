"""Merge-on-read upserts and deletes for warehouse tables, writing only the changed rows."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.checkpoints import measured, scratch_tables
from tillbook.operators.changes import (
    VERSION_COLUMNS,
    as_initial_inserts,
    is_delete,
    get_latest_changes,
)
from tillbook.operators.joins import split_by_bloom_filter
from tillbook.sources.warehouse import Warehouse

_STATE_PROPERTY = "tillbook.state"
# Compact edits into the base table after at most this many updates to limit the files opened per read.
_MAX_UPDATES = 200
# Broadcast up to this many 8-byte keys to avoid shuffling the table during a lookup.
_MAX_BROADCAST_KEYS = 1_000_000


class _TableState(NamedTuple):
    generation: int
    base_rows: int
    updates: int = 0
    edits: int = 0


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with an integer ``key``, published as a view over a base table and an edits table.

    Updates append to the edits table, and the view returns the latest rows per key. An update is committed by
    redefining the view, so failed updates are never visible. Once the edited key count exceeds both half the
    base row count and ``min_edits_to_compact``, the two tables are compacted into a new base table.
    """

    warehouse: Warehouse
    name: str
    key: str
    min_edits_to_compact: int = 100_000

    def is_ready(self) -> bool:
        """Return whether ``initialize`` has completed and the table hasn't been replaced since."""
        return self.warehouse.exists(
            self.name
        ) and _STATE_PROPERTY in self.warehouse.properties(self.name)

    def initialize(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, which may be derived from the table itself."""
        generation = uuid.uuid4().int >> 64
        base_table, _ = self._parts(generation)
        self.warehouse.replace(base_table, df)
        self._commit(
            _TableState(generation, self.warehouse.read(base_table).count()), df.columns
        )

    def read(self) -> DataFrame:
        return self.warehouse.read(self.name)

    def update(
        self, keys_df: DataFrame, update_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace the existing rows for the keys in ``keys_df`` with the result of applying ``update_fn`` to them.

        Keys missing from the result are deleted. ``update_fn`` must not return keys outside ``keys_df``.
        """
        state = _TableState(
            *map(int, self.warehouse.properties(self.name)[_STATE_PROPERTY].split())
        )
        with self._look_up(keys_df) as (keys_df, key_count, existing_df):
            if not key_count:
                return
            state = state._replace(
                updates=state.updates + 1, edits=state.edits + key_count
            )
            # Also write a tombstone for each key to hide its previous rows.
            edits_df = (
                update_fn(existing_df)
                .select(existing_df.columns)
                .withColumn("is_marker", F.lit(False))
            )
            edits_df = edits_df.unionByName(
                keys_df.withColumn("is_marker", F.lit(True)), allowMissingColumns=True
            )
            _, edits_table = self._parts(state.generation)
            self.warehouse.overwrite(
                edits_table,
                edits_df.withColumn("update_no", F.lit(state.updates)),
                ["update_no"],
            )
        self._commit(state, existing_df.columns)
        if (
            state.edits > max(state.base_rows / 2, self.min_edits_to_compact)
            or state.updates >= _MAX_UPDATES
        ):
            self.initialize(self.read())

    @contextmanager
    def _look_up(
        self, keys_df: DataFrame
    ) -> Iterator[tuple[DataFrame, int, DataFrame]]:
        """Yield the distinct keys, their count and their existing rows. A range filter enables Parquet data skipping."""
        with scratch_tables(self.warehouse.spark) as checkpoint:
            aggregates = {
                "keys": F.count("*"),
                "low": F.min(self.key),
                "high": F.max(self.key),
            }
            keys_df, stats = measured(
                checkpoint, keys_df.select(self.key).distinct(), **aggregates
            )
            in_range_df = self.read().filter(
                F.col(self.key).between(stats["low"], stats["high"])
            )
            lookup_df = (
                F.broadcast(keys_df)
                if stats["keys"] <= _MAX_BROADCAST_KEYS
                else keys_df
            )
            yield keys_df, stats["keys"], in_range_df.join(
                lookup_df, self.key, "left_semi"
            ).select(in_range_df.columns)

    def _commit(self, state: _TableState, columns: list[str]) -> None:
        backing_tables = self._parts(state.generation)
        (base_table, edits_table), select_list, key = (
            map(self.warehouse.sql_name, backing_tables),
            "`, `".join(columns),
            self.key,
        )
        query = f"SELECT `{select_list}` FROM {base_table}"
        if state.updates:
            query = f"""
                WITH latest AS (
                    SELECT `{key}`, max(update_no) AS update_no FROM {edits_table}
                    WHERE is_marker AND update_no <= {state.updates} GROUP BY `{key}`)
                {query} ANTI JOIN latest USING (`{key}`)
                UNION ALL
                SELECT `{select_list}` FROM {edits_table} SEMI JOIN latest USING (`{key}`, update_no) WHERE NOT is_marker
            """
        self.warehouse.publish_view(
            self.name,
            query,
            backing_tables,
            {_STATE_PROPERTY: " ".join(map(str, state))},
        )

    def _parts(self, generation: int) -> list[str]:
        return [f"{self.name}_{suffix}_{generation:x}" for suffix in ("base", "edits")]


class Replica(KeyedTable):
    """A table replica maintained from the source table's change log.

    Each row stores the version of its latest change, and deleted rows are retained as tombstones.
    Late-arriving older changes therefore cannot overwrite newer ones or restore deleted rows.
    Merges are idempotent, and the result does not depend on how the log is batched.
    """

    def start_from(self, snapshot_df: DataFrame) -> None:
        """Load the initial snapshot unless the replica is already initialized."""
        if not self.is_ready():
            self.restart_from(snapshot_df)

    def restart_from(self, snapshot_df: DataFrame) -> None:
        """Reinitialize the replica from a snapshot, discarding all applied changes."""
        self.initialize(as_initial_inserts(snapshot_df))

    def news(self, changes_df: DataFrame) -> DataFrame:
        """Return the changes that a merge would apply, at most one per key."""
        candidates_df, _ = split_by_bloom_filter(self.read(), changes_df, self.key)
        versions_df = candidates_df.select(
            self.key, F.struct(*VERSION_COLUMNS).alias("applied")
        )
        latest_df = get_latest_changes(changes_df, self.key).join(
            versions_df, self.key, "left"
        )
        return latest_df.filter(
            F.col("applied").isNull() | (F.struct(*VERSION_COLUMNS) > F.col("applied"))
        ).drop("applied")

    def accept(self, new_changes_df: DataFrame) -> None:
        """Upsert the materialized result of ``news``. Versions were already compared, so the table isn't rescanned."""
        self.update(new_changes_df, lambda _: new_changes_df)

    def merge(self, changes_df: DataFrame) -> None:
        """Merge any subset of the change log into the replica."""

        def resolve_latest(existing_df: DataFrame) -> DataFrame:
            return get_latest_changes(
                existing_df.unionByName(changes_df.select(existing_df.columns)),
                self.key,
            )

        self.update(changes_df, resolve_latest)

    def current_rows(self) -> DataFrame:
        """Return non-deleted rows with the ``changed_at`` and ``change_id`` of their latest change."""
        return self.read().filter(~is_delete()).drop("op")
