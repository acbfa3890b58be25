"""Iterative message passing over a clique graph, without reshuffling its memberships on each iteration.

Cliques are hash-partitioned into blocks and nodes into slices. Each block is packed into arrays once and cached.
The routing table lists the nodes of each (block, slice) pair. An iteration then shuffles one array of values
per route in each direction.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.checkpoints import CheckpointFn
from tillbook.operators.partitioning import estimate_task_count, partition_id_for

_MESSAGE_SCHEMA = "block int, slice int, numbers binary"


@dataclass(frozen=True)
class CliqueGraph:
    """Packed blocks and their routing table, each cached in ``tasks`` partitions."""

    blocks: DataFrame
    routes: DataFrame
    tasks: int

    def nodes(self) -> DataFrame:
        return (
            self.routes.select("slice", F.explode("nodes").alias("node"))
            .distinct()
            .drop("slice")
        )

    def inflow(self, values: DataFrame) -> DataFrame:
        """Sum the other members' ``value`` (0 if missing) over each ``node``'s cliques, as ``inflow``."""

        def apply_cogrouped(
            rows: DataFrame, cached: DataFrame, key: str, func: Callable, schema: str
        ) -> DataFrame:
            partitioned = rows.repartitionById(self.tasks, F.col(key))
            return (
                partitioned.groupBy(key)
                .cogroup(cached.groupBy(key))
                .applyInArrow(func, schema)
            )

        sliced = values.select(
            "node", "value", partition_id_for(self.tasks, "node").alias("slice")
        )
        messages = apply_cogrouped(
            sliced, self.routes, "slice", _send_messages, _MESSAGE_SCHEMA
        )
        replies = apply_cogrouped(
            messages, self.blocks, "block", _propagate_messages, _MESSAGE_SCHEMA
        )
        return apply_cogrouped(
            replies,
            self.routes,
            "slice",
            _aggregate_messages,
            f"node {dict(values.dtypes)['node']}, inflow double",
        )


@contextmanager
def clique_graph(cliques: DataFrame, store: CheckpointFn) -> Iterator[CliqueGraph]:
    """Build a graph from materialized ``(clique, node)`` rows and cache it until the context exits."""
    num_tasks = estimate_task_count(cliques, growth=8)
    partition_cols = [
        partition_id_for(num_tasks, "clique").alias("block"),
        partition_id_for(num_tasks, "node").alias("slice"),
    ]
    rows = cliques.filter(F.col("clique").isNotNull()).select(
        "clique", "node", *partition_cols
    )
    schema = f"block int, slice int, nodes array<{dict(cliques.dtypes)['node']}>, memberships binary"
    packed = store(
        rows.repartitionById(num_tasks, F.col("block"))
        .groupBy("block")
        .applyInArrow(_pack_block, schema)
    )
    blocks = (
        packed.filter("slice IS NULL")
        .select("block", "memberships")
        .repartitionById(num_tasks, F.col("block"))
    )
    routes = (
        packed.filter("slice IS NOT NULL")
        .drop("memberships")
        .repartitionById(num_tasks, F.col("slice"))
    )
    try:
        # The planner only uses a cached DataFrame's partitioning once the cache is materialized.
        for df in (blocks, routes):
            df.persist().count()
        yield CliqueGraph(blocks, routes, num_tasks)
    finally:
        for df in (blocks, routes):
            df.unpersist()


def _pack_block(rows: pa.Table) -> pa.Table:
    """Pack a block into its routes plus one row of (clique, node) index pairs. Nodes are indexed in route order."""
    cliques, nodes = (
        rows[name].combine_chunks().dictionary_encode("encode")
        for name in ("clique", "node")
    )
    node_indices = nodes.indices.to_numpy()
    node_slices = np.empty(len(nodes.dictionary), np.int32)
    node_slices[node_indices] = rows["slice"].to_numpy()
    sort_order = np.argsort(node_slices, kind="stable")
    slices, starts = np.unique(node_slices[sort_order], return_index=True)
    memberships = np.array(
        [cliques.indices.to_numpy(), np.argsort(sort_order)[node_indices]], np.int32
    )
    offsets = pa.array([*starts.tolist(), len(sort_order), len(sort_order)], pa.int32())
    return pa.table(
        {
            "block": pa.repeat(rows["block"][0], len(slices) + 1),
            "slice": pa.array([*slices.tolist(), None], pa.int32()),
            "nodes": pa.ListArray.from_arrays(
                offsets, nodes.dictionary.take(sort_order)
            ),
            "memberships": pa.array(
                [None] * len(slices) + [memberships.tobytes()], pa.binary()
            ),
        }
    )


def _send_messages(values: pa.Table, routes: pa.Table) -> pa.Table:
    value_indices = pc.index_in(
        pc.list_flatten(routes["nodes"]), value_set=values["node"].combine_chunks()
    )
    node_values = values["value"].take(value_indices).fill_null(0.0).to_numpy()
    return _encode_messages(
        routes, node_values, pc.list_value_length(routes["nodes"]).to_pylist()
    )


def _propagate_messages(messages: pa.Table, block: pa.Table) -> pa.Table:
    messages = messages.sort_by("slice")
    arrays = _decode_messages(messages)
    clique_indices, node_indices = np.frombuffer(
        block["memberships"][0].as_py(), np.int32
    ).reshape(2, -1)
    member_values = np.concatenate(arrays)[node_indices]
    inflow = np.bincount(
        node_indices,
        np.bincount(clique_indices, member_values)[clique_indices] - member_values,
    )
    return _encode_messages(messages, inflow, list(map(len, arrays)))


def _aggregate_messages(messages: pa.Table, routes: pa.Table) -> pa.Table:
    nodes = (
        pc.list_flatten(routes.sort_by("block")["nodes"])
        .combine_chunks()
        .dictionary_encode("encode")
    )
    inflow = np.bincount(
        nodes.indices.to_numpy(),
        np.concatenate(_decode_messages(messages.sort_by("block"))),
    )
    return pa.table({"node": nodes.dictionary, "inflow": inflow})


def _encode_messages(
    routes: pa.Table, node_values: np.ndarray, lengths: list[int]
) -> pa.Table:
    payloads = [
        node_values[end - length : end].tobytes()
        for length, end in zip(lengths, np.cumsum(lengths))
    ]
    return routes.select(["block", "slice"]).append_column(
        "numbers", pa.array(payloads, pa.binary())
    )


def _decode_messages(messages: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(payload) for payload in messages["numbers"].to_pylist()]
