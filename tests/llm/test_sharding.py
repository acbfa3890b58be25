import random
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import create_df_with_extra_columns
from tillbook.llm.queries import shard_documents
from tillbook.llm.sharding import (
    RecordColumns,
    SlotMapStore,
    assign_shards,
    rebalance,
    with_positions,
    write_shards,
)

RECORDS = RecordColumns(key="doc_id", size="size", group="text")
SCHEMA = "doc_id bigint, size bigint, text string"


@pytest.fixture
def store(spark, tmp_path):
    return SlotMapStore(spark, str(tmp_path / "maps"))


@pytest.fixture
def varied(spark):
    rng = random.Random(1)
    return create_df_with_extra_columns(
        spark,
        [(key, rng.randint(1, 5000), f"text {key}") for key in range(6000)],
        SCHEMA,
    )


def compute_shard_sizes(rows):
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
    return shard_sizes


def test_shard_documents_creates_16_balanced_shards_with_contiguous_slots(
    spark, typical_dir, documents
):
    texts = {row.doc_id: row.text.encode() for row in documents.collect()}
    rows = shard_documents(spark, typical_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (key, len(t) + 1, zlib.crc32(t)) for key, t in texts.items()
    )
    assert sorted(compute_shard_sizes(rows)) == list(range(16))
    assert max(compute_shard_sizes(rows).values()) < 1.01 * min(
        compute_shard_sizes(rows).values()
    )
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_adding_shard_moves_near_minimal_data(varied, store):
    initial_map = rebalance(varied, RECORDS, store, n_shards=8)
    resized_map = rebalance(varied, RECORDS, store, n_shards=9)
    moved_size = sum(
        size
        for size, old, new in zip(
            resized_map.sizes, initial_map.shards, resized_map.shards
        )
        if old != new
    )
    assert moved_size < 1.05 * sum(resized_map.sizes) / 9
    shard_sizes = compute_shard_sizes(
        assign_shards(varied, RECORDS, resized_map).collect()
    )
    assert len(shard_sizes) == 9 and max(shard_sizes.values()) < 1.01 * min(
        shard_sizes.values()
    )
    assert store.versions() == [1, 2]
    assert (store.load(1), store.load()) == (initial_map, resized_map)


def test_removing_shard_moves_only_its_slots_and_is_idempotent(varied, store):
    initial_map = rebalance(varied, RECORDS, store, n_shards=8)
    resized_map = rebalance(varied, RECORDS, store, n_shards=7)
    assert {
        old for old, new in zip(initial_map.shards, resized_map.shards) if old != new
    } == {7}
    assert rebalance(varied, RECORDS, store, n_shards=7).shards == resized_map.shards


def test_skewed_group_is_split_across_shards(spark, store):
    skewed_df = create_df_with_extra_columns(
        spark,
        [(key, 100, "copy" if key % 3 == 0 else str(key)) for key in range(6000)],
        SCHEMA,
    )
    shard_sizes = compute_shard_sizes(
        assign_shards(
            skewed_df, RECORDS, rebalance(skewed_df, RECORDS, store, n_shards=16)
        ).collect()
    )
    assert max(shard_sizes.values()) < 1.01 * min(shard_sizes.values())


def test_assigns_positions_to_null_duplicate_and_oversized_rows(
    spark, store, tmp_path, like_a_cluster
):
    edge_case_df = create_df_with_extra_columns(
        spark,
        [(None, None, None), (1, 1, ""), (1, 1, ""), (2, 10**12, "huge"), (3, 5, None)],
        SCHEMA,
    )
    assigned_df = assign_shards(
        edge_case_df, RECORDS, rebalance(edge_case_df, RECORDS, store, n_shards=2)
    )
    rows = with_positions(assigned_df, RECORDS).collect()
    counts = Counter(row.shard for row in rows)
    assert {(row.shard, row.position) for row in rows} == {
        (s, p) for s, n in counts.items() for p in range(n)
    }
    assert len(rows) == 5 and all(row.key == row.row == "extra" for row in rows)
    write_shards(assigned_df, str(tmp_path / "shards"))
    assert (
        Counter(
            row.shard for row in spark.read.parquet(str(tmp_path / "shards")).collect()
        )
        == counts
    )


def test_empty_input_produces_valid_slot_map(spark, store):
    empty_df = create_df_with_extra_columns(spark, [], SCHEMA)
    slot_map = rebalance(empty_df, RECORDS, store, n_shards=4)
    assert set(Counter(slot_map.shards).values()) == {1024}
    assert with_positions(assign_shards(empty_df, RECORDS, slot_map), RECORDS).isEmpty()
