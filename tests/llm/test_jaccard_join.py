import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    find_connected_components,
    create_df_with_extra_columns,
    generate_text,
    collect_sorted_rows,
    words,
)
from tillbook.checkpoints import materialize
from tillbook.llm import jaccard_join, segment_screen
from tillbook.llm.jaccard_join import deduplicate_by_similarity, find_similarity_groups
from tillbook.llm.queries import group_near_duplicates
from tillbook.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from tillbook.llm.segments import PostingListLengths, JaccardSimilarity


def brute_force_groups(texts, similarity=JaccardSimilarity()):
    def get_shingles(text):
        tokens = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        starts = range(max(len(tokens) - similarity.words + 1, bool(tokens)))
        return {tuple(tokens[start : start + similarity.words]) for start in starts}

    def is_similar(a, b):
        overlap, (numerator, denominator) = (
            len(a & b),
            similarity.threshold.as_integer_ratio(),
        )
        return overlap and overlap * denominator >= numerator * (
            len(a) + len(b) - overlap
        )

    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    components = find_connected_components(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if is_similar(*map(shingles.get, pair))
        ),
    )
    return sorted(
        (doc_id, len(shingles[doc_id]), components[doc_id]) for doc_id in shingles
    )


def generate_near_duplicates(rng, n_words, n_variants, max_edits):
    original = words(rng, n_words)
    for _ in range(n_variants):
        variant = original[: n_words - rng.randint(0, max_edits)]
        for _ in range(rng.randint(0, max_edits)):
            variant.insert(rng.randint(0, len(variant)), *words(rng, 1))
        yield " ".join(variant)


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 200),
    st.integers(0, 2**32),
    st.sampled_from([0.3, 0.5, 0.75, 0.9]),
    st.booleans(),
)
def test_any_allocation_finds_candidate_pair_at_threshold(
    overlap, seed, threshold, single_segment
):
    rng = np.random.default_rng(seed)
    similarity = JaccardSimilarity(threshold=threshold)
    union_size = int(overlap / similarity.threshold)
    tokens = rng.integers(
        2**40 if single_segment else 2**64, size=union_size, dtype=np.uint64
    )
    split_index = rng.integers(overlap, union_size + 1)
    token_sets = tokens[:split_index], np.append(tokens[:overlap], tokens[split_index:])
    partitioned_sets = [
        list(similarity.partitions(np.sort(token_set))) for token_set in token_sets
    ]
    index_keys = [
        {key for part in parts for key in part.entries()[0].tolist()}
        for parts in partitioned_sets
    ]
    counts = Counter([*index_keys[0], *index_keys[1]])
    posting_lengths = PostingListLengths(
        np.array(list(counts)),
        np.array(list(counts.values())) + rng.integers(3, size=len(counts)),
    )
    for parts, other_keys in zip(partitioned_sets, reversed(index_keys)):
        assert any(
            key in other_keys
            for part in parts
            for key in part.allocate(posting_lengths).tolist()
        )


def test_document_groups_match_brute_force_and_sql(spark, typical_dir, documents):
    texts = {row.doc_id: row.text for row in documents.collect()}
    groups_df = group_near_duplicates(spark, typical_dir)
    assert collect_sorted_rows(groups_df) == brute_force_groups(texts)
    assert_matches_sql(groups_df, NEAR_DUPLICATE_GROUPS, typical_dir)


@pytest.mark.parametrize(
    "similarity",
    [JaccardSimilarity(), JaccardSimilarity(2, Fraction(2, 5))],
    ids=["default", "loose"],
)
def test_borderline_pairs_dense_clusters_and_chains_match_brute_force(
    spark, like_a_cluster, similarity
):
    rng = random.Random(8)
    texts = [
        text
        for n_words in range(1, 120, 2)
        for text in generate_near_duplicates(rng, n_words, 5, 1 + n_words // 25)
    ]
    shared_prefix = generate_text(rng, 60)
    chain_words = words(rng, 400)
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(5, 40))}" for _ in range(100)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += generate_near_duplicates(rng, 100, 200, 3)
    texts = dict(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))
    groups_df = find_similarity_groups(
        create_df_with_extra_columns(spark, texts.items()),
        similarity,
        block_shingles=8000,
    )
    assert collect_sorted_rows(groups_df) == brute_force_groups(texts, similarity)


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    row_counts = []
    original_verify = jaccard_join._verify
    monkeypatch.setattr(
        jaccard_join,
        "_verify",
        lambda df, *args: row_counts.append(df.count()) or original_verify(df, *args),
    )
    base_text = generate_text(random.Random(1), 80)
    docs = create_df_with_extra_columns(
        spark, [(doc_id, f"{base_text} {doc_id}") for doc_id in range(3000)]
    )
    assert {
        row.component_id
        for row in find_similarity_groups(docs, block_shingles=16_000).collect()
    } == {0}
    assert sum(row_counts) < 2 * 3000


def test_screening_skips_buckets_without_signatures(spark, monkeypatch):
    monkeypatch.setattr(segment_screen, "_TEXT_BYTES_PER_BUCKET", 1e-6)
    rng = random.Random(5)
    base_text = generate_text(rng, 80)
    rows = [
        (1, base_text),
        (2, f"{base_text} more"),
        (3, generate_text(rng, 80)),
        (4, " "),
    ]
    docs = create_df_with_extra_columns(spark, rows).repartitionByRange(4, "doc_id")
    texts_df = docs.select(
        "doc_id", F.unhex(F.md5("text")), F.col("text").cast("binary")
    ).toDF("id", "digest", "text")
    screened_df = segment_screen.screen_candidates(
        materialize(texts_df), JaccardSimilarity()
    ).select("id", "unsettled")
    assert collect_sorted_rows(screened_df) == [
        (1, True),
        (2, True),
        (3, False),
        (4, False),
    ]


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    long_text = generate_text(rng, 100_000)
    seven_words = "a b c d e f g"
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "Two  words"),
        (6, "two\tWORDS"),
        (7, "É"),
        (8, "é"),
    ]
    rows += [
        (9, long_text),
        (10, f"{long_text} end"),
        (11, seven_words),
        (12, f"{seven_words} h"),
        (13, "two\xa0words"),
    ]
    duplicate_rows = [
        (None, "two words"),
        (None, "two words"),
        (5, "Two  words"),
        (1, None),
    ]
    docs = create_df_with_extra_columns(spark, rows + duplicate_rows)
    assert collect_sorted_rows(find_similarity_groups(docs)) == [
        (None, 1, None)
    ] * 2 + brute_force_groups(dict(rows))
    deduplicated_df = deduplicate_by_similarity(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row[0] for row in collect_sorted_rows(deduplicated_df)] == [
        None,
        None,
        1,
        2,
        3,
        4,
        5,
        7,
        8,
        9,
        11,
        13,
    ]


def test_handles_empty_input(spark):
    assert (
        collect_sorted_rows(
            deduplicate_by_similarity(create_df_with_extra_columns(spark, []))
        )
        == []
    )
