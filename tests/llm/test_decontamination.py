"""Tests for benchmark decontamination. The benchmark items and the typos in their leaked copies are synthetic."""

import random

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_df_with_extra_columns,
    generate_text,
    collect_sorted_rows,
)
from tillbook.llm.decontamination import MatchConfig, drop_contaminated, find_leaks
from tillbook.llm.edit_lsh import substring_edit_distance
from tillbook.llm.queries import find_benchmark_leaks
from tillbook.llm.tables import read_table

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = "Which river flows through the old town of Großenhain, and in which year was its first stone bridge built?"


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != pattern_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def normalize_text(text):
    return " ".join(
        "".join(char if char.isalnum() else " " for char in text.casefold()).split()
    )


def add_typos(text, n_typos, rng):
    chars = list(text)
    for position in rng.sample(range(len(text)), n_typos):
        chars[position] = rng.choice(["", "q", chars[position] + "x"])
    return "".join(chars)


@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=100))
def test_bit_vector_edit_distance_matches_dynamic_programming(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


def test_flags_exactly_the_documents_containing_benchmark_items(
    spark, typical_dir, documents
):
    items = [
        normalize_text(item.text)
        for item in read_table(spark, typical_dir, "benchmark").collect()
    ]
    expected = {
        doc.doc_id: sum(map(normalize_text(doc.text).__contains__, items))
        for doc in documents.collect()
    }
    actual = find_benchmark_leaks(spark, typical_dir).collect()
    assert any(expected.values())
    assert sorted(row[:3] for row in actual) == sorted(
        (doc_id, count > 0, count) for doc_id, count in expected.items()
    )


def test_high_recall_and_no_false_positives_at_max_edit_distance(spark):
    rng = random.Random(7)
    items = [generate_text(rng, rng.choice([6, 10, 15, 30])) for _ in range(60)]
    leak_specs = [
        (rng.randrange(60), typo_rate)
        for typo_rate in (0.15, 0.15, 0.15, 0.3)
        for _ in range(70)
    ]
    texts = [
        f"{generate_text(rng, 4)} {add_typos(items[item_id], int(typo_rate * len(items[item_id])), rng)} {generate_text(rng, 4)}"
        for item_id, typo_rate in leak_specs
    ]
    distances = {
        (doc_id, item_id): reference_edit_distance(
            items[item_id], normalize_text(texts[doc_id])
        )
        for doc_id, (item_id, _) in enumerate(leak_specs)
    }
    expected_pairs = {
        pair
        for pair, distance in distances.items()
        if distance <= 0.15 * len(items[pair[1]])
    }
    leaks_df = find_leaks(
        create_df_with_extra_columns(spark, enumerate(texts)),
        create_df_with_extra_columns(spark, enumerate(items), BENCHMARK_SCHEMA),
        MatchConfig(block_chars=3000),
    )
    actual = {(doc_id, item_id): edits for doc_id, item_id, edits in leaks_df.collect()}
    assert (
        actual.keys() <= expected_pairs
        and len(actual) >= 0.9 * len(expected_pairs) > 180
    )
    assert all(edits == distances[pair] for pair, edits in actual.items())


def test_handles_edge_case_rows(spark):
    filler = generate_text(random.Random(1), 150_000)
    docs = [
        (None, QUESTION),
        (1, QUESTION.upper().replace(" ", " \n")),
        (1, QUESTION),
        (2, f"{filler} {QUESTION}"),
        (3, "前言" + "下列哪一条河流经过这座古城的中心并且最终流入大海" + "后记"),
        (4, QUESTION[:50]),
        (5, QUESTION[50:]),
        (6, None),
        (7, ""),
        (8, "yes"),
        (8, "yes"),
    ]
    items = [
        (1, QUESTION),
        (2, QUESTION),
        (3, None),
        (4, ""),
        (5, "yes"),
        (None, "下列哪一条河流经过这座古城的中心并且最终流入大海"),
    ]
    docs = create_df_with_extra_columns(spark, docs).coalesce(1)
    items = create_df_with_extra_columns(spark, items, BENCHMARK_SCHEMA)
    assert collect_sorted_rows(find_leaks(docs, items)) == [
        (None, 1, 0),
        (1, 1, 0),
        (2, 1, 0),
        (3, None, 0),
    ]
    assert collect_sorted_rows(drop_contaminated(docs, items)) == collect_sorted_rows(
        docs.filter("doc_id > 3")
    )


def test_handles_empty_inputs(spark):
    docs = create_df_with_extra_columns(spark, [(1, QUESTION)])
    items = create_df_with_extra_columns(spark, [(1, QUESTION)], BENCHMARK_SCHEMA)
    assert collect_sorted_rows(find_leaks(docs.limit(0), items)) == []
    assert collect_sorted_rows(
        drop_contaminated(docs, items.limit(0))
    ) == collect_sorted_rows(docs)
