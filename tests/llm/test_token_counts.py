import random

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    create_df_with_extra_columns,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)
from tillbook.llm.queries import PIECE_MODEL, count_document_tokens, get_tokenizer_path
from tillbook.llm.token_counts import count_tokens


@pytest.fixture(scope="module")
def count_whole():
    processor = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    return lambda doc_id, text: (
        doc_id,
        len((text or "").encode()),
        len(processor.encode(text or "")),
    )


def test_token_counts_match_sentencepiece(spark, typical_dir, documents, count_whole):
    expected = sorted(count_whole(row.doc_id, row.text) for row in documents.collect())
    assert collect_sorted_rows(count_document_tokens(spark, typical_dir)) == [
        (*row, row[2] > 4096) for row in expected
    ]


@pytest.mark.parametrize("chunk_chars, overlap_chars", [(7, 3), (12, 12), (101, 20)])
def test_chunked_counts_are_exact_with_small_overlaps(
    spark, count_whole, chunk_chars, overlap_chars
):
    rng = random.Random(chunk_chars)
    fragments = [
        "a",
        "a",
        " ",
        "  ",
        "\n",
        "▁",
        "=",
        "the",
        "ing",
        "😀",
        "𒀱",
        "漢",
        "\0",
        "<s>",
        "é",
        "1",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 150))) for _ in range(400)]
    texts += [
        None,
        "",
        " ",
        "a" * 3001,
        " " * 999,
        "x" + "=" * 2000,
        "𒀱" * 300,
        generate_text(rng, 2000),
    ]
    rows = [
        *enumerate(texts),
        (None, texts[-1]),
        (0, texts[-1]),
        (0, texts[-1]),
        (0, texts[-2]),
    ]
    counts_df = count_tokens(
        create_df_with_extra_columns(spark, rows),
        get_tokenizer_path(PIECE_MODEL),
        chunk_chars,
        overlap_chars,
    )
    assert collect_sorted_rows(counts_df) == sort_rows(
        count_whole(*row) for row in rows
    )


def test_counts_tokens_in_large_document(spark, count_whole):
    text = generate_text(random.Random(1), 200_000)
    assert collect_sorted_rows(
        count_tokens(
            create_df_with_extra_columns(spark, [(1, text)]),
            get_tokenizer_path(PIECE_MODEL),
        )
    ) == [count_whole(1, text)]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            count_tokens(
                create_df_with_extra_columns(spark, []), get_tokenizer_path(PIECE_MODEL)
            )
        )
        == []
    )
