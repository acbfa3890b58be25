import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    create_df_with_extra_columns,
    generate_text,
    collect_sorted_rows,
)
from tillbook.llm import bpe
from tillbook.llm.merge_automaton import compile_merges
from tillbook.llm.queries import WORD_VOCABULARY, encode_documents, get_tokenizer_path


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(get_tokenizer_path(WORD_VOCABULARY))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(WORD_VOCABULARY))


def apply_merges_sequentially(tokens, merges):
    for left, right, merged in merges:
        result = []
        for token in tokens:
            if result[-1:] == [left] and token == right:
                result[-1] = merged
            else:
                result.append(token)
        tokens = result
    return tokens


@pytest.mark.parametrize(
    "copies", [1, 40, 100], ids=["one_by_one", "handed_over", "in_step"]
)
@settings(max_examples=300, deadline=None)
@given(
    st.randoms(use_true_random=False),
    st.lists(st.lists(st.integers(0, 2), max_size=60), max_size=4),
)
def test_automaton_matches_sequential_merges(copies, rng, words):
    merges = [
        (rng.randrange(merged), rng.randrange(merged), merged)
        for merged in range(3, rng.randint(3, 30))
    ]
    symbols = np.array(sum(words, []) * copies, int)
    offsets = np.cumsum([0, *map(len, words * copies)])
    tokens, counts = compile_merges(3 + len(merges), merges).encode(symbols, offsets)
    expected = [apply_merges_sequentially(word, merges) for word in words] * copies
    assert (list(tokens), list(counts)) == (sum(expected, []), list(map(len, expected)))


def test_encoded_documents_match_reference_tokenizer(
    spark, typical_dir, documents, library
):
    def build_expected_row(row):
        ids = library.encode(row.text, add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        return (
            row.doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    assert collect_sorted_rows(encode_documents(spark, typical_dir)) == sorted(
        map(build_expected_row, documents.collect())
    )


def test_edge_case_texts_match_reference_tokenizer(spark, vocabulary, library):
    rng = random.Random(3)
    fragments = [
        *map(chr, range(0x400)),
        *[
            "'s",
            "'LL",
            " ",
            "\n",
            "<|endoftext|>",
            "ΟΣ",
            "😀",
            "e\u0301",
            "漢",
            "\u2003",
        ]
        * 40,
    ]
    texts = [
        None,
        "",
        " \t\n",
        "a" * 1_000_001,
        "!?" * 5000,
        generate_text(rng, 100_000),
        "<|ENDOFTEXT|>",
        "same",
        "same",
    ]
    texts += [
        generate_text(rng, 20_000).replace(" ", ""),
        "".join(map(chr, range(0x4E00, 0x9000))),
    ]
    texts += ["".join(rng.choices(fragments, k=12)) for _ in range(5000)]
    encoded_df = create_df_with_extra_columns(spark, enumerate(texts)).select(
        "doc_id", bpe.encode("text", vocabulary).alias("ids")
    )
    actual = collect_sorted_rows(
        encoded_df.withColumn("decoded", bpe.decode("ids", vocabulary))
    )
    expected_ids = [
        library.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert actual == [
        (doc_id, ids, library.decode(ids, skip_special_tokens=False))
        for doc_id, ids in enumerate(expected_ids)
    ]


@pytest.mark.parametrize(
    ("text", "ids"), [(None, []), (" ", []), ("<|endoftext|>", [49_407])]
)
def test_encodes_batch_without_regular_tokens(spark, vocabulary, text, ids):
    assert collect_sorted_rows(
        create_df_with_extra_columns(spark, [(1, text)]).select(
            bpe.encode("text", vocabulary)
        )
    ) == [(ids,)]


def test_decoding_skips_null_and_unknown_ids(spark, vocabulary):
    encoded_df = create_df_with_extra_columns(
        spark,
        [(1, None), (2, []), (3, [320, None, 99_999, -1, 49_407])],
        "doc_id bigint, ids array<int>",
    )
    decoded_df = encoded_df.select("doc_id", bpe.decode("ids", vocabulary))
    assert collect_sorted_rows(decoded_df) == [
        (1, ""),
        (2, ""),
        (3, "a</w> <|endoftext|>"),
    ]


def test_handles_empty_input(spark, vocabulary):
    assert (
        create_df_with_extra_columns(spark, [])
        .select(bpe.decode(bpe.encode("text", vocabulary), vocabulary))
        .collect()
        == []
    )


def test_rejects_unsupported_vocabulary_and_out_of_order_merges():
    with pytest.raises(ValueError, match="word ends"):
        bpe.Vocabulary.load(get_tokenizer_path("byte_bpe_50k.json"))
    with pytest.raises(ValueError, match="after both of its parts"):
        compile_merges(4, [(0, 3, 2), (0, 1, 3)])
