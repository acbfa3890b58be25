"""Benchmark decontamination: find documents that contain an exact or fuzzy match of a benchmark item.

The benchmark is split into blocks of bounded size. Each task indexes the current block with ``edit_lsh`` and
searches the full documents in its partition, so the corpus is scanned once per block and never shuffled.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.checkpoints import materialize_columnar
from tillbook.llm.batches import Converter, make_text_udf
from tillbook.llm.edit_lsh import ItemIndex, NormalisedTexts
from tillbook.llm.letters import folding_table
from tillbook.llm.tables import broadcast_if_small, text_or_empty
from tillbook.operators.frames import union_all


@dataclass(frozen=True)
class MatchConfig:
    """Fuzzy matching settings. Case, punctuation and whitespace are always normalised before matching."""

    edit_share: float = 0.15
    """Maximum edit distance (character insertions, deletions and substitutions) as a fraction of item length."""
    recall: float = 0.95
    """Target recall for matches with the maximum number of scattered edits. Exact matches are always found."""
    min_item_chars: int = 16
    """Minimum item length. Shorter items are ignored because they can match by chance."""
    block_chars: int = 2_000_000
    """Approximate number of benchmark characters held in memory at once."""
    seed: int = 0


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``(key, item_id, edits)`` for each ``benchmark`` item (``item_id``, ``text``) found in each document.

    Texts are searched without truncation. Null or empty documents and items never match. Duplicate items are
    reported once, under their lowest id. Rows with the same key, including null, are treated as one document.
    Other columns are ignored, and either input may be empty.
    """
    leaks = _search_benchmark_blocks(
        docs.select(F.col(key).alias("key"), F.col(text).alias("text")),
        benchmark,
        config,
    )
    return leaks.groupBy(F.col("key").alias(key), "item_id").agg(
        F.min("edits").alias("edits")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    text: str = "text",
) -> DataFrame:
    """Return the rows whose text matches no benchmark item, preserving duplicates and all columns."""
    digest = F.unhex(F.sha2(text_or_empty(docs[text]), 256))
    leaks = _search_benchmark_blocks(
        docs.select(digest.alias("key"), F.col(text).alias("text")), benchmark, config
    )
    contaminated_keys = broadcast_if_small(leaks.select("key").distinct())
    return docs.join(contaminated_keys, digest == contaminated_keys["key"], "left_anti")


def _search_benchmark_blocks(
    texts: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    items = benchmark.groupBy(text_or_empty("text").alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    total_chars = benchmark.agg(F.sum(F.char_length("text"))).first()[0]
    n_blocks = math.ceil((total_chars or 1) / config.block_chars)

    def search_block(block_id: int) -> DataFrame:
        rows = items.filter(F.pmod(F.xxhash64("text"), n_blocks) == block_id).collect()
        matches_col = _match_benchmark_items(
            "text", dict(rows), dict(items.dtypes)["item_id"], config
        )
        matches = texts.select("key", F.inline_outer(matches_col)).filter(
            F.col("edits").isNotNull()
        )
        return materialize_columnar(matches)

    return union_all(map(search_block, range(n_blocks)))


def _match_benchmark_items(
    text: str, item_ids: dict[str, object], id_type: str, config: MatchConfig
) -> Column:
    fold_table = folding_table()
    raw_texts = sorted(item_ids)
    normalised = zip(
        raw_texts,
        (
            item.strip("\0")
            for item in NormalisedTexts.of(raw_texts, fold_table).texts()
        ),
    )
    items = [
        (item_ids[raw_text], item)
        for raw_text, item in normalised
        if len(item) >= max(config.min_item_chars, 8)
    ]

    def build_matcher() -> Converter:
        if not items:
            return lambda texts: [[] for _ in texts]
        index = ItemIndex.build(
            [item for _, item in items],
            fold_table,
            config.edit_share,
            config.recall,
            config.seed,
        )

        def match_batch(texts: list[str]) -> list[list[tuple]]:
            matches = [[] for _ in texts]
            for text_idx, item_idx, edits in index.search(
                NormalisedTexts.of(texts, fold_table)
            ):
                matches[text_idx].append((items[item_idx][0], edits))
            return matches

        return match_batch

    return make_text_udf(
        build_matcher, f"array<struct<item_id: {id_type}, edits: int>>"
    )(text)
