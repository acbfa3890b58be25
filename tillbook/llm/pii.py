"""Detect and redact PII with weak supervision, using only built-in Spark functions.

Regular expressions generate candidate spans. Labeling functions vote on each span based on its format,
checksum, gazetteer matches and context. ``fit`` aggregates the votes over the corpus, estimates each
labeler's reliability and trains a span classifier, whose weights are embedded in the query plan.
``find_spans`` and ``redact`` then operate row by row, so texts are never shuffled.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import any_of, as_column
from tillbook.llm import label_model
from tillbook.llm.pii_kinds import (
    NON_PII_SUFFIX_PATTERN,
    NON_PII_PREFIX_PATTERN,
    PII_KINDS,
    PiiKind,
)
from tillbook.llm.tables import typed_literal, text_or_empty

LABELERS = ("form", "checksum", "gazetteer", "cue", "impersonal")
SHAPE_FEATURES = ("is_long", "is_quoted", "is_labelled")

_CONTEXT_CHARS = 32
_BLOCK_CHARS = 1024


@dataclass(frozen=True)
class SpanClassifier:
    """A linear model over a candidate's votes, shape features and kind. A positive score indicates PII."""

    reliabilities: dict[str, float]
    weights: dict[str, float]
    kind_intercepts: list[float]

    def score(self, evidence: Column) -> Column:
        intercept = typed_literal(self.kind_intercepts, "array<double>")[
            evidence["kind"]
        ]
        return sum(
            (weight * evidence[name] for name, weight in self.weights.items()),
            intercept,
        )


def fit(docs: DataFrame, text_col: str = "text", prior: float = 0.35) -> SpanClassifier:
    """Train a span classifier on unlabeled texts. ``prior`` is the PII probability of a candidate with no votes.

    Only counts per combination of kind, votes and shape features are collected to the driver: a few thousand
    rows at most. Input rows are not deduplicated. With no rows or candidates, all labelers are weighted equally.
    """
    candidates_df = docs.select(
        F.explode_outer(_find_candidates(text_or_empty(text_col))).alias("candidate")
    )
    group_cols = ["kind", *LABELERS, *SHAPE_FEATURES]
    rows = (
        candidates_df.select("candidate.evidence.*")
        .groupBy(group_cols)
        .count()
        .filter(F.col("kind").isNotNull())
        .collect()
    )
    table = np.array(sorted(rows), float).reshape(-1, len(group_cols) + 1)
    kinds, votes, shapes, counts = np.split(
        table, [1, 1 + len(LABELERS), len(group_cols)], axis=1
    )

    reliabilities = label_model.estimate_reliabilities(votes, counts.ravel(), prior)
    features = np.column_stack([shapes, kinds == np.arange(len(PII_KINDS))])
    intercept, vote_weights, feature_weights = label_model.train_classifier(
        votes, features, counts.ravel(), reliabilities, prior
    )
    return SpanClassifier(
        reliabilities=dict(zip(LABELERS, reliabilities.tolist())),
        weights=dict(zip(LABELERS, vote_weights.tolist()))
        | dict(zip(SHAPE_FEATURES, feature_weights.tolist())),
        kind_intercepts=(intercept + feature_weights[len(SHAPE_FEATURES) :]).tolist(),
    )


def find_spans(text: Column | str, classifier: SpanClassifier) -> Column:
    """Return an array of ``(kind, start, end)`` PII spans, sorted in ``PII_KINDS`` order and then by start.

    Texts may be of any length. Offsets are zero-based code point positions, and the end is exclusive. Every
    match of a base kind that passes validation is returned, even if it overlaps another. Spans of other kinds
    are returned if the classifier accepts them and they are not fully contained in another returned span; for
    identical offsets, the earlier kind takes precedence. A null or empty text has no spans.
    """
    kind_names = typed_literal([kind.name for kind in PII_KINDS], "array<string>")
    is_base = typed_literal([kind.is_base for kind in PII_KINDS], "array<boolean>")

    def is_pii(candidate: Column) -> Column:
        evidence = candidate["evidence"]
        return (evidence["checksum"] >= 0) & (
            is_base[evidence["kind"]] | (classifier.score(evidence) > 0)
        )

    def with_kind(span: Column, kind: Column) -> Column:
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    accepted = F.filter(_find_candidates(text_or_empty(text)), is_pii)
    spans = F.transform(
        accepted, lambda candidate: with_kind(candidate, candidate["evidence"]["kind"])
    )
    filtered_spans = _filter_outermost_spans(
        spans, also=lambda span: is_base[span["kind"]]
    )
    return F.transform(
        F.sort_array(filtered_spans),
        lambda span: with_kind(span, kind_names[span["kind"]]),
    )


def redact(text: Column | str, spans: Column) -> Column:
    """Replace each span with a placeholder such as ``[EMAIL]``. Nested spans get no separate placeholder.

    A text without spans is returned unchanged, and a null text stays null.
    """
    text = as_column(text)

    def replace_spans(blocks: Column, spans: Column) -> Column:
        def redact_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
            return F.concat(
                _substring_from_blocks(blocks, prev_end, span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )

        suffix = _substring_from_blocks(
            blocks, F.element_at(spans, -1)["end"], F.char_length(text)
        )
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix)

    blocks_expr = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
    return _evaluate_once(
        _filter_outermost_spans(spans, also=lambda _: F.lit(False)),
        lambda spans: F.when(
            F.size(spans) > 0,
            _evaluate_once(blocks_expr, lambda blocks: replace_spans(blocks, spans)),
        ).otherwise(text),
    )


def _find_candidates(text: Column) -> Column:
    """Return an array of ``(start, end, evidence)`` candidate spans across all PII kinds."""

    def match_kind(kind_id: int, has_digit: Column) -> Column:
        kind = PII_KINDS[kind_id]
        may_match = has_digit if kind.needs_digit else F.lit(True)
        if kind.needs_any:
            may_match &= any_of(
                text.contains(substring) for substring in kind.needs_any
            )
        matches_expr = F.when(
            may_match, F.regexp_extract_all(text, F.lit(kind.pattern), 0)
        )
        gaps_expr = F.split(text, kind.pattern)
        return _evaluate_once(
            matches_expr,
            lambda matches: F.when(
                F.size(matches) > 0,
                _evaluate_once(
                    gaps_expr,
                    lambda gaps: _compute_match_offsets(kind_id, matches, gaps),
                ),
            ),
        )

    by_kind = _evaluate_once(
        text.rlike("[0-9]"),
        lambda has_digit: F.array(
            *(match_kind(i, has_digit) for i in range(len(PII_KINDS)))
        ),
    )
    return F.flatten(F.array_compact(by_kind))


def _compute_match_offsets(kind_id: int, matches: Column, gaps: Column) -> Column:
    """Add offsets and evidence to each match. Gaps and matches alternate, so offsets are their cumulative lengths."""

    def build_candidate(end: Column, index: Column) -> Column:
        span = matches[index]
        before = F.substring(gaps[index], -_CONTEXT_CHARS, _CONTEXT_CHARS)
        after = F.substring(gaps[index + 1], 1, _CONTEXT_CHARS)
        features = _compute_labeler_votes(
            PII_KINDS[kind_id], span, before, after
        ) | _extract_shape_features(span, before)
        evidence = F.struct(
            F.lit(kind_id).alias("kind"),
            *(col.cast("int").alias(name) for name, col in features.items()),
        )
        return F.struct(
            (end - F.char_length(span)).alias("start"),
            end.alias("end"),
            evidence.alias("evidence"),
        )

    segment_lengths = F.transform(
        matches, lambda span, index: F.char_length(gaps[index]) + F.char_length(span)
    )
    return F.transform(_prefix_scan(segment_lengths, operator.add), build_candidate)


def _compute_labeler_votes(
    kind: PiiKind, span: Column, before: Column, after: Column
) -> dict[str, Column]:
    """Return each labeler's vote: 1 for PII, -1 for non-PII, and 0 to abstain."""
    abstain = F.lit(0)
    return {
        "form": (
            F.when(span.rlike(f"^(?:{kind.usual_form})$"), 1).otherwise(-1)
            if kind.usual_form
            else abstain
        ),
        "checksum": (
            F.when(kind.check(span), 1).otherwise(-1) if kind.check else abstain
        ),
        "gazetteer": span.rlike(kind.gazetteer) if kind.gazetteer else abstain,
        "cue": before.rlike(kind.cues) if kind.cues else abstain,
        "impersonal": F.when(
            before.rlike(NON_PII_PREFIX_PATTERN) | after.rlike(NON_PII_SUFFIX_PATTERN),
            -1,
        ).otherwise(0),
    }


def _extract_shape_features(span: Column, before: Column) -> dict[str, Column]:
    return {
        "is_long": F.char_length(span) >= 16,
        "is_quoted": before.rlike("[\"'<]$"),
        "is_labelled": before.rlike(r"[:=]\W{0,3}$"),
    }


def _filter_outermost_spans(spans: Column, also: Callable[[Column], Column]) -> Column:
    """Sort spans by start and drop those contained in another span, unless they satisfy the ``also`` predicate."""

    def drop_nested(sorted_spans: Column) -> Column:
        def should_keep(span: Column, prev_max_end: Column) -> Column:
            return also(span) | (span["end"] > F.coalesce(prev_max_end, F.lit(0)))

        max_ends_expr = _prefix_scan(sorted_spans["end"], F.greatest)
        return _evaluate_once(
            max_ends_expr,
            lambda max_ends: F.filter(
                sorted_spans,
                lambda span, index: should_keep(span, F.get(max_ends, index - 1)),
            ),
        )

    keyed_spans = F.transform(
        spans, lambda span: F.struct(span["start"], -span["end"], span.alias("span"))
    )
    return _evaluate_once(F.sort_array(keyed_spans)["span"], drop_nested)


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from fixed-size text blocks. A plain substring would scan the text from its beginning."""
    block_ids = F.sequence(
        F.floor(start / _BLOCK_CHARS), F.floor((end - 1) / _BLOCK_CHARS)
    )
    joined_blocks = F.array_join(
        F.transform(block_ids, lambda block_id: blocks[block_id]), ""
    )
    return F.when(
        start < end, joined_blocks.substr(start % _BLOCK_CHARS + 1, end - start)
    ).otherwise("")


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute a running sum or maximum of non-negative numbers in O(log n) rounds (Hillis-Steele scan)."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda x, index: combine(
                x, F.coalesce(F.get(acc, index - offset), F.lit(0))
            ),
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")),
            values,
            scan_step,
        )

    return _evaluate_once(numbers, scan)


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once and pass it to ``func``. Spark would otherwise re-evaluate it per array element."""
    return F.transform(F.array(expr), func)[0]
