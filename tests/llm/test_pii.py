"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from tests.llm.corpora import create_df_with_extra_columns, collect_sorted_rows
from tillbook.llm import label_model, pii
from tillbook.llm.pii_kinds import BASE_PII_KINDS
from tillbook.llm.queries import find_personal_data


def extract_digits(span):
    return [int(char) for char in span if char.isdigit()]


def passes_luhn(span):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(span)[::-1])
        )
        % 10
        == 0
    )


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda span: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda span: max(map(int, span.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda span: 16 <= len(extract_digits(span)) <= 19 and passes_luhn(span),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: 8 <= len(extract_digits(span)) <= 15,
    ),
}


def find_base_spans(text):
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in BASE_RULES.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def spans(documents):
    return pii.find_spans("text", pii.fit(documents))


def stored(spark, rows, base_dir):
    create_df_with_extra_columns(spark, rows).write.parquet(str(base_dir / "texts"))
    return spark.read.parquet(str(base_dir / "texts"))


def test_detects_base_spans_and_secrets_only_in_documents_with_digits_or_at_signs(
    spark, typical_dir, documents
):
    result_df = find_personal_data(spark, typical_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    for doc in documents.collect():
        base_spans, row = find_base_spans(doc.text), rows_by_id[doc.doc_id]
        serialized_spans = ",".join(":".join(map(str, span)) for span in base_spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in base_spans) for kind in BASE_PII_KINDS
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
        assert row.spans.count("secret") >= doc.text.count('token = "')
        assert not row.spans or re.search("[0-9@]", doc.text)


def test_base_spans_match_reference_regexes_on_fuzzed_text(spark, spans, tmp_path):
    rng = random.Random(2)
    fragments = [
        *"a.@_-+ ()\n😀é",
        "1",
        "25",
        "256",
        "007",
        ".",
        ".1",
        "b.c",
        "4111111111111111",
        "4111 1111 1111 1111",
        "+49 30",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8"]
    for doc_id, actual_spans in (
        stored(spark, enumerate(texts), tmp_path).select("doc_id", spans).collect()
    ):
        assert [
            tuple(span) for span in actual_spans if span.kind in BASE_PII_KINDS
        ] == find_base_spans(texts[doc_id])


def test_detects_additional_pii_using_context_and_gazetteers(spark, spans, tmp_path):
    cases = {
        "😀 Dear Maria Quandt, call (640) 555-0953.": "😀 Dear [PERSON], call [LOCAL_PHONE].",
        "Ask Dr. Ysolde Vrank or +1 (640) 555-0953": "Ask Dr. [PERSON] or [PHONE]",
        "born 1984-03-02, shipped far later, that is on 2020-01-05": "born [BIRTH_DATE], shipped far later, that is on 2020-01-05",
        'password = "f00dfeed12345678f00dfeed"': 'password = "[SECRET]"',
        "IBAN DE89 3704 0044 0532 0130 00, SSN 123-45-6789": "IBAN [BANK_ACCOUNT], SSN [NATIONAL_ID]",
        "write to kim [at] example [dot] org at 12 Mill Street": "write to [SPELLED_EMAIL] at [STREET_ADDRESS]",
        "root@10.20.30.40": "[EMAIL]",
        "4111111111111111 4111111111111111": "[PAYMENT_NUMBER] [PAYMENT_NUMBER]",
    }
    clean_texts = [
        "GNU General Public License",
        "The The The",
        "commit f00dfeed12345678f00dfeed",
        "4111111111111112",
        "",
    ]
    cases |= {text: text for text in [*clean_texts, None]}
    redacted_df = stored(spark, [(None, text) for text in cases] * 2, tmp_path).select(
        "text", pii.redact("text", spans)
    )
    assert dict(redacted_df.collect()) == cases


def test_handles_long_repetitive_texts_and_many_spans(spark, spans, tmp_path):
    filler = "é" * 1500
    cases = {
        "a" * 300_000 + "@": "a" * 300_000 + "@",
        "1 " * 100_000: "1 " * 100_000,
        "7" * 200_000: "7" * 200_000,
        "x@y" + ".z" * 50_000: "[EMAIL]",
        "kim@example.org; " * 10_000: "[EMAIL]; " * 10_000,
        f"{filler} 10.0.0.1 {filler}\n": f"{filler} [IP] {filler}\n",
    }
    redacted_df = stored(spark, enumerate(cases), tmp_path).select(
        "doc_id", pii.redact("text", spans)
    )
    assert collect_sorted_rows(redacted_df) == list(enumerate(cases.values()))


def test_empty_input_gives_all_labelers_default_reliability(spark):
    assert set(
        pii.fit(create_df_with_extra_columns(spark, [])).reliabilities.values()
    ) == {0.85}


def test_label_model_recovers_reliabilities_without_labels_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.97, 0.8, 0.65, 0.6, 0.6])
    labels = np.where(rng.random(40_000) < 0.35, 1, -1)
    is_correct = rng.random((len(labels), 5)) < true_reliabilities
    has_voted = rng.random((len(labels), 5)) < 0.7
    votes = labels[:, None] * np.where(is_correct, 1, -1) * has_voted
    shape_features = ((labels > 0) == (rng.random(len(labels)) < 0.9))[:, None]
    patterns, counts = np.unique(
        np.column_stack([votes, shape_features])[:30_000], axis=0, return_counts=True
    )

    reliabilities = label_model.estimate_reliabilities(
        patterns[:, :5], counts, prior=0.35
    )
    intercept, vote_weights, shape_weights = label_model.train_classifier(
        patterns[:, :5], patterns[:, 5:], counts, reliabilities, 0.35
    )

    def compute_holdout_accuracy(scores):
        return ((scores > 0) == (labels > 0))[30_000:].mean()

    assert reliabilities == pytest.approx(true_reliabilities, abs=0.03)
    label_model_accuracy = compute_holdout_accuracy(
        label_model.compute_posteriors(votes, reliabilities, 0.35) - 0.5
    )
    classifier_accuracy = compute_holdout_accuracy(
        intercept + votes @ vote_weights + shape_features @ shape_weights
    )
    assert (
        classifier_accuracy
        > label_model_accuracy
        > compute_holdout_accuracy(votes.sum(axis=1))
    )
