"""Test PII detection against reference regexes. All names, addresses, numbers and keys here are synthetic."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foldwise.llm import jobs
from foldwise.llm.pii import estimate_reliabilities, fit_pii_model, redact
from foldwise.llm.pii_labelers import PII_TYPES
from tests.llm.corpus import EDGE_CASE_TEXTS, evaluate_column, sha256_hex, documents
from tests.support.tables import assert_rows_equal, collect_to_pandas


def passes_luhn(span):
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", span))]
    doubled = [2 * digit - 9 * (digit > 4) for digit in digits[1::2]]
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda span: max(map(int, span.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda span: 8 <= len(re.findall("[0-9]", span)) <= 15,
    ),
}
FRAGMENTS = [
    "a",
    "b.c",
    "@",
    ".",
    "-",
    "_",
    " ",
    "+",
    "(",
    "1",
    "00",
    "256",
    "1.2.3",
    "4111111111111111",
    "é",
    "٣",
]

PII_REDACTION_CASES = {
    "Write to ann.lee@mail.example today": "Write to [EMAIL] today",
    "😀 from 192.0.2.17, call +1 (202) 555-0147": "😀 from [IP], call [PHONE]",
    "paid by 4111 1111 1111 1111.": "paid by [CARD].",
    "my card 4111 1111 1111 1112 is mistyped": "my card [ACCOUNT] is mistyped",
    "call (202) 555-0147 now": "call [TELEPHONE] now",
    "her ssn is 123-45-6789": "her ssn is [SSN]",
    "contact ann [at] mail [dot] org": "contact [MAILBOX]",
    'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"': 'token = "[SECRET]"',
    "Dear Maria Quimble, ask Dr. Vantrop": "Dear [NAME], ask [NAME]",
    "root@192.0.2.17": "[EMAIL]",
    "+1 (202) 555-0147 192.0.2.173 4111111111111111 4111111111111111": "[TELEPHONE] [IP] [ACCOUNT] [ACCOUNT]",
}
NON_PII_TEXTS = [
    "Welcome to New York in Spring Time",
    "Buy Buy Buy Buy",
    "999.1.2.3 and +1 23 on 2021-03-04",
    "isbn 9780000000002",
    "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567",
]


def reference_pii_spans(text):
    candidates = (
        (pii_type, match, is_valid)
        for pii_type, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (pii_type, *match.span())
        for pii_type, match, is_valid in candidates
        if is_valid(match[0])
    ]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_rule_based_spans_match_reference_regexes(text):
    actual = [
        (pii_type.name, start, end)
        for pii_type in PII_TYPES[:4]
        for start, end in pii_type.spans(text)
        if pii_type.valid(text[start:end])
    ]
    assert actual == reference_pii_spans(text)


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.9, 0.8, 0.7, 0.6])
    labels = rng.choice([-1, 1], (50_000, 1))
    votes = (
        labels
        * np.where(rng.random((50_000, 4)) < true_reliabilities, 1, -1)
        * (rng.random((50_000, 4)) < 0.7)
    )
    np.testing.assert_allclose(
        estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True)),
        true_reliabilities,
        atol=0.02,
    )


@pytest.mark.parametrize(
    "learn_from",
    [[*PII_REDACTION_CASES, *NON_PII_TEXTS, None] * 3, []],
    ids=["corpus", "nothing"],
)
def test_redacts_pii_and_preserves_other_text(spark, learn_from):
    model = fit_pii_model(documents(spark, learn_from))
    texts = [*PII_REDACTION_CASES, *NON_PII_TEXTS, *EDGE_CASE_TEXTS]
    docs_df = documents(spark, texts).withColumns(
        {"_work0": F.lit("mine"), "spans": F.lit(1)}
    )
    redacted_df = redact(docs_df, model)
    assert redacted_df.columns == docs_df.columns
    assert redacted_df.toArrow().sort_by("doc_id")["text"].to_pylist() == [
        PII_REDACTION_CASES.get(text, text) for text in texts
    ]
    assert redact(docs_df.limit(0), model).count() == 0


def test_sampling_keeps_rare_pii_type_despite_duplicate_candidates(spark):
    common = [f"word{i} ann@mail.example" for i in range(300)]
    rare = ["her ssn is 123-45-6789"]
    corpora = (rare, common + rare, common * 2 + common[:50] + rare)
    rare_mask, mixed_mask, duplicated_mask = (
        fit_pii_model(documents(spark, texts), max_examples=20).feature_weights != 0
        for texts in corpora
    )
    assert (
        rare_mask.any()
        and duplicated_mask[rare_mask].all()
        and (duplicated_mask == mixed_mask).all()
    )
    # The rare span is a candidate for two PII types. The other 18 examples share their shape and length
    # features, but each has a distinct word feature.
    assert duplicated_mask.sum() == rare_mask.sum() + 2 + 18


def test_detects_pii_after_long_character_runs(spark):
    texts = [
        f"{pattern * 200_000} ann@mail.example 192.0.2.1"
        for pattern in ("a", "1", "1-", "a1_")
    ]
    for spans in evaluate_column(
        spark, texts, fit_pii_model(documents(spark, texts)).spans("text")
    ):
        assert [span["kind"] for span in spans if span["certain"]] == ["email", "ip"]


def test_job_outputs_all_rule_based_spans(spark, sample):
    result_df = jobs.personal_data_spans(spark, str(sample))
    expected = []
    spans_by_doc = {}
    for row in sample.records("documents"):
        spans = reference_pii_spans(row["text"])
        spans_by_doc[row["doc_id"]] = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == pii_type for span in spans) for pii_type in PATTERNS]
        expected.append(
            (row["doc_id"], *counts, sha256_hex(",".join(spans_by_doc[row["doc_id"]])))
        )
    assert_rows_equal(result_df.drop("spans"), expected)
    assert all(
        set(spans_by_doc[row.doc_id]) <= set(row.spans.split(","))
        for row in collect_to_pandas(result_df).itertuples()
    )
