"""Tests for PII detection and redaction. All names, addresses, numbers and credentials are synthetic."""

import random

import numpy as np
import pytest

from tallyweave.llm.pii import (
    estimate_accuracies,
    find_personal_data,
    redact,
    train_span_model,
)
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_text

REDACTIONS = {
    "😀 write to ann.lee@example.com.": "😀 write to [EMAIL].",
    "from 203.0.113.7 with 4111 1111 1111 1111": "from [IP] with [CARD]",
    "+1 (202) 555-0143 or (202) 555-0199": "[PHONE] or [TELEPHONE]",
    "+1 (202) 555-0143 4111111111111111 203.0.113.7": "[TELEPHONE] [ACCOUNT] [IP]",
    "ann [at] example [dot] org": "[MAILBOX]",
    "amex 378282246310005, SSN 123-45-6789": "amex [ACCOUNT], SSN [SSN]",
    "IBAN DE89 3704 0044 0532 0130 00 please": "IBAN [IBAN] please",
    'password=m4de0up9 token = "0123456789abcdef0123"': 'password=[SECRET] token = "[SECRET]"',
    "ask Maria Quenzel or Dr. Zwolle at 12 Larkhaven Road": "ask [NAME] or Dr. [NAME] at [ADDRESS]",
    "1.2.3.4@example.com": "[EMAIL]",
}
NON_PII_TEXTS = [
    "Licensed under the General Public License, version 3.",
    "order 1234567890123456 costs 1,299.50 on 2024-01-15",
    "version 999.1.2.3, password=changeme, part 000-12-3456",
    "Buy Buy Buy 10 Green Apples. Quick Start",
    generate_text(1, 500),
]


@pytest.fixture(scope="module", params=["corpus", "empty table"])
def model(request, spark):
    texts = [*REDACTIONS, *NON_PII_TEXTS, None] * 5 if request.param == "corpus" else []
    return train_span_model(documents(spark, enumerate(texts)))


def test_redacts_pii_and_preserves_other_content(spark, model):
    rows = [
        *enumerate([*REDACTIONS, *NON_PII_TEXTS, None, ""]),
        *[(None, next(iter(REDACTIONS)))] * 2,
    ]
    expected_df = documents(
        spark, [(doc_id, REDACTIONS.get(text, text)) for doc_id, text in rows]
    )
    assert redact(documents(spark, rows), model).collect() == expected_df.collect()


def test_base_spans_equal_valid_leftmost_matches(spark, model):
    rng = random.Random(0)
    fragments = [
        *"0159.. --+@@(a_é😀\n٣",
        "a@b.c",
        "1.2.3",
        "256",
        "+12 345",
        "4111111111111111",
        "0000 0000",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(4_000)
    ]
    for row in find_personal_data(documents(spark, enumerate(texts)), model).collect():
        assert [
            span[:3] for span in row.spans if span.base
        ] == brute_force.find_pii_spans(texts[row.doc_id])


def test_very_long_words_and_numbers_are_fully_scanned(spark, model):
    texts = [
        f"{fragment * 200_000} x@example.com"
        for fragment in ("a", "7", "1 ", "a@", "(at)")
    ]
    texts += ["9" * 5_000 + ".1.1.1", None]
    result_rows = find_personal_data(
        documents(spark, enumerate(texts)), model
    ).collect()
    expected_spans = [[("email", len(text) - 13, len(text))] for text in texts[:-2]]
    assert [[span[:3] for span in row.spans] for row in result_rows] == [
        *expected_spans,
        [],
        [],
    ]
    assert find_personal_data(documents(spark, []), model).isEmpty()


def test_estimates_accuracies_without_ground_truth_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.8, 0.65])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(
        rng.random((50_000, 3)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 3)) < 0.7)
    assert estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(accuracies, abs=0.02)
