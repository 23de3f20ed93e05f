"""Tests for PII detection. All names, addresses and numbers are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pytest

from scoutline.llm import pii, queries
from scoutline.llm.weak_supervision import estimate_reliabilities, train_on_soft_labels
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    write_input_table,
    make_documents,
    collect_sorted_by_id,
    read_sample_texts,
)
from tests.support import get_physical_plan


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    )
    return 13 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": ("[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_base_scan(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in BASE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_base_spans_match_reference_and_clean_text_has_no_spans(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "@",
        "a.b",
        "_",
        "x@y.z",
        ".",
        "1.2",
        "256",
        "007.",
        " ",
        "-",
        "+",
        "(",
        "😀",
        "\n",
    ]
    fragments += ["4111 1111 1111 1111", "12345", "+49 30"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        *EDGE_CASE_TEXTS,
        *read_sample_texts(),
    ]
    rows = collect_sorted_by_id(
        queries.personal_data(
            spark, write_input_table(make_documents(spark, texts), tmp_path)
        )
    )
    for row, text in zip(rows, texts, strict=True):
        expected_spans = reference_base_scan(text or "")
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in expected_spans) for kind in BASE_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans
        assert re.search("[0-9@]", text or "") or not row.spans


def test_classifier_detects_pii_missed_by_base_patterns(spark):
    redactions = {
        "Dear Maria Garcia, welcome": "Dear [NAME], welcome",
        "signed by John Q. Zorblat today": "signed by [NAME] today",
        "call (415) 555-0134 or mail a.b@example.com": "call [PHONE] or mail [EMAIL]",
        "my card is 4111 1111 1111 1112": "my card is [CARD]",
        "SSN: 219-09-9999.": "SSN: [SSN].",
        "pay DE89 3704 0044 0532 0130 00 now": "pay [IBAN] now",
        "she was born on 1984-02-29": "she was born on [BIRTH_DATE]",
        "he lives at 221 Baker Street.": "he lives at [ADDRESS].",
        "write to jo [at] example [dot] org": "write to [EMAIL]",
        "host 2001:db8::8a2e:370:7334 is down": "host [IP] is down",
    }
    non_pii_texts = [
        "released on 2024-05-01 under the Apache License",
        "order 4155550134 left at 12:30:45",
        "it weighs 4111111111111112 grams",
        "part 000-12-3456 costs 12 Swiss Francs",
    ]
    redacted_df = pii.redact_personal_data(
        make_documents(spark, [*redactions, *non_pii_texts, None])
    )
    assert [row.text for row in collect_sorted_by_id(redacted_df)] == [
        *redactions.values(),
        *non_pii_texts,
        None,
    ]
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(redacted_df))


def test_long_repetitive_input_does_not_overflow_or_hang(spark):
    texts = [
        "1" * 300_000 + ".",
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 150_000,
    ]
    texts += ["10.0.0.1, " * 10_000, "+1" + "(" * 300_000, "a:" * 100_000 + " [at] "]
    rows = collect_sorted_by_id(pii.find_personal_data(make_documents(spark, texts)))
    assert [len(row.spans) for row in rows] == [0, 0, 0, 1, 10_000, 0, 0]


@pytest.fixture
def ballots():
    """Simulate votes from three labeling functions of known reliability, each abstaining on 20% of spans."""
    rng = np.random.default_rng(2)
    reliability = np.array([0.95, 0.8, 0.65])
    true_labels = np.where(rng.random((20_000, 1)) < 0.4, 1, -1)
    votes = np.where(rng.random((20_000, 3)) < reliability, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    features = np.hstack((true_labels > 0, rng.random(true_labels.shape) < 0.5))
    unique_rows, counts = np.unique(
        np.hstack((votes, features)), axis=0, return_counts=True
    )
    return unique_rows[:, :3], np.ones((len(counts), 1)), unique_rows[:, 3:], counts


def test_reliabilities_are_recovered_without_labels(ballots):
    votes, kinds, _, counts = ballots
    reliability, base_rate = estimate_reliabilities(votes, kinds, counts)
    assert [*reliability, *base_rate] == pytest.approx(
        [0.95, 0.8, 0.65, 0.4], abs=0.025
    )


def test_classifier_learns_feature_unused_by_labeling_functions(ballots):
    votes, kinds, features, counts = ballots
    estimates = estimate_reliabilities(votes, kinds, counts)
    *_, informative_weight, noise_weight = train_on_soft_labels(
        votes, kinds, features, counts, *estimates
    )
    assert informative_weight > 0.3 > abs(noise_weight)
