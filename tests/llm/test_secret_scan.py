"""Tests for secret scanning. All passwords and keys are synthetic test data."""

import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from scoutline.llm import queries, randomness
from scoutline.llm.secret_scan import redact_secrets, secret_spans
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    write_input_table,
    make_documents,
    collect_sorted_by_id,
    read_sample_texts,
)
from tests.support import data_dir, make_df, get_physical_plan

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, lambda match: len(match[2]) >= 6),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def reference_base_scan(text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, is_valid)) in enumerate(BASE_RULES.items())
        for match in filter(is_valid, re.finditer(pattern, text))
    )
    return [label for _, _, label in spans]


def detect_secret_kinds(spark, texts):
    kinds_df = make_documents(spark, texts).select(
        "doc_id", secret_spans(F.col("text"))["kind"]
    )
    return [kinds for _, kinds in collect_sorted_by_id(kinds_df)]


def test_base_spans_match_reference(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_key",
        "Passwd",
        "ſecret",
        ": ",
        "=",
        '"',
        " ",
        "😀",
        "\n",
    ]
    fragments += ["AKIA", "Q7" * 4, "0123456789ab", "abc", "."]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += [
        "token: token: abcdefgh",
        "f" * 500_000,
        "é token=abcdef " * 20_000,
        "aB3" * 50_000,
    ]
    texts += EDGE_CASE_TEXTS + read_sample_texts()
    rows = collect_sorted_by_id(
        queries.secret_scan(
            spark, write_input_table(make_documents(spark, texts), tmp_path)
        )
    )
    for row, text in zip(rows, texts, strict=True):
        expected_spans = reference_base_scan(text or "")
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in expected_spans) for kind in BASE_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span.split(":")[0] in BASE_RULES
        ] == expected_spans
    assert not any("random" in row.spans for row in rows[300:])


def test_detects_random_keys_in_every_encoding(spark):
    rng = random.Random(2)
    keys = [
        (encoding, "".join(rng.choices(alphabet, k=rng.randint(32, 88))))
        for encoding, alphabet in randomness.ENCODINGS.items()
        for _ in range(60)
    ]
    detected_kinds = detect_secret_kinds(spark, [f"use {key} here" for _, key in keys])
    assert sum(map(bool, detected_kinds)) >= 0.96 * len(keys)
    assert (
        sum(
            kinds[0].endswith(encoding)
            for (encoding, _), kinds in zip(keys, detected_kinds)
            if kinds
        )
        >= 450
    )


def test_redacts_keys_inside_tokens_matching_no_encoding(spark):
    # These keys, URLs and paths are synthetic test data.
    rng = random.Random(4)
    a, b, c = (
        "".join(rng.choices(randomness.ENCODINGS["base62"], k=13)) for _ in range(3)
    )
    keys = [a + b + c, f"{a}-{b}_{c}", f"{a}/{b}+{c}=", f"{a}-{b}{c}"]
    cases = [
        ("😀 https://host/v1/api-keys/{}", keys[0]),
        ("https://host/my-service/v1/{0}/roll-over/{0}/ twice", keys[0]),
        ("/srv/backup-of-the-signing-key-{}/current/settings", keys[0]),
        ("https://host/v1/api-keys/{}/revoke", keys[1]),
        ("signing_key-{}", keys[2]),
        ("https://host/v1/api-keys/{}", keys[3]),
        ("https://host/v1/api-docs/AbstractSingletonProxyFactoryBean", ""),
        ("https://host/blog/2024/2024-05-01-meeting-notes-final", ""),
    ]
    texts = [template.format(key) for template, key in cases]
    rows = collect_sorted_by_id(redact_secrets(make_documents(spark, texts)))
    assert [row.text for row in rows] == [
        template.format("[REDACTED]") for template, _ in cases
    ]
    assert list(map(len, detect_secret_kinds(spark, texts))) == [
        template.count("{") for template, _ in cases
    ]


def test_nonrandom_tokens_are_not_flagged(spark):
    tokens = [
        "AbstractSingletonProxyFactoryBean",
        "internationalization_and_localization",
        "src/main/java/org/example/service/UserService",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        "Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1",
        "2024-05-01-meeting-notes-final",
        "XXXXXXXXXXXXXXXXXXXXXXX1",
        "-" * 72,
    ]
    assert detect_secret_kinds(spark, tokens) == [[]] * len(tokens)


def test_p_values_of_random_tokens_are_approximately_uniform(spark):
    rng = random.Random(3)
    alphabet = randomness.ENCODINGS["base64"]
    tokens_df = make_documents(
        spark, ["".join(rng.choices(alphabet, k=44)) for _ in range(1000)]
    )
    p_values_df = tokens_df.select(
        randomness.combined_p_value(F.col("text"), F.lit(alphabet))
    )
    p_values = [p for (p,) in p_values_df.collect()]
    for alpha in (0.05, 0.25, 0.5):
        assert sum(p < alpha for p in p_values) / 1000 == pytest.approx(alpha, abs=0.05)


def test_normal_tail_is_accurate_for_large_z_scores(spark):
    z_scores = [-2.0, 0.0, 1.0, 3.0, 9.0]
    (actual,) = (
        spark.range(1)
        .select(F.transform(F.lit(z_scores), randomness.normal_tail))
        .first()
    )
    assert actual == pytest.approx(
        [math.erfc(z / math.sqrt(2)) / 2 for z in z_scores], rel=0.004
    )


def test_longer_span_is_dropped_first_when_p_values_tie(spark):
    spans = [(0, 20, 0.03), (0, 160, 0.03), (0, 20, 0.9)]
    spans_df = make_df(
        spark, [(spans,)], "spans array<struct<start:int,end:int,p_value:double>>"
    )
    (remaining_ends,) = spans_df.select(
        randomness.drop_nonrandom_spans(F.col("spans"), 0.05)["end"]
    ).first()
    assert remaining_ends == [20, 20]


def test_redaction_masks_values_once_and_preserves_other_text(spark):
    key = "0123456789abcdef" * 2
    texts = [
        f'\ufeff😀 token = "{key}"\ufeff and {key}\ufeff',
        "password:hunter22",
        *EDGE_CASE_TEXTS,
    ]
    redacted_texts = [
        '\ufeff😀 token = "[REDACTED]"\ufeff and [REDACTED]\ufeff',
        "password:[REDACTED]",
    ]
    rows = collect_sorted_by_id(redact_secrets(make_documents(spark, texts)))
    assert [row.text for row in rows] == redacted_texts + EDGE_CASE_TEXTS
    assert rows[0].n_chars == len(redacted_texts[0])


def test_scan_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_physical_plan(queries.secret_scan(spark, data_dir("sf0.001")))
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
