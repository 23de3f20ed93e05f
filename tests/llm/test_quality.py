"""Tests for quality counts against a Python reference, and for per-group thresholds."""

import random
from collections import Counter

import numpy as np
import pytest

from scoutline.llm import quality, queries
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    write_input_table,
    make_documents,
    collect_sorted_by_id,
    generate_words,
    read_sample_rows,
    read_sample_texts,
)
from tests.support import data_dir, make_df, values


def compute_expected_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        base_failed,
    )


def test_counts_match_reference(spark, tmp_path):
    rng = random.Random(1)
    half_repeated_text = " ".join(["a"] * 25 + generate_words(rng, 25))
    long_text = " ".join(generate_words(rng, 400_000, length=3))
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "c a",
        "b c",
        half_repeated_text,
        long_text,
        *read_sample_texts(),
    ]
    rows = collect_sorted_by_id(
        queries.quality_rules(
            spark, write_input_table(make_documents(spark, texts), tmp_path)
        )
    )
    assert [row[1:7] for row in rows] == [
        compute_expected_counts(text or "") for text in texts
    ]
    assert not any(row.kept for row in rows if row.base_failed)


def test_drops_low_quality_and_keeps_high_quality_documents(spark):
    results_by_id = {
        row.doc_id: row
        for row in queries.quality_rules(spark, data_dir("sf0.1")).collect()
    }
    kept_by_label = {0: [], 1: []}
    for label in read_sample_rows("labels", "sf0.1"):
        if not results_by_id[label["doc_id"]].base_failed:
            kept_by_label[label["quality"]].append(results_by_id[label["doc_id"]].kept)
    assert np.mean(kept_by_label[1]) > 0.98 and np.mean(kept_by_label[0]) < 0.02


def test_thresholds_are_per_source_with_fallback_for_small_groups(spark, as_if_large):
    rng = random.Random(2)

    def make_group(lang, source, word_length, n_docs):
        return [
            (" ".join(generate_words(rng, 80, word_length)), lang, source)
            for _ in range(n_docs)
        ]

    inliers = (
        make_group("en", "web", 5, 400)
        + make_group("de", None, 14, 40)
        + make_group("en", "law", 14, 40)
    )
    inliers += make_group("de", "new", 14, 1) + make_group(None, None, 5, 1)
    outliers = make_group("en", "web", 14, 1) + make_group("de", None, 5, 1)
    outliers += make_group("de", "tiny", 5, 1) + make_group("xx", "web", 14, 1)
    docs_df = make_df(
        spark, [(i, *row) for i, row in enumerate(inliers + outliers)], DOCUMENTS_SCHEMA
    )
    assert values(quality.filter_by_quality(docs_df), "doc_id") == list(
        range(len(inliers))
    )


def test_margins_adapt_to_group_when_quartiles_are_zero(spark):
    rng = random.Random(4)

    def make_text(n_duplicates=0, suffix=""):
        lines = generate_words(rng, 100 - n_duplicates, length=8)
        for i in range(n_duplicates):
            lines.insert(3 * i + 3, lines[0])
        return "\n".join(lines) + suffix

    inliers = [
        (make_text(), source) for source in ("prose", "songs") for _ in range(200)
    ]
    inliers += [(make_text(n), "songs") for n in (*range(1, 15), 28, 32)]
    inliers += [(make_text(1), "prose"), (make_text(suffix=" 5%"), "prose")]
    outliers = [(make_text(28), "prose") for _ in range(20)] + [
        (make_text(suffix=" #" * 10), "prose")
    ]
    rows = [
        (i, text, "en", source, None)
        for i, (text, source) in enumerate(inliers + outliers)
    ]
    filtered_df = quality.filter_by_quality(make_df(spark, rows, DOCUMENTS_SCHEMA))
    assert values(filtered_df, "doc_id") == list(range(len(inliers)))


def test_merged_sketches_estimate_overall_quartiles(spark):
    ratios = np.random.default_rng(3).lognormal(size=4000)
    rows = [("en", f"part{i % 7}", False, ratio, 1) for i, ratio in enumerate(ratios)]
    schema = "lang string, source string, base_failed boolean, a double, b int"
    metrics_df = make_df(spark, rows, schema)
    sketches_df = quality.build_metric_sketches(
        metrics_df, [quality.Rule("ratio", "a", "b")]
    )
    (quartiles,) = quality.sketch_quartiles(sketches_df, ["lang"]).collect()
    assert quartiles.n == 4000
    assert [quartiles.q1, quartiles.q3] == pytest.approx(
        np.quantile(ratios, [0.25, 0.75]), rel=0.015
    )
