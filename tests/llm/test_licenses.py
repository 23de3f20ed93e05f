"""Tests for license scanning against a naive search and on reflowed or edited notices."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoutline.llm import queries
from scoutline.llm.license_templates import BASE_PHRASES, TEMPLATES
from scoutline.llm.licenses import LicenseScanner
from scoutline.llm.suffix_automaton import SuffixAutomaton
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    write_input_table,
    make_documents,
    collect_sorted_by_id,
    read_sample_texts,
)

SCANNER = LicenseScanner()
MIT = TEMPLATES[0][1]


def reference_base_scan(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (i, label)
        for phrase, label in (
            (phrase.split(), label) for phrase, label in BASE_PHRASES.items()
        )
        for i in range(len(words))
        if words[i : i + len(phrase)] == phrase
    ]
    starts = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def scan_notices(text):
    return SCANNER.scan_batch(pa.array([text])).to_pylist()[0]["notices"]


def test_base_phrases_match_naive_search(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "MIT",
        "license",
        "Apache",
        "general public",
        "GNU",
        "the",
        "licensé",
        "under",
    ]
    texts = ["_\n".join(rng.choices(fragments, k=30)) for _ in range(200)]
    texts += ["ends with MIT", "license begins", "MIT License. " * 30_000]
    texts += EDGE_CASE_TEXTS + read_sample_texts()
    rows = collect_sorted_by_id(
        queries.license_scan(
            spark, write_input_table(make_documents(spark, texts), tmp_path)
        )
    )
    assert [row[1:6] for row in rows] == [
        reference_base_scan(text or "") for text in texts
    ]
    for row, text in list(zip(rows, texts))[202:]:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert bool(row.labels) == (row.score == 1) == ("Licens" in (text or ""))


def test_detects_every_template_inside_code_comment():
    for label, template in TEMPLATES:
        (notice,) = scan_notices(
            "int x;\n * " + "\n * ".join(template.upper().split()) + "\n */ int y;"
        )
        assert (notice["label"], notice["start"], notice["coverage"]) == (label, 2, 1)


def test_matches_are_chained_across_edits():
    edited = MIT.replace("this software", "the Frobnicator toolkit").replace(
        "sublicense, ", ""
    )
    (notice,) = scan_notices(edited)
    assert (notice["label"], notice["start"]) == ("mit", 0) and 0.9 < notice[
        "coverage"
    ] < 1
    assert notice["end"] == len(re.findall(r"\w+", edited))


@pytest.mark.parametrize("order, filler", [(-1, " "), (1, " other" * 30 + " ")])
def test_ignores_out_of_order_or_distant_fragments(order, filler):
    words = MIT.split()
    fragments = [" ".join(words[i : i + 6]) for i in range(0, len(words), 6)]
    assert scan_notices(filler.join(fragments[::order])) == []


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=20))
def test_matching_statistics_match_brute_force(sequences, text):
    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        match_lengths = [
            n
            for n in range(end + 1)
            if any(text[end - n : end] in seq for seq in sequences)
        ]
        assert length == max(match_lengths, default=0)
        assert automaton.places[state] == [
            (index, stop)
            for index, sequence in enumerate(sequences)
            for stop in range(len(sequence) + 1)
            if length and sequence[:stop].endswith(text[end - length : end])
        ]
