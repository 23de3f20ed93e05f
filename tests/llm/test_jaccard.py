"""Tests for the Jaccard similarity join against brute-force pairwise comparison."""

import random
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoutline.llm import jaccard, shingles
from scoutline.llm.links import connected_components
from scoutline.llm.prefix_filters import Tile
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    find_connected_components,
    make_documents,
    collect_sorted_by_id,
    generate_words,
    read_sample_texts,
)
from tests.support import make_df, values

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text, width):
    words = WORD_PATTERN.findall((text or "").translate(ASCII_LOWERCASE_MAP))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def cluster_brute_force(texts, width=5, threshold_pct=80):
    shingle_sets = [shingle_set(text, width) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
    ]
    components = find_connected_components(range(len(shingle_sets)), edges)
    n_links = Counter(i for edge in edges for i in edge)
    return [
        (i, len(doc_shingles), components[i], n_links[i], 1)
        for i, doc_shingles in enumerate(shingle_sets)
    ], edges


def make_near_duplicate_texts(seed, n_clusters, cluster_size, n_words):
    """Generate texts with a few words replaced or truncated, so many pairs are near the threshold."""
    rng = random.Random(seed)
    footer, texts = generate_words(rng, 8), []
    for _ in range(n_clusters):
        original = generate_words(rng, n_words)
        for _ in range(cluster_size):
            words = original[: n_words - rng.randrange(6)]
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = rng.choice("xyz")
            texts.append(" ".join(words + footer * rng.randrange(2)))
    rng.shuffle(texts)
    return texts


def test_sample_and_edge_case_texts_match_brute_force(spark):
    texts = EDGE_CASE_TEXTS * 2 + read_sample_texts()[:500]
    assert (
        collect_sorted_by_id(jaccard.jaccard_join(make_documents(spark, texts)))
        == cluster_brute_force(texts)[0]
    )


def test_large_cluster_split_across_tiles_keeps_all_links(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 10)
    monkeypatch.setattr(shingles, "HOT_SHINGLES", 20)
    texts = make_near_duplicate_texts(1, 1, 150, 80) + make_near_duplicate_texts(
        2, 20, 5, 60
    )
    actual_df = jaccard.jaccard_join(make_documents(spark, texts).repartition(3))
    assert collect_sorted_by_id(actual_df) == cluster_brute_force(texts)[0]


def test_returns_each_pair_once_with_custom_width_and_threshold(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 10)
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(14))) for _ in range(120)]
    pairs_df, members_df = jaccard.similar_pairs(
        make_documents(spark, texts), width=2, threshold=0.5
    )
    representative_ids = dict(members_df.collect())
    edges = {
        tuple(sorted(map(representative_ids.get, edge)))
        for edge in cluster_brute_force(texts, 2, 50)[1]
    }
    assert values(pairs_df, "left_id", "right_id") == sorted(
        (a, b) for a, b in edges if a != b
    )


def test_handles_threshold_ties_duplicate_rows_null_ids_and_long_texts(spark):
    words = generate_words(random.Random(4), 200_000)
    nine_words, eight_words, seven_words, long_text = (
        " ".join(words[:n]) for n in (9, 8, 7, 200_000)
    )
    rows = [
        (5, nine_words),
        (4, eight_words),
        (3, seven_words),
        (4, eight_words),
        (None, nine_words),
    ]
    rows += [(-2, long_text), (9, long_text + " x")]
    docs_df = make_df(spark, rows, DOCUMENTS_SCHEMA)
    assert Counter(map(tuple, jaccard.jaccard_join(docs_df).collect())) == Counter(
        [
            (5, 5, 4, 1, 1),
            (4, 4, 4, 1, 2),
            (3, 3, 3, 0, 1),
            (None, 5, None, 0, 1),
            (-2, 199_996, -2, 1, 1),
            (9, 199_997, -2, 1, 1),
        ]
    )
    assert values(jaccard.drop_near_duplicates(docs_df), "doc_id") == [None, -2, 3, 4]


def test_long_chain_forms_one_connected_component(spark):
    nodes = random.Random(5).sample(range(1000), 40)
    edges_df = make_df(
        spark,
        [(max(pair), min(pair)) for pair in pairwise(nodes)],
        "node long, parent long",
    )
    min_node, *other_nodes = sorted(nodes)
    assert dict(connected_components(edges_df).collect()) == dict.fromkeys(
        other_nodes, min_node
    )


def make_tile(shingle_sets, threshold):
    rows = [
        {
            "node": node,
            "copies": 1,
            "n_shingles": len(doc_shingles),
            "n_prefix": len(doc_shingles) + (-len(doc_shingles) * threshold) // 1 + 1,
            "guest": False,
            "shared": sorted(doc_shingles),
        }
        for node, doc_shingles in enumerate(shingle_sets)
    ]
    return Tile(pa.Table.from_pylist(rows))


@settings(deadline=None, database=None)
@given(st.lists(st.sets(st.integers(0, 24), min_size=1), min_size=1, max_size=12))
def test_filter_bounds_never_underestimate_overlap(shingle_sets):
    tile = make_tile(shingle_sets, Fraction(3, 5))
    left, right, prefix_overlaps = tile.join_prefixes()
    overlaps = [len(shingle_sets[a] & shingle_sets[b]) for a, b in zip(left, right)]
    for bound in (tile.length_bound, tile.positional_bound, tile.suffix_bound):
        assert (bound(left, right, prefix_overlaps) >= overlaps).all()


def test_filter_bounds_are_progressively_tighter():
    tile = make_tile(
        [{0, 1, 2, *range(10, 17)}, {2, 3, 4, *range(20, 27)}], Fraction(4, 5)
    )
    bounds = (tile.length_bound, tile.positional_bound, tile.suffix_bound)
    assert [bound(*tile.join_prefixes()).item() for bound in bounds] == [10, 8, 4]


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard.jaccard_join(make_documents(spark, []), threshold=0)


def test_shingle_prefilter_flags_only_isolated_documents(spark):
    rng = random.Random(6)
    texts = make_near_duplicate_texts(7, 10, 4, 60) + [
        " ".join(generate_words(rng, 900)) for _ in range(20)
    ]
    docs_df = make_documents(spark, texts).select("doc_id", "text").repartition(3)
    flagged_df = shingles.flag_isolated_docs(docs_df, 5, Fraction(4, 5))
    isolated = dict(
        flagged_df.where("is_loner").select("doc_id", "n_shingles").collect()
    )
    expected_isolated = {
        (i, size)
        for i, size, _, n_links, _ in cluster_brute_force(texts)[0]
        if not n_links
    }
    assert (
        set(range(40, 60)) <= set(isolated)
        and set(isolated.items()) <= expected_isolated
    )
