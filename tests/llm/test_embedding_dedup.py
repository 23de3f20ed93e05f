"""Tests for multi-index embedding deduplication against brute-force pairwise comparison."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from scoutline.llm.embedding_dedup import (
    IndexSettings,
    quantize_embeddings,
    deduplicate_embeddings,
)
from scoutline.llm.multi_index import (
    MultiIndex,
    sample_neighbours_at_cosine,
    unit_vectors,
)
from tests.llm.samples import find_connected_components, collect_sorted_by_id
from tests.support import make_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def search(spark, vectors, settings):
    """Return the index search results with each vector's brute-force link count and component."""
    vectors = vectors.astype(np.float32)
    embeddings_df = make_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    normalized = unit_vectors(vectors.astype(float))
    adjacency = (normalized @ normalized.T >= 0.9) & ~np.eye(
        len(normalized), dtype=bool
    )
    components = find_connected_components(
        range(len(normalized)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return (
        collect_sorted_by_id(deduplicate_embeddings(embeddings_df, 0.9, settings)),
        adjacency.sum(axis=1),
        components,
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    originals = unit_vectors(rng.normal(size=(1500, 64)))
    near, far = (
        sample_neighbours_at_cosine(originals[i::2], c, rng)
        for i, c in enumerate((0.905, 0.895))
    )
    vectors = np.vstack((originals, 7 * near, far))
    actual, n_links, _ = search(spark, vectors, IndexSettings(cell_size=8))
    counts = np.array([row.n_links for row in actual])
    assert (
        counts <= n_links
    ).all() and counts.sum() >= 0.94 * n_links.sum() == 0.94 * 1500
    assert actual[0].measured_recall >= 0.97 and actual[0].cells_visited < 3000 / 8 / 5


def test_splits_skewed_cell_and_counts_each_link_once(spark, as_if_large):
    rng = np.random.default_rng(2)
    background = unit_vectors(rng.normal(size=(300, 6)))
    cluster = sample_neighbours_at_cosine(np.tile(background[0], (200, 1)), 0.97, rng)
    vectors = rng.permutation(
        np.vstack((background, cluster, np.tile(cluster[0], (100, 1))))
    )
    settings = IndexSettings(target_recall=1, cell_size=32, block_size=16)
    actual, n_links, components = search(spark, vectors, settings)
    expected = [(i, n_links[i], root, i == root) for i, root in components.items()]
    assert [row[:4] for row in actual] == expected


def test_invalid_vectors_never_match_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 0.0]),
        (21, [4.0, 3.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    rows += [
        (23, [-1e38, 1e-38]),
        (23, [-1e38, 1e-38]),
        (24, [1.0]),
        (None, [1.0, 0.0]),
    ]
    actual = deduplicate_embeddings(
        make_df(spark, rows, EMBEDDINGS_SCHEMA), threshold=0.8
    ).collect()
    expected = [(i, 0, i, True) for i in (*range(12), 22, 24, None)]
    expected += [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (23, 1, 23, True),
        (23, 1, 23, True),
    ]
    assert Counter(row[:4] for row in actual) == Counter(expected)


def test_prefilter_keeps_all_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(4)
    originals = unit_vectors(rng.standard_t(2, size=(200, 48)))
    cosines = (0.9 + 1e-6, 0.9 - 1e-6)
    near, far = (
        sample_neighbours_at_cosine(originals[i::2], c, rng)
        for i, c in enumerate(cosines)
    )
    settings = IndexSettings(cell_size=400)
    actual, n_links, _ = search(spark, np.vstack((originals, near, far)), settings)
    assert [row.n_links for row in actual] == n_links.tolist() and n_links.sum() >= 200


def test_quantization_errors_bound_cosine_similarity_error():
    rng = np.random.default_rng(5)
    magnitudes = 10.0 ** rng.integers(-200, 200, (300, 1))
    vectors = rng.standard_t(1, size=(300, 5)) * magnitudes
    codes, errors = quantize_embeddings(pa.array(list(vectors)))
    quantized = np.array(
        [np.frombuffer(code, np.int8) for code in codes.to_pylist()], float
    )
    exact, approx = (unit_vectors(x) @ unit_vectors(x).T for x in (vectors, quantized))
    assert (
        np.abs(exact - approx) <= errors + errors[:, None]
    ).all() and errors.max() < 0.01


def test_nearest_cells_returns_all_cells_in_distance_order():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(50, 7))
    index = MultiIndex.fit(vectors, 5, rng)
    centroids = np.array([[*a, *b] for a in index.first for b in index.second])
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    visited_distances = np.take_along_axis(
        distances, index.nearest_cells(vectors, 25), axis=1
    )
    assert visited_distances == pytest.approx(np.sort(distances, axis=1))
