"""Find near-duplicate embeddings with an inverted multi-index and verify them exactly.

Identical vectors are deduplicated first. Each distinct vector is indexed in its nearest cell (as a
"resident") and probes as many of the nearest cells as the target recall requires (as a "visitor").
To handle skew, both sides of a large cell are split into blocks, and each task compares one tile:
a resident block paired with a visitor block.

Every probe is a shuffled row, so vectors are first shuffled as int8 codes. The codes give an upper
bound on cosine similarity, and a full vector is sent only to the tiles where it may have a link.
Cells are filtered in passes that clean up their shuffle files, so a deeper search needs no more disk.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from scoutline.functions.sampling import seeded_uniform
from scoutline.llm.batches import (
    to_binary_array,
    flatten_lists,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    raw_bytes,
)
from scoutline.llm.links import (
    SHUFFLE_CLEANUP_CONF,
    LINK_SUMMARY_SCHEMA,
    resolve_classes,
    summarize_links,
)
from scoutline.llm.multi_index import (
    MultiIndex,
    sample_neighbours_at_cosine,
    unit_vectors,
)
from scoutline.operators.lookup import join_lookup
from scoutline.session import get_shuffle_partitions, with_settings
from scoutline.sources.scratch import (
    job_scratch,
    materialize,
    scratch_path,
    write_and_read_parquet,
)

_VECTOR_BATCH_SIZE = 1024
_PAIR_BATCH_SIZE = 1 << 14

# Exceeds the rounding error of a double-precision cosine similarity.
_ROUNDING_TOLERANCE = 1e-9

_TILE_KEYS = ["dimensions", "cell", "resident_block", "visitor_block"]
_MEMBERSHIP_COLUMNS = [*_TILE_KEYS, "node", "is_resident", "is_visitor"]


@dataclass(frozen=True)
class IndexSettings:
    """Settings for fitting and searching the index.

    The codebooks are fitted on at most ``sample_size`` vectors, with enough centroids for about
    ``cell_size`` vectors per cell. The first ``n_queries`` sampled vectors are used to measure
    recall. A task compares up to about ``block_size`` indexed vectors with four times as many
    probing vectors, and each pass handles about ``visits_per_pass`` probes per vector.
    """

    target_recall: float = 0.97
    sample_size: int = 32_768
    n_queries: int = 1024
    cell_size: int = 256
    block_size: int = 512
    visits_per_pass: int = 8
    seed: int = 0


def deduplicate_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``threshold``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the connected component)
    and ``kept`` for each row, plus two constant columns: ``cells_visited`` (the probe depth) and
    ``measured_recall`` (against brute force, or null if the queries have no neighbours). Other
    input columns are ignored. Pairs below the threshold are never linked.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Vectors of different lengths are not linked. Duplicate rows are linked as identical vectors. A
    row with a null id has no links and a null component, and is kept. Empty input gives empty output.
    """
    hashed = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        "embedding",
        _embedding_digest().alias("digest"),
    )
    distinct_vectors = (
        hashed.where(_is_valid_embedding())
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
    )

    spark = embeddings.sparkSession
    rng = np.random.default_rng(settings.seed)
    path = scratch_path(spark, "routed-vectors")
    with with_settings(spark, SHUFFLE_CLEANUP_CONF), job_scratch(spark):
        distinct_vectors = materialize(distinct_vectors, "distinct-vectors")
        index, sample = _fit_index(distinct_vectors, settings, rng)
        queries = sample.slice(0, settings.n_queries)
        depth, recall = _choose_probe_depth(
            distinct_vectors, index, queries, threshold, settings, rng
        )
        indexed = write_and_read_parquet(
            _assign_cells(distinct_vectors, index, depth), path
        )

    vectors = indexed.select(
        "node", "copies", "embedding", "cells", F.get("cells", 0).alias("home")
    )
    members = _find_candidate_members(indexed, depth, threshold, settings).join(
        vectors, "node"
    )
    members = members.withColumn("cells", F.when(F.col("is_resident"), F.col("cells")))
    summaries = _group_by_tile(members).applyInArrow(
        lambda tile: _verify_tile_links(tile, threshold), LINK_SUMMARY_SCHEMA
    )
    with_components = join_lookup(
        hashed.drop("embedding"), resolve_classes(indexed, summaries), ["digest"]
    )
    component = F.coalesce("component_id", "vec_id")
    return with_components.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
        F.lit(depth).alias("cells_visited"),
        F.lit(recall).cast("double").alias("measured_recall"),
    )


def _embedding_digest() -> Column:
    """Return a 128-bit hash of the embedding and its validity, for exact deduplication."""
    values = F.coalesce(_is_valid_embedding(), F.lit(False)), F.col("embedding")
    return F.concat_ws(
        ":", *(F.hex(F.xxhash64(F.lit(salt), *values)) for salt in range(2))
    )


def _is_valid_embedding() -> Column:
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to float64 rows, truncated or zero-padded as needed for cell assignment."""
    values, lengths = flatten_lists(embeddings)
    if (lengths == dimensions).all():
        return values.reshape(-1, dimensions).astype(np.float64)
    matrix = np.zeros((len(lengths), dimensions))
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    in_bounds = positions < dimensions
    matrix[parent_indices(lengths)[in_bounds], positions[in_bounds]] = values[in_bounds]
    return matrix


def _iter_vector_batches(
    batches: Iterator[pa.RecordBatch], index: MultiIndex
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _VECTOR_BATCH_SIZE):
            chunk = batch.slice(start, _VECTOR_BATCH_SIZE)
            yield chunk, unit_vectors(_to_matrix(chunk["embedding"], index.dimensions))


def _fit_index(
    distinct_vectors: DataFrame, settings: IndexSettings, rng: np.random.Generator
) -> tuple[MultiIndex, pa.Table]:
    """Fit an index for the most common vector length and return it with its training sample."""
    n_vectors, dimensions = distinct_vectors.agg(
        F.count("*"), F.mode(F.size("embedding"), True)
    ).first()
    sample_key = seeded_uniform(settings.seed, "digest")
    sampled = distinct_vectors.where(
        sample_key * n_vectors <= 2 * settings.sample_size
    ).orderBy(sample_key)
    sample = sampled.select("node", "embedding").limit(settings.sample_size).toArrow()
    if not sample.num_rows:
        return MultiIndex(np.ones((1, 1)), np.ones((1, 1))), sample
    k = min(
        math.ceil(math.sqrt(n_vectors / settings.cell_size)),
        math.ceil(sample.num_rows / 8),
    )
    return (
        MultiIndex.fit(
            unit_vectors(_to_matrix(sample["embedding"], dimensions)), k, rng
        ),
        sample,
    )


def _choose_probe_depth(
    distinct_vectors: DataFrame,
    index: MultiIndex,
    queries: pa.Table,
    threshold: float,
    settings: IndexSettings,
    rng: np.random.Generator,
) -> tuple[int, float | None]:
    """Return the smallest probe depth that meets the target recall, and its measured recall.

    The target must be met on the queries' true neighbours among all vectors, found by brute force,
    and also on synthetic neighbours exactly at the threshold, which are the hardest to find.
    """
    if not queries.num_rows:
        return 1, None
    query_ids = queries["node"].to_numpy()
    query_vectors = unit_vectors(_to_matrix(queries["embedding"], index.dimensions))

    def count_depths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors in _iter_vector_batches(batches, index):
            is_neighbour = (query_vectors @ vectors.T >= threshold) & (
                query_ids[:, None] != batch["node"].to_numpy()
            )
            left, right = np.nonzero(is_neighbour)
            for start in range(0, len(left), _VECTOR_BATCH_SIZE):
                batch_slice = slice(start, start + _VECTOR_BATCH_SIZE)
                depths = index.meeting_depths(
                    query_vectors[left[batch_slice]], vectors[right[batch_slice]]
                )
                yield pa.record_batch(
                    list(np.unique(depths, return_counts=True)), ["depth", "n"]
                )

    partial_counts = distinct_vectors.select("node", "embedding").mapInArrow(
        count_depths, "depth long, n long"
    )
    histogram = partial_counts.groupBy("depth").sum("n").toArrow().sort_by("depth")
    depths, counts = (column.to_numpy() for column in histogram.columns)

    repeated_queries = np.resize(query_vectors, (settings.n_queries, index.dimensions))
    threshold_depths = index.meeting_depths(
        repeated_queries, sample_neighbours_at_cosine(repeated_queries, threshold, rng)
    )
    depth = np.quantile(threshold_depths, settings.target_recall, method="higher")
    if not len(depths):
        return int(depth), None
    depth = max(
        depth, depths[np.cumsum(counts) >= settings.target_recall * counts.sum()][0]
    )
    return int(depth), float(counts[depths <= depth].sum() / counts.sum())


def _assign_cells(
    distinct_vectors: DataFrame, index: MultiIndex, depth: int
) -> DataFrame:
    """Add the ``cells`` to probe, nearest first, and the quantization ``code`` and ``error``."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors in _iter_vector_batches(batches, index):
            cells = pa.array(
                list(index.nearest_cells(vectors, depth)), pa.list_(pa.int64())
            )
            new_columns = [cells, *quantize_embeddings(batch["embedding"])]
            yield pa.record_batch([*batch.columns, *new_columns], schema.names)

    dtypes = {"cells": "array<long>", "code": "binary", "error": "double"}
    schema = distinct_vectors.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in dtypes.items()}
    ).schema
    return distinct_vectors.mapInArrow(assign_batches, schema)


def quantize_embeddings(embeddings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Quantize vectors to int8 and return the codes with their quantization errors.

    The error is the L2 distance between the normalized vector and its normalized code. The cosine
    similarity of two codes differs from that of the vectors by at most the sum of their errors.
    """
    values, lengths = flatten_lists(embeddings)
    offsets = lengths_to_offsets(lengths)

    def l2_norms(components: np.ndarray) -> np.ndarray:
        return np.sqrt(np.add.reduceat(components**2, offsets[:-1]))

    max_abs = np.maximum.reduceat(np.abs(values), offsets[:-1])
    scaled = values.astype(np.float64) / max_abs.repeat(lengths) * 127
    rounded = scaled.round()
    residuals = scaled / l2_norms(scaled).repeat(lengths) - rounded / l2_norms(
        rounded
    ).repeat(lengths)
    return (
        to_binary_array(rounded.astype(np.int8), offsets),
        l2_norms(residuals) + _ROUNDING_TOLERANCE,
    )


def _find_candidate_members(
    indexed: DataFrame, depth: int, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Return ``_MEMBERSHIP_COLUMNS`` for each vector and each tile where it may have a link."""
    n_passes = math.ceil(depth / settings.visits_per_pass)
    codes = indexed.select(
        "node", "cells", "code", "error", F.length("code").alias("dimensions")
    )
    # `stop` 0 is the cell that indexes the vector. The vector also probes that cell, as `stop` 1.
    cell_entries = F.transform(
        F.array_prepend("cells", F.get("cells", 0)),
        lambda cell, position: F.struct(position.alias("stop"), cell.alias("cell")),
    )
    block_counts = (
        codes.select("dimensions", F.inline(cell_entries))
        .groupBy("dimensions", "cell")
        .agg(
            F.ceil(F.count_if(F.col("stop") == 0) / settings.block_size).alias(
                "resident_blocks"
            ),
            F.ceil(F.count_if(F.col("stop") > 0) / (4 * settings.block_size)).alias(
                "visitor_blocks"
            ),
        )
    )
    block_counts = materialize(block_counts.where("resident_blocks > 0"), "crowds")

    def run_filter_pass(pass_index: int) -> DataFrame:
        pass_entries = F.filter(
            cell_entries,
            lambda entry: F.pmod(F.xxhash64(entry["cell"]), F.lit(n_passes))
            == pass_index,
        )
        members = _assign_tiles(codes.select("*", F.inline(pass_entries)), block_counts)
        schema = members.select(*_MEMBERSHIP_COLUMNS).schema
        tiles = _group_by_tile(members.select(*_MEMBERSHIP_COLUMNS, "code", "error"))
        candidates = tiles.applyInArrow(
            lambda tile: _filter_tile_candidates(tile, threshold), schema
        )
        return materialize(candidates, "promising-members")

    with with_settings(indexed.sparkSession, SHUFFLE_CLEANUP_CONF):
        return reduce(DataFrame.union, map(run_filter_pass, range(n_passes)))


def _assign_tiles(cell_entries: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Return one row per vector and tile, flagged as ``is_resident``, ``is_visitor`` or both."""
    is_resident = F.col("stop") == 0

    def hash_to_block(side: str) -> Column:
        return F.pmod(F.xxhash64("node"), f"{side}_blocks")

    def explode_blocks(side: str, is_own_side: Column) -> Column:
        all_blocks = F.expr(f"sequence(0L, {side}_blocks - 1)")
        return F.explode(
            F.when(is_own_side, F.array(hash_to_block(side))).otherwise(all_blocks)
        )

    # When a vector is on both sides of a tile, its resident row also serves as its visitor row.
    is_both = (
        (F.col("stop") <= 1)
        & (F.col("resident_block") == hash_to_block("resident"))
        & (F.col("visitor_block") == hash_to_block("visitor"))
    )
    return (
        join_lookup(cell_entries, block_counts, ["dimensions", "cell"])
        .where("resident_blocks > 0")
        .withColumn("resident_block", explode_blocks("resident", is_resident))
        .withColumn("visitor_block", explode_blocks("visitor", ~is_resident))
        .where(is_resident | ~is_both)
        .withColumns({"is_resident": is_resident, "is_visitor": ~is_resident | is_both})
    )


def _group_by_tile(members: DataFrame) -> GroupedData:
    return members.repartition(
        get_shuffle_partitions(members.sparkSession), *_TILE_KEYS
    ).groupBy(*_TILE_KEYS)


def _split_tile_indices(members: pa.Table) -> list[np.ndarray]:
    """Return the row indices of a tile's indexed (resident) and probing (visitor) vectors."""
    return [
        np.flatnonzero(members[side].to_numpy())
        for side in ("is_resident", "is_visitor")
    ]


def _filter_tile_candidates(members: pa.Table, threshold: float) -> pa.Table:
    """Keep the tile members in any pair whose cosine upper bound reaches the threshold."""
    index_rows, probe_rows = _split_tile_indices(members)
    codes = raw_bytes(members["code"].combine_chunks())[0].view(np.int8)
    normalized = unit_vectors(codes.reshape(members.num_rows, -1).astype(np.float64))
    errors = members["error"].to_numpy()
    partial_bounds = (
        normalized[probe_rows] @ normalized[index_rows].T + errors[index_rows]
    )
    is_candidate = (partial_bounds >= threshold - errors[probe_rows, None]) & (
        probe_rows[:, None] != index_rows
    )
    candidate_rows = np.union1d(
        probe_rows[is_candidate.any(axis=1)], index_rows[is_candidate.any(axis=0)]
    )
    return members.select(_MEMBERSHIP_COLUMNS).take(candidate_rows)


def _verify_tile_links(members: pa.Table, threshold: float) -> pa.Table:
    """Compare a tile's probing and indexed vectors exactly, and summarize the links it owns.

    If two vectors probe each other's cells, only the probe from the smaller id is counted.
    """
    members = members.sort_by("node")
    nodes, copies, primary_cells = (
        members[name].to_numpy() for name in ("node", "copies", "home")
    )
    index_rows, probe_rows = _split_tile_indices(members)

    # Scaling by powers of two avoids overflow without adding rounding error.
    vectors = _to_matrix(members["embedding"], members["dimensions"][0].as_py())
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1)
    cosines = (
        vectors[probe_rows]
        @ vectors[index_rows].T
        / np.outer(norms[probe_rows], norms[index_rows])
    )
    left, right = np.nonzero(cosines >= threshold)
    left = probe_rows[left]

    cells, depths = flatten_lists(members["cells"])
    probed_cells = cells.reshape(len(index_rows), depths.max())
    keep_mask = nodes[left] < nodes[index_rows[right]]
    for start in range(0, len(left), _PAIR_BATCH_SIZE):
        batch_slice = slice(start, start + _PAIR_BATCH_SIZE)
        keep_mask[batch_slice] |= (
            probed_cells[right[batch_slice]] != primary_cells[left[batch_slice], None]
        ).all(axis=1)
    return summarize_links(nodes, copies, left[keep_mask], index_rows[right[keep_mask]])
