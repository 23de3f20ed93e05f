"""Exact k-nearest-neighbour search in low dimensions, without an all-pairs comparison per group.

Points are deduplicated, then partitioned by a k-d tree into leaves of roughly equal size. A
point's neighbours within its own leaf give an upper bound on its search radius, and only the
leaves within that radius are then searched.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutline.functions.sampling import seeded_uniform
from scoutline.operators.lookup import join_lookup
from scoutline.operators.ranking import top_n_per_group
from scoutline.sources.scratch import materialize

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate sample size and leaf size for the k-d tree. These affect performance, not results.
SAMPLE_POINTS = 500_000
BOX_POINTS = 512

_MAX_DISTANCES_PER_BATCH = 1 << 20


class _KDNode(NamedTuple):
    """An internal node of a k-d tree. A child of None is a leaf."""

    axis: int
    at: float
    below: _KDNode | None
    above: _KDNode | None


def find_nearest_neighbours(
    rows: DataFrame, key: str, coordinates: Sequence[str], by: Sequence[str], k: int
) -> DataFrame:
    """Find each row's ``k`` nearest neighbours in its group: ``place``, ``neighbour``, ``distance``.

    Uses Euclidean distance, excludes the row itself, and breaks ties by ascending key.
    Keys must be unique within a group, and coordinates must not be null.
    """
    keyed_points = rows.select(
        *by, key, F.array(*coordinates).cast("array<double>").alias("point")
    )
    point_cols = [*by, "point"]
    # Among rows with identical coordinates, only the first k + 1 can be nearest neighbours.
    eligible = top_n_per_group(keyed_points, [key], point_cols, k + 1)
    points = materialize(
        eligible.groupBy(*point_cols).agg(F.collect_list(key).alias("keys")), "points"
    )
    sample_fraction = min(SAMPLE_POINTS / max(points.count(), 1), 1)
    sample = (
        points.where(seeded_uniform(0, *point_cols) < sample_fraction)
        .select("point")
        .toArrow()
    )
    tree = _build_kd_tree(
        _to_matrix(sample["point"], len(coordinates)),
        max(BOX_POINTS * sample_fraction, 1),
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_matrix(batch["point"], len(coordinates))
            radii = batch["reach"].to_numpy()
            for leaf_id, indices in _find_leaves_within_radius(
                tree, matrix, radii, np.arange(len(radii))
            ):
                yield batch.take(indices).append_column(
                    "box", pa.array(np.full(len(indices), leaf_id))
                )

    def assign_leaves(df: DataFrame) -> DataFrame:
        return df.mapInArrow(route_batches, df.selectExpr("*", "0L AS box").schema)

    def compute_search_radii(leaf: pa.Table) -> pa.Table:
        matrix = _to_matrix(leaf["point"], len(coordinates))
        radii = np.concatenate(
            [cutoffs for _, _, cutoffs in _iter_distance_batches(matrix, matrix, k)]
        )
        return leaf.drop_columns(["reach", "box"]).append_column(
            "reach", pa.array(radii)
        )

    def search_leaf(leaf: pa.Table) -> pa.Table:
        queries = leaf.filter(leaf["keys"].is_null())
        references = leaf.filter(leaf["keys"].is_valid())
        matrices = (
            _to_matrix(table["point"], len(coordinates))
            for table in (queries, references)
        )
        results = []
        for start, distances, cutoffs in _iter_distance_batches(*matrices, k):
            radii = np.minimum(cutoffs, queries["reach"].slice(start, len(cutoffs)))
            query_idx, ref_idx = np.nonzero(distances <= radii[:, None])
            pairs = queries.select(point_cols).take(start + query_idx)
            pairs = pairs.append_column("keys", references["keys"].take(ref_idx))
            results.append(
                pairs.append_column("distance", pa.array(distances[query_idx, ref_idx]))
            )
        return pa.concat_tables(results)

    zero_radius_points = points.withColumn(
        "reach", F.when(F.col("keys").isNotNull(), 0.0)
    )
    references = assign_leaves(zero_radius_points)
    with_radii = references.groupBy(*by, "box").applyInArrow(
        compute_search_radii, zero_radius_points.schema
    )
    queries = assign_leaves(with_radii).withColumn("keys", F.lit(None))
    pair_schema = zero_radius_points.withColumnRenamed("reach", "distance").schema
    pairs = (
        references.unionByName(queries)
        .groupBy(*by, "box")
        .applyInArrow(search_leaf, pair_schema)
    )

    order_by = ["distance", "neighbour"]
    candidates = pairs.select(
        *point_cols, F.explode("keys").alias("neighbour"), "distance"
    )
    nearest = top_n_per_group(candidates, order_by, point_cols, k + 1).groupBy(
        *point_cols
    )
    neighbour_lists = nearest.agg(
        F.sort_array(F.collect_list(F.struct(*order_by))).alias("nearest")
    )
    neighbours = F.slice(
        F.filter("nearest", lambda x: x["neighbour"] != F.col(key)), 1, k
    )
    exploded = join_lookup(keyed_points, neighbour_lists, point_cols).select(
        *by, key, F.posexplode(neighbours)
    )
    return exploded.selectExpr(
        *by, key, "pos + 1 AS place", "col.neighbour", "col.distance"
    )


def _to_matrix(points: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(points)).reshape(-1, dimensions)


def _build_kd_tree(points: np.ndarray, leaf_size: float) -> _KDNode | None:
    if len(points) <= leaf_size or not np.ptp(points, axis=0).any():
        return None
    axis = int(np.ptp(points, axis=0).argmax())
    values = points[:, axis]
    split = max(np.median(values), values[values > values.min()].min())
    return _KDNode(
        axis,
        split,
        *(
            _build_kd_tree(points[mask], leaf_size)
            for mask in (values < split, values >= split)
        ),
    )


def _find_leaves_within_radius(
    node: _KDNode | None,
    points: np.ndarray,
    radii: np.ndarray,
    indices: np.ndarray,
    node_id: int = 1,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf's ID and the indices of points whose radius overlaps it on every axis."""
    if len(indices) and node is None:
        yield hash(node_id), indices
    elif len(indices):
        offset = points[indices, node.axis] - node.at
        margin = radii[indices] * (1 + 1e-9)
        yield from _find_leaves_within_radius(
            node.below, points, radii, indices[offset < margin], 2 * node_id
        )
        yield from _find_leaves_within_radius(
            node.above, points, radii, indices[offset >= -margin], 2 * node_id + 1
        )


def _iter_distance_batches(
    queries: np.ndarray, references: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each query batch's start index, distance matrix and ``k + 1``-th smallest distances."""
    batch_size = _MAX_DISTANCES_PER_BATCH // (len(references) + 1) + 1
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        distances = np.sqrt(
            sum((a[:, None] - b) ** 2 for a, b in zip(batch.T, references.T))
        )
        padded = np.pad(distances, ((0, 0), (0, k + 1)), constant_values=np.inf)
        yield start, distances, np.partition(padded, k, axis=1)[:, k]
