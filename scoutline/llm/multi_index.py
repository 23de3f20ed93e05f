"""The inverted multi-index (Babenko and Lempitsky, 2012) for unit vectors, in NumPy.

Each half of a vector has its own codebook, and a cell is a pair of codes. With ``k`` codes per half
there are ``k * k`` cells, but finding the nearest ones takes only ``2 * k`` distance computations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

_KMEANS_STEPS = 12
_DISTANCE_BATCH_SIZE = 1 << 21


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row without overflow, leaving all-zero rows unchanged."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting the constant term for each point."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _kmeans(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    codebook = points[rng.choice(len(points), k, replace=False)]
    batches = np.array_split(points, len(points) * k // _DISTANCE_BATCH_SIZE + 1)
    for _ in range(_KMEANS_STEPS):
        codes = np.concatenate(
            [_distances(batch, codebook).argmin(axis=1) for batch in batches]
        )
        counts = np.bincount(codes, minlength=k)[:, None]
        sums = np.zeros_like(codebook)
        np.add.at(sums, codes, points)
        codebook = np.where(counts > 0, sums / np.maximum(counts, 1), codebook)
    return codebook


@dataclass(frozen=True)
class MultiIndex:
    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, k: int, rng: np.random.Generator) -> MultiIndex:
        """Fit a separate k-means codebook to each half of the sample vectors."""
        return cls(
            *(_kmeans(half, k, rng) for half in np.array_split(sample, 2, axis=1))
        )

    @property
    def dimensions(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one cell per vector at each step, in order of increasing distance.

        This is the multi-sequence algorithm. With each half's codes sorted by distance, each row of
        the grid is an ascending sequence, and the next cell is the minimum of the row heads.
        """
        k = len(self.first)
        vector_indices = np.arange(len(vectors))
        halves = np.array_split(vectors, 2, axis=1)
        row_dists, column_dists = _distances(halves[0], self.first), _distances(
            halves[1], self.second
        )
        row_codes, column_codes = (
            dists.argsort(axis=1, kind="stable") for dists in (row_dists, column_dists)
        )
        row_dists.sort(axis=1)
        column_dists = np.pad(
            np.sort(column_dists, axis=1), ((0, 0), (0, 1)), constant_values=np.inf
        )
        heads = row_dists + column_dists[:, :1]
        next_column = np.zeros(row_dists.shape, np.int64)
        for step in range(k * k):
            row = heads[:, : step + 1].argmin(axis=1)
            column = next_column[vector_indices, row]
            yield row_codes[vector_indices, row] * k + column_codes[
                vector_indices, column
            ]
            next_column[vector_indices, row] = column + 1
            heads[vector_indices, row] = (
                row_dists[vector_indices, row]
                + column_dists[vector_indices, column + 1]
            )

    def nearest_cells(self, vectors: np.ndarray, depth: int) -> np.ndarray:
        """Return the ``depth`` nearest cells for each vector, starting with its assigned cell."""
        return np.stack(list(islice(self.traverse(vectors), depth)), axis=1)

    def meeting_depths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the probe depth at which either vector in each pair reaches the other's cell."""
        assigned_cells = [next(self.traverse(vectors)) for vectors in (left, right)]
        depths = np.zeros(len(left), np.int64)
        for depth, cells in enumerate(
            zip(self.traverse(left), self.traverse(right)), 1
        ):
            depths[
                (depths == 0)
                & ((cells[0] == assigned_cells[1]) | (cells[1] == assigned_cells[0]))
            ] = depth
            if depths.all():
                break
        return depths


def sample_neighbours_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a random neighbour of each unit vector with exactly the given cosine similarity."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal
