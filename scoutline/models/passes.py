"""Train multiple models with shared passes over the same data.

Boosting and regression need only aggregates whose size is independent of the row count. Rows are
packed into arrays once, and each Spark job computes the next aggregates for all active fits.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Generator, Hashable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from operator import add
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

BLOCK_ROWS = 120_000

# Above this many values across all tasks, partial sums are reduced in a shuffle before collecting.
MAX_COLLECTED_NUMBERS = 4_000_000


class ExampleBlock(NamedTuple):
    """Examples as arrays: ``inputs`` is (features, rows), ``weights`` is (training sets, rows)."""

    inputs: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    is_validation: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> ExampleBlock:
        """Build a block from a non-empty Arrow table with the ``example_columns`` schema."""
        inputs, weights = (
            np.stack(
                [
                    table[name].to_numpy()
                    for name in table.column_names
                    if name.startswith(prefix)
                ]
            )
            for prefix in ("input_", "weight_")
        )
        weights = weights.astype(np.min_scalar_type(weights.max()))
        return cls(
            inputs,
            table["label"].to_numpy(),
            weights,
            table["is_validation"].to_numpy(),
        )

    def part(self, weight_index: int) -> ExampleBlock:
        """Select one weight vector and keep only the rows where it is nonzero."""
        indices = np.flatnonzero(self.weights[weight_index])
        block = self._replace(weights=self.weights[weight_index])
        return ExampleBlock(*(values.take(indices, axis=-1) for values in block))


class SumRequest(NamedTuple):
    """A request to sum ``of_block``, which returns ``size`` values, over all blocks.

    Requests with the same ``key`` have the same result and are deduplicated within a pass.
    """

    of_block: Callable[[Any], np.ndarray]
    size: int
    key: Hashable = None


# A fit is a generator that yields sum requests, receives their results and returns its predictor.
Fit = Generator[SumRequest, np.ndarray, Any]


def example_columns(
    inputs: Sequence[str], weights: Sequence[str], is_validation: str
) -> list[str]:
    """Build the SQL projection for a pass. Scalar columns transfer much faster than arrays."""
    return [
        *(f"{expr} AS input_{i}" for i, expr in enumerate(inputs)),
        "label",
        *(f"{expr} AS weight_{i}" for i, expr in enumerate(weights)),
        f"{is_validation} AS is_validation",
    ]


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one column per list."""
    return np.ascontiguousarray(np.asarray(lists.flatten()).reshape(len(lists), -1).T)


def run_fits(blocks: RDD, fits: Sequence[Fit]) -> list:
    """Run the fits to completion and return their predictors in the same order."""
    predictors = [None] * len(fits)
    totals = dict.fromkeys(range(len(fits)))
    while True:
        requests = {}
        for fit_id, total in totals.items():
            try:
                requests[fit_id] = fits[fit_id].send(total)
            except StopIteration as stop:
                predictors[fit_id] = stop.value
        if not requests:
            return predictors
        totals = _aggregate_requests(blocks, requests)


@contextmanager
def cached_blocks(
    df: DataFrame, transform_fn: Callable[[ExampleBlock], Any]
) -> Iterator[RDD]:
    """Yield a persisted RDD of transformed blocks. Lost blocks are recomputed from lineage."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            yield pa.record_batch(
                {"block": [pickle.dumps(transform_fn(ExampleBlock.of(table)))]}
            )

    blocks = df.mapInArrow(serialize_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row[0])
    )
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()


def sum_over_blocks(
    df: DataFrame, block_fn: Callable[[ExampleBlock], np.ndarray]
) -> np.ndarray:
    """Sum the small arrays returned by ``block_fn`` over all blocks, in one uncached pass."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            block_fn(ExampleBlock.of(table)) for table in _coalesce_batches(batches)
        )
        yield pa.record_batch({"total": [pickle.dumps(total)]})

    return sum(
        pickle.loads(row[0])
        for row in df.mapInArrow(sum_partition, "total binary").collect()
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _aggregate_requests(
    blocks: RDD, requests: dict[int, SumRequest]
) -> dict[int, np.ndarray]:
    first_id_by_key = {}
    canonical_ids = {
        i: i if req.key is None else first_id_by_key.setdefault(req.key, i)
        for i, req in requests.items()
    }
    unique_requests = {i: requests[i] for i in canonical_ids.values()}

    def sum_partition(partition: Iterator[Any]) -> Iterable[tuple[int, np.ndarray]]:
        return _merge_partial_sums(
            (i, req.of_block(block))
            for block in partition
            for i, req in unique_requests.items()
        ).items()

    partial_sums = blocks.mapPartitions(sum_partition)
    if (
        blocks.getNumPartitions() * sum(req.size for req in unique_requests.values())
        > MAX_COLLECTED_NUMBERS
    ):
        partial_sums = partial_sums.reduceByKey(
            add, min(len(unique_requests), blocks.context.defaultParallelism)
        )
    totals = _merge_partial_sums(partial_sums.collect())
    return {
        fit_id: totals[canonical_id] for fit_id, canonical_id in canonical_ids.items()
    }


def _merge_partial_sums(
    partial_sums: Iterable[tuple[int, np.ndarray]],
) -> dict[int, np.ndarray]:
    totals = {}
    for fit_id, partial_sum in partial_sums:
        totals[fit_id] = totals.get(fit_id, 0) + partial_sum
    return totals
