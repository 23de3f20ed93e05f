"""Histogram-based gradient boosting for large training sets, with Spark passes shared by all fits.

The losses, step sizes, minimum leaf sizes and early stopping rule match the MLlib configuration in
``fit_predictor``, so the same split points give the same trees. MLlib would bin and cache the data
again for every fit, creating several objects per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutline.functions.sampling import seeded_uniform
from scoutline.models.passes import (
    ExampleBlock,
    Fit,
    SumRequest,
    cached_blocks,
    run_fits,
)

if TYPE_CHECKING:
    from scoutline.models.learners import TreeSettings

BINS = 64

# As in MLlib, bin edges are quantiles of a sample. The trees are then trained on all rows.
_BINNING_SAMPLE_ROWS = 20_000

# Residuals are quantized to this many bits, so their sums are exact regardless of partitioning.
_RESIDUAL_BITS = 22


class Tree(NamedTuple):
    """A decision tree stored as (node, feature, threshold) splits per level, plus leaf values.

    Rows above the threshold go from node ``n`` to ``2 * n + 1``, and all others to ``2 * n``.
    """

    levels: list[list[tuple[int, int, float]]]
    values: list[float]


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble whose trees and offset sum to a regression value or half the log-odds."""

    trees: list[Tree]
    offset: float
    is_classifier: bool
    feature_shares: list[float]

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Predict values or binary class probabilities from a (features, rows) matrix."""
        margins = self.offset + _predict_margins(self.trees, inputs)
        if not self.is_classifier:
            return margins
        prob_diff = np.tanh(margins)
        return np.column_stack((1 - prob_diff, 1 + prob_diff)) / 2


class _BinnedData(NamedTuple):
    bins: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    def where(self, mask: np.ndarray) -> _BinnedData:
        indices = np.flatnonzero(mask)
        return _BinnedData(*(values.take(indices, axis=-1) for values in self))


class _Loss(NamedTuple):
    """Twice the log loss for labels in {-1, 1}, or squared error for labels minus the offset."""

    is_classifier: bool
    offset: float
    grain: float

    @classmethod
    def of(cls, labels: np.ndarray, is_classifier: bool) -> _Loss:
        offset, span = (
            (0.0, 4.0) if is_classifier else (np.median(labels), np.ptp(labels) or 1.0)
        )
        return cls(
            is_classifier,
            float(offset),
            2.0 ** (np.ceil(np.log2(span)) - _RESIDUAL_BITS),
        )

    def coded(self, labels: np.ndarray) -> np.ndarray:
        return (
            (2 * labels - 1).astype(np.int8)
            if self.is_classifier
            else labels - self.offset
        )

    def total(self, data: _BinnedData, trees: Sequence[Tree]) -> float:
        margins = _predict_margins(trees, data.bins)
        if self.is_classifier:
            return 2 * np.logaddexp(0, -2 * margins * data.labels) @ data.weights
        return (data.labels - margins) ** 2 @ data.weights

    def residuals(self, data: _BinnedData, trees: Sequence[Tree]) -> np.ndarray:
        if not trees:
            raw_residuals = data.labels
        elif self.is_classifier:
            raw_residuals = 2 * (
                data.labels - np.tanh(_predict_margins(trees, data.bins))
            )
        else:
            raw_residuals = 2 * (data.labels - _predict_margins(trees, data.bins))
        return np.rint(raw_residuals / self.grain) * self.grain


def fit_boosted_models(
    df: DataFrame,
    fit_configs: Sequence[tuple[int, TreeSettings]],
    n_features: int,
    is_classifier: bool,
    seed: int,
) -> list[BoostedTrees]:
    """Fit one ensemble per (weight column index, settings) pair, using frequency weights.

    Rows flagged ``is_validation`` are held out from training and used for early stopping.
    """
    feature_indices = range(n_features)
    sample_key = seeded_uniform(
        seed, *(F.expr(f"float(input_{i})") for i in feature_indices), "label"
    )
    sample = ExampleBlock.of(
        df.where(sample_key < _BINNING_SAMPLE_ROWS / df.count()).toArrow()
    )
    loss = _Loss.of(sample.labels, is_classifier)
    bin_edges, use_validation = {}, {}
    for part in {part for part, _ in fit_configs}:
        train_weights = sample.weights[part] * ~sample.is_validation
        use_validation[part] = train_weights.any()
        weights = train_weights if use_validation[part] else sample.weights[part]
        bin_edges[part] = [
            _compute_bin_edges(feature, weights) for feature in sample.inputs
        ]

    def bin_block(block: ExampleBlock) -> dict[int, tuple[_BinnedData, _BinnedData]]:
        datasets, labels = {}, loss.coded(block.labels)
        factorized = [_factorize(feature) for feature in block.inputs]
        for part, part_edges in bin_edges.items():
            bins = [
                np.uint8(edges.searchsorted(values))[codes]
                for edges, (values, codes) in zip(part_edges, factorized)
            ]
            binned = _BinnedData(np.stack(bins), labels, block.weights[part])
            is_used = binned.weights > 0
            is_val = block.is_validation & use_validation[part]
            datasets[part] = binned.where(is_used & ~is_val), binned.where(
                is_used & is_val
            )
        return datasets

    with cached_blocks(df, bin_block) as blocks:
        return run_fits(
            blocks,
            [
                _fit_boosted_trees(part, settings, bin_edges[part], loss)
                for part, settings in fit_configs
            ],
        )


def _factorize(inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the inputs into distinct values and indices, without sorting."""
    encoded = pa.array(inputs).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def _compute_bin_edges(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values that form bins of roughly equal weight."""
    values, inverse = np.unique(inputs[weights > 0], return_inverse=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= BINS:
        return midpoints
    cum_weights = np.bincount(inverse, weights[weights > 0]).cumsum()
    bin_positions = (cum_weights[:-1] + cum_weights[1:]) / 2 * BINS / cum_weights[-1]
    edges = []
    for midpoint, position in zip(midpoints.tolist(), bin_positions.tolist()):
        if position > len(edges) + 1:
            edges.append(midpoint)
    return np.array(edges)


def _fit_boosted_trees(
    part: int, settings: TreeSettings, bin_edges: list[np.ndarray], loss: _Loss
) -> Fit:
    trees, gains, best_val_loss = [], [], np.inf
    while True:
        # Different settings often yield the same first trees, so fits share sums until they diverge.
        dedup_key = part, *(
            (repr(levels), values.tobytes()) for levels, values in trees
        )
        sums = yield SumRequest(
            partial(_compute_root_stats, part, loss, trees),
            2 + 2 * len(bin_edges) * BINS,
            dedup_key,
        )
        (val_loss, n_val), root_histograms = sums[:2], sums[2:].reshape(
            1, 2, len(bin_edges), BINS
        )
        if trees and n_val:
            val_loss /= n_val
            if best_val_loss - val_loss < settings.tolerance * max(val_loss, 0.01):
                del trees[-1], gains[-1]
                break
            best_val_loss = val_loss
        if len(trees) == settings.n_estimators:
            break
        n_train = root_histograms[0, 0, 0].sum()
        min_leaf_size = (
            min(settings.min_child_samples / (n_train + n_val), 0.499) * n_train
        )
        histogram_fn = partial(_compute_node_histograms, part, loss, trees)
        tree_builder = _grow_tree(
            root_histograms,
            histogram_fn,
            dedup_key,
            settings.depth,
            max(min_leaf_size, 1),
        )
        levels, means, gain = yield from tree_builder
        trees.append(Tree(levels, means * (settings.learning_rate if trees else 1)))
        gains.append(gain)

    def resolve_thresholds(tree: Tree) -> Tree:
        levels = [
            [(n, f, float(bin_edges[f][bin_index])) for n, f, bin_index in level]
            for level in tree.levels
        ]
        return Tree(levels, tree.values.tolist())

    importances = (sum(gains) / (np.sum(gains) or 1)).tolist()
    return BoostedTrees(
        list(map(resolve_thresholds, trees)),
        loss.offset,
        loss.is_classifier,
        importances,
    )


def _grow_tree(
    histograms: np.ndarray,
    histogram_fn: partial,
    dedup_key: tuple,
    max_depth: int,
    min_leaf_size: float,
) -> Fit:
    """Grow a tree from its root histograms; return its levels, mean residuals and feature gains.

    Only the smaller child of each split is aggregated. Its sibling's histograms are derived by
    subtraction from the parent's.
    """
    n_rows, residual_sum = histograms[0, :, 0].sum(axis=-1)
    levels = []
    means = np.array([residual_sum / n_rows])
    gains = np.zeros(histograms.shape[2])
    while len(levels) < max_depth:
        left = histograms.cumsum(axis=-1)
        child_stats = np.stack((left, left[..., -1:] - left), axis=-1)
        sizes = child_stats[:, 0]
        child_means = child_stats[:, 1] / np.maximum(child_stats[:, 0], 1)
        gain = (
            np.diff(child_means)[..., 0] ** 2
            * sizes.prod(-1)
            / np.maximum(sizes.sum(-1), 1)
        )
        gain[sizes.min(axis=-1) < min_leaf_size] = 0
        if not gain.any():
            break

        splits = []
        smaller = []
        means = np.repeat(means, 2)
        for node in np.flatnonzero(gain.any(axis=(1, 2))).tolist():
            best_split = (node, *divmod(int(gain[node].argmax()), BINS))
            splits.append(best_split)
            smaller.append(2 * node + int(sizes[best_split].argmin()))
            means[2 * node : 2 * node + 2] = child_means[best_split]
            gains[best_split[1]] += gain[best_split]
        levels.append(splits)
        if len(levels) < max_depth:
            smaller, parents = np.array(smaller), histograms
            size = len(smaller) * parents[0].size
            sums = yield SumRequest(
                partial(histogram_fn, levels, smaller), size, (dedup_key, repr(levels))
            )
            histograms = np.zeros((2 * len(parents), *parents.shape[1:]))
            histograms[smaller], histograms[smaller ^ 1] = (
                sums,
                parents[smaller // 2] - sums,
            )
    return levels, means, gains


def _compute_root_stats(
    part: int, loss: _Loss, trees: list[Tree], block: dict
) -> np.ndarray:
    """Return the total validation loss and weight, followed by the training histograms."""
    train_data, val_data = block[part]
    histograms = _build_histograms(
        train_data, loss.residuals(train_data, trees), np.intp(0), 1
    )
    return np.append([loss.total(val_data, trees), val_data.weights.sum()], histograms)


def _compute_node_histograms(
    part: int,
    loss: _Loss,
    trees: list[Tree],
    levels: list,
    node_ids: np.ndarray,
    block: dict,
) -> np.ndarray:
    data, _ = block[part]
    slots = np.full(2 ** len(levels), -1)
    slots[node_ids] = np.arange(len(node_ids))
    slots = slots.take(_assign_nodes(levels, data.bins))
    data = data.where(slots >= 0)
    slots = slots.compress(slots >= 0)
    return _build_histograms(data, loss.residuals(data, trees), slots, len(node_ids))


def _build_histograms(
    data: _BinnedData, residuals: np.ndarray, slots: np.ndarray, n_slots: int
) -> np.ndarray:
    """Sum weights and weighted residuals into an array of shape (slots, 2, features, bins)."""
    # Pack both values into a complex number to accumulate them in a single scatter-add.
    packed = np.empty(len(residuals), complex)
    offsets = slots * BINS
    packed.real, packed.imag = data.weights, data.weights * residuals
    totals = np.zeros((len(data.bins), n_slots * BINS), complex)
    flat_indices = np.empty(len(packed), np.intp)
    for feature_totals, bins in zip(totals, data.bins):
        np.add.at(feature_totals, np.add(offsets, bins, out=flat_indices), packed)
    totals = totals.reshape(len(totals), n_slots, BINS).swapaxes(0, 1)
    return np.stack((totals.real, totals.imag), axis=1)


def _assign_nodes(
    levels: list, inputs: np.ndarray, mask_cache: dict | None = None
) -> np.ndarray:
    """Return each row's leaf index, tracking node membership with bitmasks during traversal.

    ``mask_cache`` holds a bitmask of the rows above each (feature, threshold), for reuse by other
    trees with the same split.
    """
    n_rows = inputs.shape[1]
    mask_cache = {} if mask_cache is None else mask_cache
    nodes = np.zeros(n_rows, np.min_scalar_type(2 ** len(levels) - 1))
    node_masks = np.full((1, (n_rows + 7) // 8), 255, np.uint8)
    for splits in levels:
        child_masks = np.zeros((2 * len(node_masks), node_masks.shape[1]), np.uint8)
        left, right = child_masks[::2], child_masks[1::2]
        for node, feature, threshold in splits:
            if (feature, threshold) not in mask_cache:
                mask_cache[feature, threshold] = np.packbits(
                    inputs[feature] > threshold
                )
            right[node] = mask_cache[feature, threshold]
        right &= node_masks
        np.bitwise_xor(node_masks, right, out=left)
        nodes += nodes
        nodes += np.unpackbits(np.bitwise_or.reduce(right), count=n_rows)
        node_masks = child_masks
    return nodes


def _predict_margins(trees: Sequence[Tree], inputs: np.ndarray) -> np.ndarray:
    margins = np.zeros(inputs.shape[1])
    mask_cache = {}
    for levels, values in trees:
        margins += np.take(values, _assign_nodes(levels, inputs, mask_cache))
    return margins
