"""A small convolutional network that classifies fixed-length windows of bytes, in NumPy.

The layers are a byte embedding, 1D convolutions of several widths, global max pooling with ReLU,
and a softmax output that gives class probabilities.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8

# Windows begin every STRIDE bytes and overlap enough for every filter to cover every position.
STRIDE = 128
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
WINDOW = STRIDE + MAX_FILTER_WIDTH - 1
PADDING = 0

_WINDOW_BATCH_SIZE = 16
_TRAINING_BATCH_SIZE = 64
_LEARNING_RATE = 0.02


class ByteNetwork:
    """A byte-level CNN classifier. All filters share one matrix, zero-padded to the same width."""

    def __init__(self, n_classes: int, rng: np.random.Generator):
        widths = np.repeat(FILTER_WIDTHS, max(FILTERS_PER_WIDTH, 2 * n_classes))
        self.within_width = (
            np.arange(MAX_FILTER_WIDTH).repeat(EMBEDDING_SIZE)[:, None] < widths
        )

        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.embedding = init_weights(0.5, 256, EMBEDDING_SIZE)
        self.filters = init_weights(0.2, *self.within_width.shape) * self.within_width
        self.filter_bias = np.zeros(len(widths), np.float32)
        self.output = init_weights(0.1, len(widths), n_classes)
        self.output_bias = np.zeros(n_classes, np.float32)

    @property
    def weights(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def chances(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), np.float32)
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
            pooled[batch_slice] = self._convolve(windows[batch_slice]).max(axis=0)
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss with respect to ``weights``."""
        feature_maps = self._convolve(windows)
        features, d_logits = self._classify(feature_maps.max(axis=0))
        d_logits[np.arange(len(windows)), labels] -= 1
        d_logits /= len(windows)
        d_pooled = d_logits @ self.output.T * (features > 0)

        # Max pooling propagates gradients only to the bytes at each filter's argmax.
        positions = feature_maps.argmax(axis=0)[:, :, None] + np.arange(
            MAX_FILTER_WIDTH
        )
        patches = windows[np.arange(len(windows))[:, None, None], positions]
        inputs = self.embedding[patches].reshape(*d_pooled.shape, -1)
        d_filters = np.einsum("wfi,wf->if", inputs, d_pooled) * self.within_width
        d_inputs = (d_pooled[:, :, None] * self.filters.T).reshape(-1, EMBEDDING_SIZE)
        d_embedding = np.stack(
            [np.bincount(patches.ravel(), grad, 256) for grad in d_inputs.T], axis=1
        )
        return [
            d_embedding,
            d_filters,
            d_pooled.sum(axis=0),
            features.T @ d_logits,
            d_logits.sum(axis=0),
        ]

    def _convolve(self, windows: np.ndarray) -> np.ndarray:
        """Return the feature maps, indexed by position, window and filter."""
        patches = sliding_window_view(windows.T, MAX_FILTER_WIDTH, axis=0)
        inputs = self.embedding.take(patches, axis=0).reshape(-1, len(self.filters))
        return (inputs @ self.filters).reshape(STRIDE, len(windows), -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_network(
    windows: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train the network with Adam on class-balanced batches. Labels are numbered from 0.

    A quarter of each batch is truncated so that the network is not overconfident on short inputs.
    """
    rng = np.random.default_rng(seed)
    sorted_indices = np.argsort(labels, kind="stable")
    class_counts = np.bincount(labels)
    offsets = np.cumsum(class_counts) - class_counts
    network = ByteNetwork(len(class_counts), rng)
    first_moments, second_moments = (
        [np.zeros_like(w) for w in network.weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_labels = rng.integers(len(class_counts), size=_TRAINING_BATCH_SIZE)
        batch = windows[
            sorted_indices[
                offsets[batch_labels] + rng.integers(class_counts[batch_labels])
            ]
        ]
        lengths = rng.integers(
            MAX_FILTER_WIDTH, STRIDE // 2, (_TRAINING_BATCH_SIZE // 4, 1)
        )
        batch[: len(lengths)][np.arange(WINDOW) >= lengths] = PADDING

        lr = _LEARNING_RATE * (1 - (step - 1) / steps)
        gradients = network.gradients(batch, batch_labels)
        for weight, gradient, m, v in zip(
            network.weights, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weight -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return network
