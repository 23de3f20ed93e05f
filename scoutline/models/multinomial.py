"""Multinomial regression for large training sets, with Spark aggregations shared across fits.

The model and its regularization match the MLlib configuration in ``fit_predictor``. Polynomial
features are strongly correlated, so an unpreconditioned solver needs many passes. Here the first
pass computes their second moments, and the resulting Hessian approximation is the preconditioner.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import TYPE_CHECKING

import numpy as np
from pyspark.sql import DataFrame

from scoutline.models.passes import (
    ExampleBlock,
    Fit,
    SumRequest,
    cached_blocks,
    run_fits,
)

if TYPE_CHECKING:
    from scoutline.models.learners import TreeSettings

# The solver normally stops at the tolerance. The step limit only guards against non-convergence.
SOLVER_TOLERANCE = 1e-5
MAX_SOLVER_STEPS = 2000

_LBFGS_HISTORY_SIZE = 100
_CHUNK_ROWS = 2048


@dataclass(frozen=True)
class QuadraticRegression:
    """A multinomial model with intercept, linear and quadratic coefficients for each class."""

    coefficients: list[list[float]]
    steps: int

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each row from a (features, rows) matrix."""
        margins = np.array(self.coefficients) @ _expand_quadratic_terms(inputs)
        odds = np.exp(margins - margins.max(axis=0))
        return (odds / odds.sum(axis=0)).T


def fit_regressions(
    df: DataFrame,
    fit_configs: Sequence[tuple[int, TreeSettings]],
    n_features: int,
    n_classes: int,
) -> list[QuadraticRegression]:
    """Fit one model per (weight column index, settings) pair, using frequency weights.

    The regularized loss is convex, so the minimum does not depend on initialization. The first fit
    runs alone, and the others warm-start from its solution and L-BFGS history.
    """
    n_terms = (n_features + 1) * (n_features + 2) // 2
    warm_starts = []
    solvers = [
        _fit_regression(
            part, settings.min_child_samples, n_terms, n_classes, warm_starts
        )
        for part, settings in fit_configs
    ]
    with cached_blocks(df, _downcast_block) as blocks:
        return run_fits(blocks, solvers[:1]) + run_fits(blocks, solvers[1:])


def _downcast_block(block: ExampleBlock) -> ExampleBlock:
    return block._replace(
        inputs=np.float32(block.inputs), labels=np.int16(block.labels)
    )


def _fit_regression(
    part: int, prior_rows: int, n_terms: int, n_classes: int, warm_starts: list
) -> Fit:
    moments_fn = partial(_compute_moments, part, n_terms, n_classes)
    sums = yield SumRequest(moments_fn, n_classes + n_terms**2, key=("moments", part))
    class_counts = sums[:n_classes]
    n_rows = sums[n_classes]
    moments = sums[n_classes:].reshape(n_terms, n_terms) / n_rows
    variances = (moments.diagonal() - moments[0] ** 2) * n_rows / max(n_rows - 1, 1)
    has_variance = variances > 1e-12 * moments.diagonal()
    scales = has_variance / np.sqrt(np.where(has_variance, variances, 1))
    standardizer = np.diag(scales)
    standardizer[:, 0] = np.append(1, -(moments[0] * scales)[1:])
    reg_param = prior_rows / n_rows
    priors = (class_counts + 1) / (n_rows + n_classes)

    def objective(params: np.ndarray) -> Fit:
        sums = yield SumRequest(
            partial(_loss_and_gradient, part, params @ standardizer), 1 + params.size
        )
        grad = sums[1:].reshape(params.shape) @ standardizer.T / n_rows
        penalized = params * has_variance
        return (
            sums[0] / n_rows + reg_param / 2 * np.vdot(penalized, penalized),
            grad + reg_param * penalized,
        )

    class_eigvals, class_eigvecs = np.linalg.eigh(
        np.diag(priors) - np.outer(priors, priors)
    )
    term_eigvals, term_eigvecs = np.linalg.eigh(standardizer @ moments @ standardizer.T)
    hessian_eigvals = np.outer(class_eigvals, term_eigvals) + max(reg_param, 1 / n_rows)

    def precondition(grad: np.ndarray) -> np.ndarray:
        return (
            class_eigvecs
            @ (class_eigvecs.T @ grad @ term_eigvecs / hessian_eigvals)
            @ term_eigvecs.T
        )

    initial_params = np.zeros((n_classes, n_terms))
    initial_params[:, 0] = np.log(priors)
    initial_params, history = warm_starts[0] if warm_starts else (initial_params, ())
    history = deque(history, _LBFGS_HISTORY_SIZE)
    solution, steps = yield from _minimize(
        objective, initial_params, history, precondition
    )
    warm_starts.append((solution, history))
    return QuadraticRegression((solution @ standardizer).tolist(), steps)


def _minimize(
    objective: Callable[..., Fit],
    params: np.ndarray,
    history: deque,
    precondition: Callable,
) -> Fit:
    """Run L-BFGS until both the last and the next predicted improvement are within tolerance."""
    improvement = np.inf
    loss, grad = yield from objective(params)
    for iteration in range(MAX_SOLVER_STEPS):
        step = -_lbfgs_direction(grad, history, precondition)
        if max(improvement, -np.vdot(grad, step)) <= SOLVER_TOLERANCE * loss / 10:
            return params, iteration
        while True:
            new_loss, new_grad = yield from objective(params + step)
            if new_loss <= loss + 1e-4 * np.vdot(grad, step):
                break
            step = step / 4
            if not -np.vdot(grad, step) > np.spacing(loss):
                return params, iteration
        if np.vdot(step, new_grad - grad) > 0:
            history.append((step, new_grad - grad))
        params = params + step
        improvement = loss - new_loss
        loss = new_loss
        grad = new_grad
    return params, MAX_SOLVER_STEPS


def _lbfgs_direction(
    grad: np.ndarray, history: deque, precondition: Callable
) -> np.ndarray:
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, grad) / np.vdot(step, grad_diff))
        grad = grad - alphas[-1] * grad_diff
    direction = precondition(grad)
    for step, grad_diff in history:
        direction += step * (
            alphas.pop() - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)
        )
    return direction


def _expand_quadratic_terms(inputs: np.ndarray) -> np.ndarray:
    linear = np.vstack((np.ones(inputs.shape[1]), inputs))
    terms = np.empty((len(linear) * (len(linear) + 1) // 2, linear.shape[1]))
    end = 0
    for i, feature in enumerate(linear):
        start, end = end, end + len(linear) - i
        np.multiply(feature, linear[i:], out=terms[start:end])
    return terms


def _iter_chunks(
    part: int, block: ExampleBlock
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the terms, labels and weights of a fit's rows in chunks that fit in the CPU cache."""
    used_indices = np.flatnonzero(block.weights[part])
    for start in range(0, len(used_indices), _CHUNK_ROWS):
        indices = used_indices[start : start + _CHUNK_ROWS]
        yield _expand_quadratic_terms(block.inputs.take(indices, axis=1)), block.labels[
            indices
        ], block.weights[part, indices]


def _compute_moments(
    part: int, n_terms: int, n_classes: int, block: ExampleBlock
) -> np.ndarray:
    class_counts = np.zeros(n_classes)
    gram_matrix = np.zeros((n_terms, n_terms))
    for terms, labels, weights in _iter_chunks(
        part, block._replace(inputs=np.float64(block.inputs))
    ):
        class_counts += np.bincount(labels, weights, n_classes)
        gram_matrix += terms * weights @ terms.T
    return np.append(class_counts, gram_matrix)


def _loss_and_gradient(
    part: int, coefficients: np.ndarray, block: ExampleBlock
) -> np.ndarray:
    loss, grad = 0.0, np.zeros_like(coefficients)
    for terms, labels, weights in _iter_chunks(part, block):
        margins = np.float32(coefficients) @ terms
        margins -= margins.max(axis=0)
        label_indices = np.intp(labels) * len(labels) + np.arange(len(labels))
        label_margins = margins.take(label_indices)
        errors = np.exp(margins, out=margins)
        exp_sums = errors.sum(axis=0)
        loss += (np.log(exp_sums, dtype=float) - label_margins) @ weights
        errors *= weights / exp_sums
        errors.put(label_indices, errors.take(label_indices) - weights)
        grad += errors @ terms.T
    return np.append(loss, grad)
