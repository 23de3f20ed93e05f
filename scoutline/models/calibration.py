"""Per-class probability calibration, fitted on held-out predictions.

Probabilities are aggregated into fixed log-odds bins, so the input to the isotonic regression stays
small regardless of row count, and applying the calibration takes one array lookup per class.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutline.functions.arrays import constant_array
from scoutline.operators.isotonic import isotonic_rates

NUM_BINS = 256
_LOG_ODDS_LIMIT = 8.0

# Add half a positive to the lowest bin and half a negative to the highest to avoid exactly 0 and 1.
_SMOOTHING = 0.5


def _bin_index(prob: Column) -> Column:
    log_odds = 2 * F.atanh(2 * prob - 1)
    position = (log_odds + _LOG_ODDS_LIMIT) * (NUM_BINS / (2 * _LOG_ODDS_LIMIT))
    return F.least(F.greatest(position, F.lit(0.0)), F.lit(NUM_BINS - 1.0)).cast("int")


def fit_calibration(holdout_df: DataFrame) -> list[list[float]]:
    """Fit one non-decreasing curve per class from ``prediction``, ``label`` and ``weight``."""
    counts_df = (
        holdout_df.selectExpr(
            "label", "weight", "posexplode(prediction) AS (class_index, chance)"
        )
        .groupBy("class_index", _bin_index(F.col("chance")).alias("bin"))
        .agg(F.expr("sum(if(label = class_index, weight, 0))"), F.sum("weight"))
    )
    return _fit_curves(np.array(sorted(counts_df.collect())))


def compute_bin_counts(
    probs: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Count weighted events and trials per class and bin from (rows, classes) probabilities."""
    indices = _flat_bin_indices(probs)
    size = NUM_BINS * probs.shape[1]
    events = np.bincount(
        indices[np.arange(len(labels)), labels.astype(int)], weights, size
    )
    return np.stack(
        (events, np.bincount(indices.ravel(), weights.repeat(probs.shape[1]), size))
    )


def fit_calibration_from_counts(counts: np.ndarray) -> list[list[float]]:
    """Like ``fit_calibration``, but from ``compute_bin_counts`` summed over all held-out rows."""
    indices = np.flatnonzero(counts[1])
    return _fit_curves(
        np.column_stack((*np.divmod(indices, NUM_BINS), *counts[:, indices]))
    )


def _flat_bin_indices(probs: np.ndarray) -> np.ndarray:
    """Return each probability's bin index, offset by ``NUM_BINS`` times its class index."""
    with np.errstate(divide="ignore"):
        log_odds = 2 * np.arctanh(2 * probs - 1)
    position = (log_odds + _LOG_ODDS_LIMIT) * (NUM_BINS / (2 * _LOG_ODDS_LIMIT))
    bins = np.fmin(np.maximum(position, 0), NUM_BINS - 1).astype(int)
    return bins + NUM_BINS * np.arange(probs.shape[1])


def _fit_curves(counts: np.ndarray) -> list[list[float]]:
    curves = []
    for class_index in np.unique(counts[:, 0]):
        _, bins, events, trials = counts[counts[:, 0] == class_index].T
        events[0] += _SMOOTHING
        trials[0] += _SMOOTHING
        trials[-1] += _SMOOTHING
        curve = np.interp(
            np.arange(NUM_BINS), bins, isotonic_rates(bins, events, trials)
        )
        curves.append(curve.tolist())
    return curves


def calibrate(probs: Column, curves: list[list[float]]) -> Column:
    """Map each probability through its class's curve. The results need not sum to one."""
    return F.zip_with(
        probs, constant_array(curves), lambda prob, curve: curve[_bin_index(prob)]
    )


def calibrate_batch(probs: np.ndarray, curves: list[list[float]]) -> np.ndarray:
    """Like ``calibrate``, but for a NumPy matrix with one column per class."""
    return np.take(curves, _flat_bin_indices(probs))
