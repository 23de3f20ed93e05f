"""Statistical expressions that return null when undefined, avoiding errors and numerical noise."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative tolerance below which dispersion is treated as floating-point error on constant values.
_VARIANCE_TOLERANCE = 1e-13

# Probability floor for log loss, so that a single bad prediction cannot make it infinite.
MIN_PROBABILITY = 1e-6


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def z_score(value: Column, mean: Column, sd: Column) -> Column:
    """Return the z-score, or null if the standard deviation is null or 0."""
    return F.try_divide(value - mean, sd)


def row_mean(columns: Sequence[str]) -> Column:
    """Return the row-wise mean of the given columns, ignoring nulls."""
    total = reduce(add, (F.coalesce(name, F.lit(0.0)) for name in columns))
    count = reduce(add, (F.isnotnull(name).cast("int") for name in columns))
    return F.try_divide(total, count)


def log_loss(probability: Column) -> Column:
    """Compute log loss from the true label's predicted probability, treating null as 0."""
    return -F.log(F.greatest(probability, F.lit(MIN_PROBABILITY)))


def sd_from_sums(count: Column, total: Column, sum_sq: Column) -> Column:
    """Compute the sample standard deviation from a mergeable count, sum and sum of squares."""
    sum_sq_dev = sum_sq - F.try_divide(total * total, count)
    denoised = F.when(sum_sq_dev > sum_sq * _VARIANCE_TOLERANCE, sum_sq_dev).otherwise(
        0.0
    )
    return F.when(count > 1, F.sqrt(denoised / (count - 1)))


def sample_sd(value: Column) -> Column:
    """Compute a group's sample standard deviation; exactly 0 if all values are equal."""
    sd = F.stddev_samp(value)
    return F.when(sd <= F.abs(F.avg(value)) * _VARIANCE_TOLERANCE, 0.0).otherwise(sd)


def _paired_sd(value: Column, other: Column) -> Column:
    return sample_sd(F.when(other.isNotNull(), value))


def correlation(x: Column, y: Column) -> Column:
    """Compute a group's Pearson correlation over complete pairs; null if x or y is constant."""
    return F.try_divide(F.covar_samp(x, y), _paired_sd(x, y) * _paired_sd(y, x))


def slope(x: Column, y: Column) -> Column:
    """Compute a group's least-squares slope of y on x; null if x is constant."""
    return F.try_divide(F.covar_samp(x, y), _paired_sd(x, y) ** 2)
