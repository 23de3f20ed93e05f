"""Deterministic random numbers derived from a seed and a row key.

Unlike ``rand``, the results are stable across repartitioning and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Coefficients of Acklam's rational approximation of the normal quantile function, highest power
# first, for the centre and for the tails. Its relative error is below 1.2e-9.
_CENTRE_NUMERATOR = (
    -3.969683028665376e01,
    2.209460984245205e02,
    -2.759285104469687e02,
    1.383577518672690e02,
    -3.066479806614716e01,
    2.506628277459239e00,
)
_CENTRE_DENOMINATOR = (
    -5.447609879822406e01,
    1.615858368580409e02,
    -1.556989798598866e02,
    6.680131188771972e01,
    -1.328068155288572e01,
    1.0,
)
_TAIL_NUMERATOR = (
    -7.784894002430293e-03,
    -3.223964580411365e-01,
    -2.400758277161838e00,
    -2.549732539343734e00,
    4.374664141464968e00,
    2.938163982698783e00,
)
_TAIL_DENOMINATOR = (
    7.784695709041462e-03,
    3.224671290700398e-01,
    2.445134137142996e00,
    3.754408661907416e00,
    1.0,
)
_TAIL_PROBABILITY = 0.02425

_SERIES_TERMS = 50


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform value in the open interval (0, 1) from the top 52 bits of a hash."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12) + 0.5) * 2.0**-52


def normal_cdf(z: Column) -> Column:
    """Compute the standard normal CDF, to full precision for ``abs(z)`` up to 4.5.

    Spark has no error function, so this sums the Taylor series given by Marsaglia (2004).
    """
    odd_numbers = F.sequence(F.lit(2 * _SERIES_TERMS + 1), F.lit(3), F.lit(-2))
    series = F.aggregate(odd_numbers, F.lit(1.0), lambda acc, k: 1 + acc * z * z / k)
    return 0.5 + z * series * F.exp(-z * z / 2) / math.sqrt(2 * math.pi)


def _polynomial_ratio(
    numerator: Sequence[float], denominator: Sequence[float], x: str
) -> str:
    numerator_sql, denominator_sql = (
        reduce(
            lambda acc, term: f"({acc} * {x} + {term})",
            (f"{c!r}D" for c in coefficients),
        )
        for coefficients in (numerator, denominator)
    )
    return f"{numerator_sql} / {denominator_sql}"


def to_normal_quantiles(df: DataFrame, probability_cols: Sequence[str]) -> DataFrame:
    """Replace each probability column with its standard normal quantile (inverse CDF).

    The polynomial variable is stored in a separate non-nullable column. This keeps the generated
    code small enough for the JVM to compile, which makes it many times faster.
    """
    temp_cols, quantiles = {}, {}
    for p in probability_cols:
        x = f"_{p}_x"
        offset = f"({p} - 0.5D)"
        tail_prob = f"least({p}, 1 - {p})"
        in_tail = f"{tail_prob} < {_TAIL_PROBABILITY}D"
        centre = _polynomial_ratio(_CENTRE_NUMERATOR, _CENTRE_DENOMINATOR, x)
        tail = _polynomial_ratio(_TAIL_NUMERATOR, _TAIL_DENOMINATOR, x)
        x_expr = f"if({in_tail}, sqrt(-2 * ln({tail_prob})), {offset} * {offset})"
        temp_cols[x] = F.expr(f"coalesce({x_expr}, 0)")
        quantiles[p] = F.expr(
            f"if({in_tail}, -signum{offset} * {tail}, {offset} * {centre})"
        )
    return df.withColumns(temp_cols).withColumns(quantiles).drop(*temp_cols)
