"""Exact percentiles per group, without collecting a group's values in a single task.

Spark's built-in ``percentile`` buffers all values of a group in one task's memory. This module
first counts each distinct value, then partitions the counts into narrow value bins. A running
total over each group's bins finds the few that contain a target rank, and only those are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoutline.functions.statistics import sd_from_sums

# Bins are a quarter of a unit wide near 0 and widen with the value, which bounds their number.
_BIN_EXPR = (
    "coalesce(floor(signum(value) * log1p(least(abs(value), 1e300) / 64) * 256), 0)"
)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    percentiles: Sequence[int],
    spread_col: str | None = None,
    copies: str = "1",
) -> DataFrame:
    """Compute linearly interpolated percentiles of each column, with one row per non-empty group.

    Null values and rows with a null key are skipped. For a column ``x`` and the integer
    percentiles ``(90, 95)``, the result has ``x_p90``, ``x_p95`` and ``x_max``.

    The result also describes the upper tail, the values at or above the first requested
    percentile: ``x_top_from`` is their minimum and ``x_top_n`` their count. Filter on ``x_top_from``
    to select them; unlike the interpolated percentile it has no rounding error. If ``spread_col``
    is set, ``x_top_sd`` is the sample standard deviation of that column over the upper tail.
    For pre-aggregated input, set ``copies`` to the column that holds the row counts.
    """
    series_keys = [*keys, "series"]
    sum_exprs = {"n": "sum(copies)"}
    if spread_col:
        sum_exprs |= {
            "m": "sum(if(measured IS NULL, 0, copies))",
            "s1": "coalesce(sum(copies * measured), 0)",
            "s2": "coalesce(sum(copies * measured * measured), 0)",
        }

    value_counts = (
        df.where(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        .selectExpr(
            *keys,
            f"{copies} AS copies",
            f"double({spread_col or 'NULL'}) AS measured",
            f"posexplode(array({', '.join(columns)})) AS (series, value)",
        )
        .where("value IS NOT NULL")
        .groupBy(*series_keys, "value")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in sum_exprs.items()))
        .selectExpr("*", f"{_BIN_EXPR} AS bin")
        .repartition(*series_keys, "bin")
    )
    candidates = value_counts.join(
        _find_bins_with_ranks(value_counts, series_keys, list(sum_exprs), percentiles),
        [*series_keys, "bin"],
    )

    bin_window = Window.partitionBy(*series_keys, "bin").orderBy(F.desc("value"))
    running_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rank_values = candidates.withColumns(
        {
            f"top_{name}": F.col(f"above_{name}") + F.sum(name).over(running_window)
            for name in sum_exprs
        }
    ).where(_contains_any_rank(percentiles))

    aggregates = _percentile_aggregates(percentiles, with_spread=bool(spread_col))
    series_stats = (
        rank_values.repartition(*keys).groupBy(*series_keys).agg(*aggregates.values())
    )
    return series_stats.groupBy(*keys).agg(
        *(
            F.expr(f"max({stat}) FILTER (WHERE series = {index}) AS {column}_{stat}")
            for index, column in enumerate(columns)
            for stat in aggregates
        )
    )


def _find_bins_with_ranks(
    value_counts: DataFrame,
    series_keys: list[str],
    sum_cols: list[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Return the bins that contain a target rank, with cumulative totals over all higher bins."""
    bins = value_counts.groupBy(*series_keys, "bin").agg(
        F.max("value").alias("highest"), *(F.sum(name).alias(name) for name in sum_cols)
    )
    series_window = Window.partitionBy(*series_keys).orderBy(F.desc("highest"))
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        f"above_{name}": F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
        for name in sum_cols
    }
    totals |= {
        "total": F.sum("n").over(full_window),
        "maximum": F.max("highest").over(full_window),
    }
    return (
        bins.withColumns(totals)
        .selectExpr("*", "above_n + n AS top_n")
        .where(_contains_any_rank(percentiles))
        .select(*series_keys, "bin", *totals)
    )


def _bounding_ranks(percentile: int) -> tuple[str, str]:
    """Build SQL for the 0-based ranks around a percentile. Integer math avoids off-by-one errors."""
    return (
        f"({percentile} * (total - 1)) DIV 100",
        f"({percentile} * (total - 1) + 99) DIV 100",
    )


def _contains_rank(rank: str) -> str:
    """Build SQL testing if a row of ``n`` values, with ``top_n`` at or above it, covers ``rank``."""
    return f"({rank}) - (total - top_n) BETWEEN 0 AND n - 1"


def _contains_any_rank(percentiles: Sequence[int]) -> str:
    return " OR ".join(
        _contains_rank(rank)
        for percentile in percentiles
        for rank in _bounding_ranks(percentile)
    )


def _value_at_rank(rank: str, column: str) -> str:
    return f"max({column}) FILTER (WHERE {_contains_rank(rank)})"


def _percentile_aggregates(
    percentiles: Sequence[int], with_spread: bool
) -> dict[str, Column]:
    """Build the aggregates that compute the final statistics from the values at the target ranks."""
    aggregates = {}
    for percentile in percentiles:
        lower, upper = (
            _value_at_rank(rank, "value") for rank in _bounding_ranks(percentile)
        )
        fraction = f"({percentile} * (max(total) - 1)) % 100 / 100D"
        aggregates[f"p{percentile}"] = F.expr(
            f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * ({fraction}))"
        )
    tail_rank = _bounding_ranks(percentiles[0])[1]
    aggregates["max"] = F.max("maximum")
    aggregates["top_from"] = F.expr(_value_at_rank(tail_rank, "value"))
    aggregates["top_n"] = F.expr(_value_at_rank(tail_rank, "top_n"))
    if with_spread:
        tail_sums = (
            F.expr(_value_at_rank(tail_rank, f"top_{name}"))
            for name in ("m", "s1", "s2")
        )
        aggregates["top_sd"] = sd_from_sums(*tail_sums)
    return {name: expr.alias(name) for name, expr in aggregates.items()}
