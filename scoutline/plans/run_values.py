"""Compute average run values for pitch results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoutline.operators.lookup import join_lookup
from scoutline.settings import MIN_CLASS_PITCHES

_BALL_VALUE_EXPR = "if(description = 'ball', delta_run_exp, NULL)"
_STRIKE_VALUE_EXPR = "if(description = 'called_strike', delta_run_exp, NULL)"

# Maps each league average to its (grouping column, expression to average).
_AVERAGE_SPECS = {
    "xrv": ("pitch_result", "delta_run_exp"),
    "crv": ("count_result", "delta_run_exp"),
    "ball_rv": ("count_state", _BALL_VALUE_EXPR),
    "strike_rv": ("count_state", _STRIKE_VALUE_EXPR),
}
LEAGUE_VALUES = (*_AVERAGE_SPECS, "class_pitches")


def compute_average_run_value(
    labelled: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Compute ``n_pitches``, the non-null count ``n_valued`` and the mean run value per group."""
    return labelled.groupBy(*group_cols).agg(
        F.count("*").alias("n_pitches"),
        F.count("delta_run_exp").alias("n_valued"),
        F.avg("delta_run_exp").alias(output_col),
    )


def compute_class_run_values(labelled: DataFrame) -> DataFrame:
    """Compute the mean run value on contact per batted-ball class; fouls use the empty class."""
    contact = labelled.where("contact = 1")
    return compute_average_run_value(contact, ["bb_barrels"], "run_value").drop(
        "n_valued"
    )


def compute_take_values(labelled: DataFrame) -> DataFrame:
    """Compute the mean run values of ``ball`` and ``called_strike`` pitches in each count."""
    return labelled.groupBy("count_state").agg(
        F.expr("count_if(description = 'ball') AS n_balls"),
        F.expr("count_if(description = 'called_strike') AS n_called"),
        F.expr(f"avg({_BALL_VALUE_EXPR}) AS ball_rv"),
        F.expr(f"avg({_STRIKE_VALUE_EXPR}) AS strike_rv"),
    )


def with_league_values(
    labelled: DataFrame,
    stat_names: Sequence[str] = LEAGUE_VALUES,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the requested league statistics, computed over all rows or per ``group_cols`` group.

    Available statistics are the mean run value by result (``xrv``), by count and result (``crv``)
    and of balls and strikes by count, plus the pitches per batted-ball class (``class_pitches``).

    A single pass pre-aggregates by label combination, so the window functions run over that
    small aggregate rather than individual pitches.
    """
    average_specs = {
        name: _AVERAGE_SPECS[name] for name in stat_names if name != "class_pitches"
    }
    agg_exprs: list[Column] = []
    stat_exprs: dict[str, Column] = {}
    label_cols = {label_col for label_col, _ in average_specs.values()}
    for name, (label_col, value_expr) in average_specs.items():
        label_window = Window.partitionBy(*group_cols, label_col)
        agg_exprs += [
            F.expr(f"sum({value_expr}) AS {name}_sum"),
            F.expr(f"count({value_expr}) AS {name}_n"),
        ]
        stat_exprs[name] = F.try_divide(
            F.sum(f"{name}_sum").over(label_window),
            F.sum(f"{name}_n").over(label_window),
        )
    if "class_pitches" in stat_names:
        label_cols.add("bb_barrels")
        agg_exprs.append(F.count("*").alias("n"))
        stat_exprs["class_pitches"] = F.sum("n").over(
            Window.partitionBy(*group_cols, "bb_barrels")
        )

    join_keys = [*group_cols, *sorted(label_cols)]
    lookup = (
        labelled.groupBy(*join_keys)
        .agg(*agg_exprs)
        .withColumns(stat_exprs)
        .select(*join_keys, *stat_exprs)
    )
    return join_lookup(labelled, lookup, join_keys)


def _null_if_rare(count_col: str) -> Column:
    return F.when(F.col(count_col) >= MIN_CLASS_PITCHES, F.col("bb_barrels"))


def mask_rare_classes(pitches: DataFrame) -> DataFrame:
    """Set ``bb_barrels`` to null where ``class_pitches`` is below the minimum for training."""
    return pitches.withColumn("bb_barrels", _null_if_rare("class_pitches"))


def count_classes(labelled: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each class's pitch count, share of its group and label after rare-class masking."""
    counts = labelled.groupBy(*group_cols, "bb_barrels").agg(
        F.count("*").alias("n_pitches")
    )
    share = F.col("n_pitches") / F.sum("n_pitches").over(
        Window.partitionBy(*group_cols)
    )
    return counts.withColumns(
        {"share": share, "masked_class": _null_if_rare("n_pitches")}
    )


def compute_expected_run_values(
    labelled: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each batter's mean expected (league-average) and actual run values."""
    return (
        with_league_values(labelled, ("xrv", "crv"), group_cols)
        .where("batter IS NOT NULL")
        .groupBy(*group_cols, "batter")
        .agg(
            F.count("*").alias("n_pitches"),
            F.avg("xrv").alias("xrv"),
            F.avg("crv").alias("crv"),
            F.avg("delta_run_exp").alias("actual_rv"),
        )
    )
