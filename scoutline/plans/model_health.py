"""Evaluate saved cell models against observed outcomes and recalibrate them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoutline.functions.statistics import log_loss
from scoutline.models.pitch_models import CELL_KEYS, with_cell_values, with_zones
from scoutline.models.specs import CONTACT, EXIT_VELOCITY, OUTCOME, STRIKE, SWING
from scoutline.operators.isotonic import with_isotonic_fit
from scoutline.operators.lookup import join_null_safe
from scoutline.operators.reshape import to_long

# Predicted probability column for each binary classifier.
_PROBABILITY_COLUMNS = {SWING: "p_swing", STRIKE: "p_called", CONTACT: "p_contact"}


def compute_model_losses(
    labelled: DataFrame, cells: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each model's mean loss per group over its eligible pitches that match a cell."""

    def true_class_probability(probability_col: str, target_col: str) -> Column:
        return F.expr(f"if({target_col} = 1, {probability_col}, 1 - {probability_col})")

    losses = {
        **{
            s: log_loss(true_class_probability(p, s.target))
            for s, p in _PROBABILITY_COLUMNS.items()
        },
        OUTCOME: log_loss(F.try_element_at("outcomes", "bb_barrels")),
        EXIT_VELOCITY: F.expr("(launch_speed - xev) * (launch_speed - xev)"),
    }
    cell_lookup = cells.withColumn("outcomes", F.map_from_entries("outcomes"))
    pitch_losses = (
        with_cell_values(labelled, cell_lookup)
        .where("p_swing IS NOT NULL")
        .select(
            *group_cols,
            *(F.when(F.expr(s.rows), loss).alias(s.name) for s, loss in losses.items()),
        )
    )
    model_names = [spec.name for spec in losses]
    loss_stats = pitch_losses.groupBy(*group_cols).agg(
        *(F.expr(f"count({name}) AS {name}_n") for name in model_names),
        *(F.expr(f"avg({name}) AS {name}_loss") for name in model_names),
    )
    columns_by_model = {
        name: {"n_pitches": f"{name}_n", "loss": f"{name}_loss"} for name in model_names
    }
    return to_long(loss_stats, group_cols, "model_name", columns_by_model).where(
        "n_pitches > 0"
    )


def recalibrate_probabilities(labelled: DataFrame, cells: DataFrame) -> DataFrame:
    """Calibrate each binary classifier's probabilities to observed rates by isotonic regression.

    Pitches are pre-aggregated by cell, so each fit has at most one row per cell.
    """
    counts = (
        with_zones(labelled)
        .groupBy(*CELL_KEYS, "decision", "contact", "cstrike")
        .count()
    )
    columns_by_model = {
        spec.name: {
            "score": probability_col,
            "event": spec.target,
            "applies": spec.rows,
        }
        for spec, probability_col in _PROBABILITY_COLUMNS.items()
    }
    matched_counts = join_null_safe(counts, cells, CELL_KEYS, "inner")
    score_counts = (
        to_long(matched_counts, ["count"], "model_name", columns_by_model)
        .where("applies")
        .groupBy("model_name", "score")
        .agg(
            F.expr("sum(count) AS n_pitches"), F.expr("sum(count * event) AS n_events")
        )
    )
    fitted = with_isotonic_fit(
        score_counts, ["model_name"], "score", "n_events", "n_pitches", "calibrated"
    )
    return fitted.selectExpr(
        "model_name",
        "score",
        "n_pitches",
        "n_events / n_pitches AS observed_rate",
        "calibrated",
    )


def recalibrate_outcomes(labelled: DataFrame, cells: DataFrame) -> DataFrame:
    """Calibrate class probabilities to observed rates, then normalize to sum to one per cell."""
    contact = with_zones(labelled.where(OUTCOME.rows))
    class_counts = contact.groupBy(*CELL_KEYS, "bb_barrels").agg(
        F.count("*").alias("n_events")
    )
    cell_counts = class_counts.groupBy(*CELL_KEYS).agg(
        F.sum("n_events").alias("n_pitches")
    )

    class_probabilities = join_null_safe(cell_counts, cells, CELL_KEYS, "inner").select(
        *CELL_KEYS, "n_pitches", F.inline("outcomes")
    )
    joined = join_null_safe(
        class_probabilities, class_counts, [*CELL_KEYS, "bb_barrels"], "left"
    )
    fitted = with_isotonic_fit(
        joined.fillna({"n_events": 0}),
        ["bb_barrels"],
        "p",
        "n_events",
        "n_pitches",
        "fitted",
    )
    cell_window = Window.partitionBy(*CELL_KEYS)
    normalized = F.coalesce(
        F.try_divide("fitted", F.sum("fitted").over(cell_window)),
        1 / F.count("*").over(cell_window),
    )
    return fitted.select(
        *CELL_KEYS, "bb_barrels", "p", "fitted", normalized.alias("calibrated")
    )
