"""Pitch-level queries for saved model predictions and batter scores relative to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoutline.jobs.grading import GradingRun, score_period
from scoutline.plans import model_health, scoring
from scoutline.plans.batters import flag_hardest_contact
from scoutline.queries.common import (
    LATEST_RUN,
    load_dated_pitches,
    load_labelled_pitches,
    load_power_and_contact_scores,
    load_saved_models,
    load_scored_pitches,
)
from scoutline.sources.scratch import scratch_path
from scoutline.sources.tables import read_table


def pitch_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model predictions for an average hitter on each pitch."""
    predictions = scoring.with_take_probabilities(
        load_power_and_contact_scores(spark, data_dir)
    )
    return predictions.select(
        "pitch_id", "batter", "p_swing", "p_strike", "p_ball", "xcon", "xev"
    )


def swing_run_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pitch's expected swing run value and the value of its most likely outcome."""
    predictions = load_saved_models(spark, data_dir).predict(
        load_labelled_pitches(spark, data_dir)
    )
    return predictions.select("pitch_id", "swing_rv", "top_class", "top_class_rv")


def decision_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run value of each swing/take decision relative to an average hitter."""
    scored = load_scored_pitches(spark, data_dir)
    return scored.select("pitch_id", "batter", "decision", *scoring.DECISION_COLUMNS)


def power_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batted ball's exit velocity above expected and its estimated bat speed."""
    scored = scoring.with_bat_speed(load_power_and_contact_scores(spark, data_dir))
    return scored.select(
        "pitch_id", "batter", "launch_speed", "xev", "pow_score", "bat_speed"
    )


def contact_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each swing's contact result against an average hitter's contact probability."""
    scored = load_power_and_contact_scores(spark, data_dir)
    return scored.select(
        "pitch_id", "batter", "decision", "contact", "xcon", "con_score"
    )


def top_decile_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the batter's exit velocity percentiles to each pitch and flag their top decile."""
    pitches = load_labelled_pitches(spark, data_dir)
    return flag_hardest_contact(pitches.select("pitch_id", "batter", "launch_speed"))


def score_season_pitches(
    spark: SparkSession, data_dir: str, run: GradingRun = LATEST_RUN
) -> DataFrame:
    """Write and return all scored pitches for a grading period."""
    pitches = read_table(spark, data_dir, "pitches")
    return score_period(
        pitches, load_saved_models(spark, data_dir), scratch_path(spark, "results"), run
    )


def saved_model_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's loss by season. A rising loss signals a need to retrain."""
    cells = read_table(spark, data_dir, "model_cells")
    return model_health.compute_model_losses(
        load_dated_pitches(spark, data_dir), cells, ["season"]
    )


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the three saved binary classifiers with isotonic regression."""
    cells = read_table(spark, data_dir, "model_cells")
    return model_health.recalibrate_probabilities(
        load_labelled_pitches(spark, data_dir), cells
    )


def calibrate_outcome_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the saved batted-ball class probabilities in each cell."""
    cells = read_table(spark, data_dir, "model_cells")
    return model_health.recalibrate_outcomes(
        load_labelled_pitches(spark, data_dir), cells
    )
