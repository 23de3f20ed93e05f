"""Queries that filter and label pitches and compute run values by pitch result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scoutline.models.specs import PITCH_MODELS
from scoutline.plans import prepare, run_values
from scoutline.queries.common import load_dated_pitches, load_labelled_pitches
from scoutline.settings import GAME_TYPES, PLAYOFF_GAME_TYPES, TRAINING_PERIOD, Period
from scoutline.sources.csv_files import publish_csv, read_published_csv
from scoutline.sources.layout import class_values_path
from scoutline.sources.scratch import scratch_path
from scoutline.sources.tables import read_table


def extract_date_range(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-12-31",
    end: str = "2018-01-01",
    game_types: Sequence[str] = PLAYOFF_GAME_TYPES,
) -> DataFrame:
    """Return the analysis columns filtered by game type and date range (bounds in either order)."""
    pitches = read_table(spark, data_dir, "pitches")
    filtered = prepare.select_pitches(pitches, Period.between(start, end), game_types)
    return filtered.selectExpr(*prepare.ANALYSIS_COLUMNS)


def label_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels for every stored pitch, regardless of game type."""
    labelled = prepare.with_labels(read_table(spark, data_dir, "pitches"))
    return labelled.selectExpr("pitch_id", *prepare.LABEL_COLUMNS)


def prepare_pitches(
    spark: SparkSession,
    data_dir: str,
    period: Period = TRAINING_PERIOD,
    game_types: Sequence[str] = GAME_TYPES,
) -> DataFrame:
    """Return labelled training pitches with the period's run values, masking rare classes."""
    return prepare.prepare(read_table(spark, data_dir, "pitches"), period, game_types)


def model_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training features and target for each of the five pitch models."""
    return prepare.stack_training_sets(prepare_pitches(spark, data_dir), PITCH_MODELS)


def run_value_by_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the league-average run value by pitch result."""
    return run_values.compute_average_run_value(
        load_labelled_pitches(spark, data_dir), ["pitch_result"], "xrv"
    )


def run_value_by_count_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the league-average run value by count and pitch result."""
    labelled = load_labelled_pitches(spark, data_dir)
    return run_values.compute_average_run_value(labelled, ["count_result"], "crv").drop(
        "n_valued"
    )


def ball_strike_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the run values of a ball and a called strike in each count."""
    return run_values.compute_take_values(load_labelled_pitches(spark, data_dir))


def outcome_run_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training period's run values by batted-ball class to CSV and read them back."""
    path = class_values_path(scratch_path(spark, "models"))
    labelled = load_labelled_pitches(spark, data_dir, TRAINING_PERIOD)
    publish_csv(run_values.compute_class_run_values(labelled), path)
    return read_published_csv(spark, path)


def batted_ball_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pitches by season and batted-ball class, flagging classes too rare to train on."""
    return run_values.count_classes(load_dated_pitches(spark, data_dir), ["season"])


def batter_run_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected and actual run value per pitch by batter and season."""
    return run_values.compute_expected_run_values(
        load_dated_pitches(spark, data_dir), ["season"]
    )
