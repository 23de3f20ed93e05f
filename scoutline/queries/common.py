"""Input loaders and helpers shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoutline.jobs.grading import GradingRun, grade_period
from scoutline.models.fitted import FittedModel
from scoutline.models.pitch_models import PitchModels, load_pitch_models
from scoutline.plans.prepare import select_and_label
from scoutline.plans.run_values import compute_class_run_values
from scoutline.plans.scoring import TAKE_VALUES, score_pitches, with_power_and_contact
from scoutline.settings import GRADING_PERIOD, TRAINING_PERIOD, Period
from scoutline.sources.layout import season_suffix
from scoutline.sources.tables import read_table, table_path

LATEST_SEASON = GRADING_PERIOD.end.year
LATEST_RUN = GradingRun(season_suffix(LATEST_SEASON), GRADING_PERIOD, LATEST_SEASON)


def load_labelled_pitches(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Load and label pitches from regular-season and postseason games."""
    return select_and_label(read_table(spark, data_dir, "pitches"), period)


def load_dated_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows from ``load_labelled_pitches`` with a non-null season."""
    return load_labelled_pitches(spark, data_dir).where("season IS NOT NULL")


def load_saved_models(spark: SparkSession, data_dir: str) -> PitchModels:
    """Load the saved cell models, with swing run values from training-period batted balls."""
    class_run_values = compute_class_run_values(
        load_labelled_pitches(spark, data_dir, TRAINING_PERIOD)
    )
    return load_pitch_models(
        spark, table_path(data_dir, "model_cells"), class_run_values
    )


def load_power_and_contact_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pitches with power and contact scores, which depend only on the pitch and its cell."""
    models = load_pitch_models(spark, table_path(data_dir, "model_cells"))
    return with_power_and_contact(
        models.predict(load_labelled_pitches(spark, data_dir))
    )


def load_scored_pitches(
    spark: SparkSession, data_dir: str, league_values: tuple[str, ...] = TAKE_VALUES
) -> DataFrame:
    """Load pitches and compute all scores against a single league baseline across seasons."""
    labelled_pitches = load_labelled_pitches(spark, data_dir)
    return score_pitches(
        labelled_pitches, load_saved_models(spark, data_dir), league_values
    )


def run_grading_on_tables(
    spark: SparkSession,
    data_dir: str,
    models: PitchModels,
    results_dir: str,
    overall_model: FittedModel | None = None,
    run: GradingRun = LATEST_RUN,
) -> DataFrame:
    """Run the grading job on the input tables in ``data_dir``."""
    pitches, sprint_times, players = (
        read_table(spark, data_dir, name)
        for name in ("pitches", "sprint_times", "players")
    )
    return grade_period(
        pitches, models, sprint_times, players, results_dir, run, overall_model
    )
