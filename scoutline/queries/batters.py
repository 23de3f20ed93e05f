"""Batter-level queries for metrics, grades and uncertainty estimates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from scoutline.jobs import regrading
from scoutline.jobs.grading import GradingRun, backfill_seasons
from scoutline.jobs.refresh import refresh_grades
from scoutline.operators.ranking import with_rank
from scoutline.plans import batters, grades, reliability, uncertainty, validation
from scoutline.plans.scoring import BATTER_VALUES
from scoutline.queries.common import (
    LATEST_RUN,
    LATEST_SEASON,
    run_grading_on_tables,
    load_labelled_pitches,
    load_power_and_contact_scores,
    load_saved_models,
    load_scored_pitches,
)
from scoutline.queries.feed import create_store
from scoutline.settings import LEAGUE_PRIORS, MIN_QUALIFYING_PITCHES, Prior
from scoutline.sources.downloads import extract_download_records
from scoutline.sources.scratch import materialize, scratch_path
from scoutline.sources.tables import read_table


def _load_batter_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = batters.summarize_batters(
        load_scored_pitches(spark, data_dir, BATTER_VALUES)
    )
    return batters.filter_known_batters(summary).selectExpr(
        "batter", "n_pitches", *batters.METRICS
    )


def _load_skill_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        batters.aggregate_skill_scores(load_scored_pitches(spark, data_dir)), "batters"
    )


def bat_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each batter's projected bat speed: mean, upper tail and upper-tail variability."""
    return batters.compute_bat_speed_profiles(
        load_power_and_contact_scores(spark, data_dir)
    )


def preparedness_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute power score variability on each batter's hardest contact (lower is better)."""
    scored_pitches = load_power_and_contact_scores(spark, data_dir)
    batter_ids = (
        batters.filter_known_batters(load_labelled_pitches(spark, data_dir))
        .select("batter")
        .distinct()
    )
    return batter_ids.join(
        batters.compute_upper_tail_stats(scored_pitches, ["launch_speed"]),
        "batter",
        "left",
    ).selectExpr(
        "batter", "ev90", "coalesce(launch_speed_top_n, 0) AS n_top", "prep_score"
    )


def batter_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's nine metrics and their rank by swing decision score."""
    return with_rank(
        _load_batter_metrics(spark, data_dir), batters.decision_score_order()
    )


def batter_power_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize power above expectation for batters with enough tracked contact."""
    return batters.compute_power_statistics(
        load_power_and_contact_scores(spark, data_dir)
    )


def decisions_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate runs gained or lost on swing decisions, per batter and ball-strike count."""
    return batters.aggregate_decisions_by_count(load_scored_pitches(spark, data_dir))


def season_to_date_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's season-to-date power and contact scores at every month end."""
    return batters.aggregate_season_to_date(
        load_power_and_contact_scores(spark, data_dir)
    )


def qualifier_moments(
    spark: SparkSession, data_dir: str, min_pitches: int = MIN_QUALIFYING_PITCHES
) -> DataFrame:
    """Compute each metric's 20-80 baseline: its mean and standard deviation among qualifiers."""
    return grades.scale_anchors(_load_batter_metrics(spark, data_dir), min_pitches)


def qualified_grades(
    spark: SparkSession,
    data_dir: str,
    min_pitches: int = MIN_QUALIFYING_PITCHES,
    sprint_year: int = LATEST_SEASON,
) -> DataFrame:
    """Compute every batter's eight grades over all dates, relative to qualified batters."""
    sprint_times = read_table(spark, data_dir, "sprint_times")
    batter_stats = grades.with_sprint_speed(
        _load_batter_metrics(spark, data_dir), sprint_times, sprint_year
    )
    return grades.with_qualified_grades(batter_stats, min_pitches).selectExpr(
        *grades.SCALE_COLUMNS
    )


def metric_scale_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade the four skills on the 20-80 scale, relative to all batters."""
    return uncertainty.grades_by_skill(_load_skill_scores(spark, data_dir))


def exit_velocity_grades(
    spark: SparkSession, data_dir: str, min_pitches: int = MIN_QUALIFYING_PITCHES
) -> DataFrame:
    """Grade each batter's exit velocity on the 20-80 scale. No model is required."""
    batter_stats = batters.aggregate_exit_velocity(
        load_labelled_pitches(spark, data_dir)
    )
    return grades.with_exit_velocity_grade(batter_stats, min_pitches)


def speed_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed grades per season, imputing missing sprint times with the season mean."""
    batter_seasons = grades.season_batters(load_labelled_pitches(spark, data_dir))
    return grades.season_speed_grades(
        batter_seasons, read_table(spark, data_dir, "sprint_times")
    )


def batter_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each batter's display name and external ID."""
    batter_ids = (
        batters.filter_known_batters(load_labelled_pitches(spark, data_dir))
        .select("batter")
        .distinct()
    )
    return grades.with_identity(batter_ids, read_table(spark, data_dir, "players"))


def credible_intervals(
    spark: SparkSession, data_dir: str, priors: Mapping[str, Prior] = LEAGUE_PRIORS
) -> DataFrame:
    """Shrink each batter's four skills towards the league mean, with 95% credible intervals."""
    return uncertainty.intervals_by_skill(_load_skill_scores(spark, data_dir), priors)


def sample_size_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink three skills towards the league mean, with more shrinkage for smaller samples."""
    return reliability.shrink_by_sample_size(load_scored_pitches(spark, data_dir))


def league_posteriors(
    spark: SparkSession, data_dir: str, priors: Mapping[str, Prior] = LEAGUE_PRIORS
) -> DataFrame:
    """Estimate the league mean and spread of talent per skill, for comparison with the priors."""
    batter_stats = batters.aggregate_skill_scores(load_scored_pitches(spark, data_dir))
    return uncertainty.league_estimates(batter_stats, priors)


def true_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each batter's power ceiling under a heavy-tailed league model."""
    power_means = materialize(
        batters.compute_power_means(load_power_and_contact_scores(spark, data_dir)),
        "power",
    )
    return uncertainty.with_true_power(power_means, "mean_pow").select(
        "batter", "mean_pow", "true_power"
    )


def skill_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate metrics among qualified batters; values near 0 indicate distinct skills."""
    qualified_batters = batters.aggregate_skill_scores(
        load_scored_pitches(spark, data_dir)
    ).where(grades.is_qualified())
    metrics = ("con_score", "dec_score", "ev95", "pow_score", "prep_score")
    return validation.compute_metric_correlations(qualified_batters, metrics)


def split_half_reliability(
    spark: SparkSession,
    data_dir: str,
    pitch_thresholds: Sequence[int] = (1, 250, 500, MIN_QUALIFYING_PITCHES, 2000),
) -> DataFrame:
    """Compute each score's odd/even game reliability to validate the qualifying threshold."""
    return reliability.compute_split_half_reliability(
        load_scored_pitches(spark, data_dir), pitch_thresholds
    )


def midseason_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoff: tuple[int, int] = (6, 30),
    pa_threshold: float = MIN_QUALIFYING_PITCHES / 4,
) -> DataFrame:
    """Compare first-half skills and first-half results as predictors of second-half production."""
    inputs = load_labelled_pitches(spark, data_dir), load_saved_models(spark, data_dir)
    return validation.backtest(*inputs, cutoff, pa_threshold)


def park_power_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each park's tracking bias by comparing the same batters' power at other parks."""
    return validation.estimate_park_effects(
        load_power_and_contact_scores(spark, data_dir)
    )


def swing_value_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare decision grades with swings valued by expected value or by most likely outcome.

    The most likely class is nearly always a foul, so the second method gives almost all swings
    the same value. The difference between the grades is the contribution of distinguishing good
    pitches to hit from bad ones.
    """
    return validation.decision_grades_by_swing_value(
        load_scored_pitches(spark, data_dir)
    )


def grade_batters(
    spark: SparkSession, data_dir: str, run: GradingRun = LATEST_RUN
) -> DataFrame:
    """Run the full grading job and return batter names, grades, intervals and power ceilings."""
    results_dir = scratch_path(spark, "results")
    return run_grading_on_tables(
        spark, data_dir, load_saved_models(spark, data_dir), results_dir, run=run
    )


def grade_every_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the eight grades for all seasons, each relative to its own league baseline."""
    return backfill_seasons(
        read_table(spark, data_dir, "pitches"),
        load_saved_models(spark, data_dir),
        read_table(spark, data_dir, "sprint_times"),
        scratch_path(spark, "results"),
    )


def refresh_season_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and grade all seasons, then refresh the grades with downloads and revisions."""
    pitches, downloads, revisions, sprint_times = (
        read_table(spark, data_dir, name)
        for name in ("pitches", "pitch_files", "pitch_revisions", "sprint_times")
    )
    store = create_store(spark, pitches)
    grading_args = (
        load_saved_models(spark, data_dir),
        sprint_times,
        scratch_path(spark, "results"),
    )
    backfill_seasons(store.pitches(), *grading_args)
    return refresh_grades(
        store, extract_download_records(downloads), revisions, *grading_args
    )


def regrade_after_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store exit velocity grades, apply revisions, and return the before and after values."""
    pitches = read_table(spark, data_dir, "pitches")
    revisions = read_table(spark, data_dir, "pitch_revisions")
    path = scratch_path(spark, "exit-velocity-grades")

    def select_with_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.selectExpr(
            "batter",
            f"n_pitches AS n_pitches_{suffix}",
            f"ev95 AS ev95_{suffix}",
            f"ev95_grade AS grade_{suffix}",
        )

    before_df = select_with_suffix(
        regrading.store_exit_velocity_grades(pitches, path), "before"
    )
    after_df = select_with_suffix(
        regrading.update_exit_velocity_grades(pitches, revisions, path), "after"
    )
    joined_df = before_df.join(after_df, "batter", "full").fillna(
        0, ["n_pitches_before", "n_pitches_after"]
    )
    comparison_cols = (
        f"{c}_{suffix}"
        for c in ("n_pitches", "ev95", "grade")
        for suffix in ("before", "after")
    )
    return joined_df.select("batter", *comparison_cols)
