"""Sketch-based approximate queries, for when an exact result does not justify the shuffle cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoutline.jobs.sketches import sketch_table, store_season_sketches
from scoutline.plans import sketches
from scoutline.plans.prepare import select_pitches
from scoutline.sources.scratch import scratch_path
from scoutline.sources.tables import read_table


def approx_exit_velocity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each batter's upper exit velocity percentiles in bounded memory."""
    pitches = select_pitches(read_table(spark, data_dir, "pitches"))
    return sketches.estimate_top_exit_velocities(pitches)


def approx_career_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches per batter and season, then estimate career-to-date percentiles from them."""
    path = scratch_path(spark, "sketches")
    store_season_sketches(read_table(spark, data_dir, "pitches"), path)
    return sketches.estimate_career_percentiles(sketch_table(spark, path).read())


def approx_batter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct batter and game counts per park and season, to size a grading run."""
    return sketches.estimate_coverage(
        select_pitches(read_table(spark, data_dir, "pitches"))
    )
