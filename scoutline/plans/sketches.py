"""Approximate aggregations using bounded-size sketches, built per partition and then merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoutline.plans.batters import filter_tracked_contact

# Rank errors of 0.1% and about 0.3%, and a relative standard error of 0.6% for distinct counts.
_PERCENTILE_ACCURACY = 1000
_QUANTILE_SKETCH_SIZE = 1000
_DISTINCT_SKETCH_BITS = 15


def estimate_top_exit_velocities(pitches: DataFrame) -> DataFrame:
    """Estimate p90 and p95 exit velocity per batter, along with the exact count and maximum."""
    percentiles = F.percentile_approx("launch_speed", [0.9, 0.95], _PERCENTILE_ACCURACY)
    return (
        filter_tracked_contact(pitches)
        .groupBy("batter")
        .agg(
            F.count("*").alias("n_tracked"),
            percentiles[0].alias("ev90"),
            percentiles[1].alias("ev95"),
            F.max("launch_speed").alias("max_ev"),
        )
    )


def build_season_sketches(pitches: DataFrame) -> DataFrame:
    """Build one KLL quantile sketch of exit velocity per batter and season."""
    return (
        filter_tracked_contact(pitches)
        .where("season IS NOT NULL")
        .groupBy("batter", "season")
        .agg(
            F.count("*").alias("n_tracked"),
            F.kll_sketch_agg_double("launch_speed", _QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
    )


def estimate_career_percentiles(sketches: DataFrame) -> DataFrame:
    """Estimate career-to-date p95 exit velocity per batter and season by merging sketches."""
    career_window = Window.partitionBy("batter").orderBy("season")
    career_sketch = F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).over(
        career_window
    )
    return sketches.select(
        "batter",
        "season",
        F.sum("n_tracked").over(career_window).alias("n_tracked"),
        F.kll_sketch_get_quantile_double(career_sketch, F.lit(0.95)).alias("ev95"),
    )


def estimate_coverage(pitches: DataFrame) -> DataFrame:
    """Estimate distinct batters and games per season and park, with season totals by HLL union."""
    id_cols = {"n_batters": "batter", "n_games": "game_pk"}
    park_sketches = (
        pitches.where("season IS NOT NULL")
        .groupBy("season", "home_team")
        .agg(
            F.count("*").alias("n_pitches"),
            *(
                F.hll_sketch_agg(key, _DISTINCT_SKETCH_BITS).alias(key)
                for key in id_cols.values()
            ),
        )
    )
    grouped = park_sketches.groupingSets(
        [["season", "home_team"], ["season"]], "season", "home_team"
    )
    return grouped.agg(
        (F.grouping("home_team") == 1).alias("is_total"),
        F.sum("n_pitches").alias("n_pitches"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(key)).alias(name)
            for name, key in id_cols.items()
        ),
    ).select("season", "is_total", "home_team", "n_pitches", *id_cols)
