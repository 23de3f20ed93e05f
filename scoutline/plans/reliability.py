"""Estimate the reliability of batter scores given their sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutline.functions.scale import INTERVAL_WIDTH
from scoutline.functions.statistics import correlation
from scoutline.operators.lookup import join_lookup
from scoutline.operators.ranking import with_rank
from scoutline.operators.reshape import to_long
from scoutline.plans.batters import filter_known_batters, aggregate_skill_scores
from scoutline.settings import SKILLS
from scoutline.sources.scratch import materialize

# Skills scored as a mean over pitches. Excludes preparedness, which is a standard deviation.
_MEAN_SKILLS = ("dec", "pow", "con")
_MOMENT_AGGREGATES = {"n_scores": "count", "observed": "avg", "variance": "var_pop"}


def shrink_by_sample_size(scored: DataFrame) -> DataFrame:
    """Shrink batter scores towards the league mean using empirical Bayes.

    Returns one row per batter and skill with at least one score. A one-way ANOVA splits each
    skill's variance into talent and pitch-level noise. ``reliability``, talent's share of the
    variance of the sample mean, weights the observed mean in ``estimate`` and its 95% interval.
    """
    columns_by_skill = {
        s: {name: f"{s}_{name}" for name in _MOMENT_AGGREGATES} for s in _MEAN_SKILLS
    }
    moments = (
        F.expr(f"{aggregate}({skill}_score) AS {columns_by_skill[skill][name]}")
        for skill in _MEAN_SKILLS
        for name, aggregate in _MOMENT_AGGREGATES.items()
    )
    wide = filter_known_batters(scored).groupBy("batter").agg(*moments)
    batter_stats = materialize(
        to_long(wide, ["batter"], "metric", columns_by_skill).where("n_scores > 0"),
        "means",
    )

    estimate = F.expr("league_mean + reliability * (observed - league_mean)")
    margin = F.expr("sqrt(talent * (1 - reliability))") * (INTERVAL_WIDTH / 2)
    return (
        join_lookup(
            batter_stats, _estimate_variance_components(batter_stats), ["metric"]
        )
        .withColumn(
            "reliability", F.expr("try_divide(talent, talent + noise / n_scores)")
        )
        .select(
            *("batter", "metric", "n_scores", "observed", "reliability"),
            estimate.alias("estimate"),
            (estimate - margin).alias("ci_lower"),
            (estimate + margin).alias("ci_upper"),
        )
    )


def _estimate_variance_components(batter_stats: DataFrame) -> DataFrame:
    sums = batter_stats.groupBy("metric").agg(
        F.expr("count(*) AS batters"),
        F.expr("sum(n_scores) AS scores"),
        F.expr("sum(n_scores * observed) / sum(n_scores) AS league_mean"),
        F.expr("sum(n_scores * variance) AS within"),
        F.expr("sum(n_scores * observed * observed) AS squares"),
        F.expr("sum(power(n_scores, 2)) / sum(n_scores) AS typical_scores"),
    )
    excess_sum_squares = (
        "squares - scores * league_mean * league_mean - (batters - 1) * noise"
    )
    return (
        sums.selectExpr("*", "try_divide(within, scores - batters) AS noise")
        .selectExpr(
            "*", f"try_divide({excess_sum_squares}, scores - typical_scores) AS talent"
        )
        .selectExpr(
            "metric", "league_mean", "noise", "if(talent < 0, 0, talent) AS talent"
        )
    )


def compute_split_half_reliability(
    scored: DataFrame, pitch_thresholds: Sequence[int]
) -> DataFrame:
    """Correlate odd- and even-game season scores for each skill and minimum pitch threshold.

    ``reliability`` applies the Spearman-Brown correction to estimate full-season reliability.
    It requires at least three batter-seasons and a positive correlation.
    """
    game_keys = ["batter", "season", "game_pk"]
    score_cols = [f"{skill}_score" for skill in _MEAN_SKILLS]
    pitches = scored.dropna(subset=game_keys).select(
        *game_keys, "game_date", "launch_speed", *score_cols
    )
    pitches = materialize(pitches, "scores")
    games = pitches.groupBy(*game_keys).agg(F.min("game_date").alias("first_day"))
    ranked_games = with_rank(games, ["first_day", "game_pk"], ["batter", "season"])
    split_pitches = join_lookup(
        pitches, ranked_games.selectExpr(*game_keys, "place % 2 AS half"), game_keys
    )

    halves = {"odd": 1, "even": 0}
    batter_seasons = (
        aggregate_skill_scores(split_pitches, ["season", "half"])
        .groupBy("season", "batter")
        .agg(
            F.sum("n_pitches").alias("n_pitches"),
            *(
                F.expr(
                    f"max({skill}_score) FILTER (WHERE half = {half}) AS {skill}_{parity}"
                )
                for skill in SKILLS
                for parity, half in halves.items()
            ),
        )
    )

    def correlate_halves(skill: str, min_pitches: int) -> Column:
        odd, even = (
            F.when(F.col("n_pitches") >= min_pitches, F.col(f"{skill}_{parity}"))
            for parity in halves
        )
        return F.struct(
            F.lit(skill).alias("metric"),
            F.lit(min_pitches).alias("min_pitches"),
            F.count(odd + even).alias("n_pairs"),
            F.when(F.count(odd + even) >= 3, correlation(odd, even)).alias(
                "correlation"
            ),
        )

    correlation_structs = F.array(
        *(
            correlate_halves(skill, min_pitches)
            for skill in SKILLS
            for min_pitches in pitch_thresholds
        )
    )
    spearman_brown = F.expr(
        "if(correlation > 0, 2 * correlation / (1 + correlation), NULL)"
    )
    correlations = batter_seasons.agg(correlation_structs.alias("figures")).select(
        F.inline("figures")
    )
    return correlations.withColumn("reliability", spearman_brown)
