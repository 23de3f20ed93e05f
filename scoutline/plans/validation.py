"""Grade validation: predictive power, year-to-year stability and correlation between metrics."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoutline.functions.statistics import correlation, slope
from scoutline.models.pitch_models import PitchModels
from scoutline.operators.cohorts import with_scale_grades
from scoutline.operators.lookup import join_lookup
from scoutline.operators.reshape import to_long
from scoutline.plans.batters import (
    filter_known_batters,
    aggregate_skill_scores,
    materialize_scores,
    filter_tracked_contact,
)
from scoutline.plans.grades import is_qualified
from scoutline.plans.reports import ALL_GRADES
from scoutline.plans.scoring import (
    BATTER_VALUES,
    SWING_VALUES,
    score_pitches,
    with_decision_scores,
)
from scoutline.settings import OVERALL_TARGET, MIN_QUALIFYING_PITCHES, SKILLS
from scoutline.sources.scratch import materialize


def compute_target_correlations(
    grades: DataFrame, target: str = OVERALL_TARGET
) -> DataFrame:
    """Compute the correlation and regression slope of the target on each grade, per season."""
    variants = {
        metric: {"grade": grade_col} for metric, grade_col in ALL_GRADES.items()
    }
    grade, outcome = F.col("grade"), F.col(target)
    return (
        to_long(grades, ["season", target], "metric", variants)
        .groupBy("season", "metric")
        .agg(
            F.count("grade").alias("n_batters"),
            correlation(grade, outcome).alias("correlation"),
            slope(grade, outcome).alias("slope"),
        )
    )


def compute_year_to_year_correlations(grades: DataFrame) -> DataFrame:
    """Correlate batters' grades with their next-season grades, per season and metric."""
    next_season_grades = grades.selectExpr(
        "batter",
        "season - 1 AS season",
        *(f"{g} AS next_{g}" for g in ALL_GRADES.values()),
    )
    variants = {m: {"earlier": g, "later": f"next_{g}"} for m, g in ALL_GRADES.items()}
    current_grade = F.col("earlier")
    next_grade = F.col("later")
    return (
        to_long(
            grades.join(next_season_grades, ["batter", "season"]),
            ["season"],
            "metric",
            variants,
        )
        .groupBy("season", "metric")
        .agg(
            F.count(next_grade - current_grade).alias("n_batters"),
            correlation(current_grade, next_grade).alias("correlation"),
            F.avg(F.abs(next_grade - current_grade)).alias("mean_abs_change"),
        )
    )


def backtest(
    labelled_pitches: DataFrame,
    models: PitchModels,
    cutoff: tuple[int, int],
    pa_threshold: float,
) -> DataFrame:
    """Compare each batter's first-half skills and results with their second-half wOBA.

    The first half runs through ``cutoff`` (month, day) and is scored against its own league
    averages. ``correlation`` is computed per season and predictor, over batters with more than
    ``pa_threshold`` second-half plate appearances.
    """
    group_cols = ["season"]
    keys = ["season", "batter"]
    dated_pitches = labelled_pitches.where("season IS NOT NULL")
    is_first_half = F.array(F.month("game_date"), F.day("game_date")) <= F.lit(
        list(cutoff)
    )
    scores = materialize_scores(
        score_pitches(
            dated_pitches.where(is_first_half), models, BATTER_VALUES, group_cols
        ),
        group_cols,
    )

    def sum_if(expr: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.expr(expr)))

    xwoba_expr = "coalesce(estimated_woba_using_speedangle, woba_value)"
    woba_splits = (
        dated_pitches.where("woba_value IS NOT NULL AND woba_denom > 0")
        .groupBy(*keys)
        .agg(
            (
                sum_if("woba_value", is_first_half)
                / sum_if("woba_denom", is_first_half)
            ).alias("woba"),
            (
                sum_if(xwoba_expr, is_first_half) / sum_if("woba_denom", is_first_half)
            ).alias("xwoba"),
            sum_if("woba_denom", ~is_first_half).alias("late_pa"),
            (
                sum_if("woba_value", ~is_first_half)
                / sum_if("woba_denom", ~is_first_half)
            ).alias("late_woba"),
        )
    )
    batter_stats = materialize(
        aggregate_skill_scores(scores, group_cols, ["xrv"]).join(
            woba_splits, keys, "left"
        ),
        "halves",
    )

    predictors = (
        *(f"{skill}_score" for skill in SKILLS),
        "ev95",
        "xrv",
        "woba",
        "xwoba",
    )
    second_half_cols = {name: name for name in ("late_pa", "late_woba")}
    long_df = to_long(
        batter_stats,
        keys,
        "predictor",
        {p: {"early_value": p, **second_half_cols} for p in predictors},
    )
    qualified_value = F.when(F.col("late_pa") > pa_threshold, F.col("early_value"))
    correlations = long_df.groupBy("season", "predictor").agg(
        F.count(qualified_value).alias("n_batters"),
        F.when(
            F.count(qualified_value) >= 3,
            correlation(qualified_value, F.col("late_woba")),
        ).alias("correlation"),
    )
    return join_lookup(long_df, correlations, ["season", "predictor"])


def decision_grades_by_swing_value(
    valued_pitches: DataFrame, min_pitches: int = MIN_QUALIFYING_PITCHES
) -> DataFrame:
    """Compute each batter's decision grade under both swing valuation methods in a single pass."""
    df = valued_pitches.withColumns(
        {f"{method}_rv": F.col(name) for method, name in SWING_VALUES.items()}
    )
    for method in SWING_VALUES:
        scored_pitches = with_decision_scores(
            df.withColumn("swing_rv", F.col(f"{method}_rv"))
        )
        df = scored_pitches.withColumnRenamed("dec_score", f"{method}_score")
    grade_to_score = {f"{method}_grade": f"{method}_score" for method in SWING_VALUES}
    batter_stats = (
        filter_known_batters(df)
        .groupBy("batter")
        .agg(
            F.count("*").alias("n_pitches"),
            *(F.avg(s).alias(s) for s in grade_to_score.values()),
        )
    )
    return with_scale_grades(
        materialize(batter_stats, "batters"),
        grade_to_score,
        among=is_qualified(min_pitches),
    )


def estimate_park_effects(scored_pitches: DataFrame) -> DataFrame:
    """Estimate each park's power score bias in mph relative to other parks, per season.

    Within-batter differences prevent a strong home team from being mistaken for tracking
    system bias. Each batter's difference is weighted by its precision.
    """
    valid_pitches = filter_tracked_contact(scored_pitches).dropna(
        subset=["season", "home_team", "pow_score"]
    )
    batter_park_totals = valid_pitches.groupBy("season", "batter", "home_team").agg(
        F.count("*").alias("n"), F.sum("pow_score").alias("total")
    )
    batter_season_window = Window.partitionBy("season", "batter")
    other_park_cols = {
        f"other_{c}": F.sum(c).over(batter_season_window) - F.col(c)
        for c in ("n", "total")
    }
    return (
        batter_park_totals.withColumns(other_park_cols)
        .where("other_n > 0")
        .withColumn("weight", F.expr("1 / (1 / n + 1 / other_n)"))
        .groupBy("season", "home_team")
        .agg(
            F.count("*").alias("n_batters"),
            F.sum("n").alias("n_scores"),
            F.expr(
                "sum(weight * (total / n - other_total / other_n)) / sum(weight) AS pow_bias"
            ),
        )
    )


def compute_metric_correlations(
    batter_stats: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Compute pairwise metric correlations across batters in a single aggregation."""
    pairs = (
        F.struct(
            F.lit(metric_a).alias("measure_a"),
            F.lit(metric_b).alias("measure_b"),
            F.regr_count(metric_a, metric_b).alias("n_batters"),
            correlation(F.col(metric_a), F.col(metric_b)).alias("correlation"),
        )
        for metric_a, metric_b in combinations(metrics, 2)
    )
    return batter_stats.agg(F.array(*pairs).alias("pairs")).select(F.inline("pairs"))
