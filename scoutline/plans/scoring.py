"""Score the batter's performance on each pitch relative to a league-average hitter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutline.models.pitch_models import PitchModels
from scoutline.operators.cohorts import with_z_scores
from scoutline.operators.reshape import repartition_if_small
from scoutline.plans.prepare import ANALYSIS_COLUMNS, LABEL_COLUMNS
from scoutline.plans.run_values import LEAGUE_VALUES, with_league_values
from scoutline.session import numeric_batch_config
from scoutline.sources.scratch import materialize

# League bat speed distribution in mph, used to project power scores to bat speeds.
BAT_SPEED_MEAN = 72.0
BAT_SPEED_SD = 6.5

# Swing valuation methods: probability-weighted over batted-ball classes, or most likely class only.
SWING_VALUES = {"expected": "swing_rv", "likeliest": "top_class_rv"}

# League values required for decision scoring and batter aggregation, respectively.
TAKE_VALUES = ("ball_rv", "strike_rv")
BATTER_VALUES = ("xrv", *TAKE_VALUES)

DECISION_COLUMNS = (
    "p_swing",
    "p_strike",
    "p_ball",
    "swing_rv",
    *TAKE_VALUES,
    "x_pitch_score",
    "take_score",
    "dec_score",
)


def with_take_probabilities(predictions: DataFrame) -> DataFrame:
    """Split the take probability into ``p_strike`` and ``p_ball``."""
    p_take = 1 - F.col("p_swing")
    p_strike = F.col("p_called") * p_take
    return predictions.withColumns({"p_strike": p_strike, "p_ball": p_take - p_strike})


def with_decision_scores(pitches: DataFrame) -> DataFrame:
    """Add ``dec_score``: the expected run value of the swing or take minus that of the pitch.

    Using expected values makes the score independent of luck after the decision.
    """
    weighted_take_value = F.expr("strike_rv * p_strike + ball_rv * p_ball")
    p_take = F.expr("p_strike + p_ball")
    value_exprs = {
        "x_pitch_score": F.expr("swing_rv * p_swing") + weighted_take_value,
        "take_score": F.when(p_take > 0, weighted_take_value / p_take).otherwise(0.0),
    }
    score = F.expr("if(decision = 1, swing_rv, take_score) - x_pitch_score")
    return (
        with_take_probabilities(pitches)
        .withColumns(value_exprs)
        .withColumn("dec_score", score)
    )


def with_power_and_contact(predictions: DataFrame) -> DataFrame:
    """Add residuals for exit velocity (``pow_score``, mph) and contact on swings (``con_score``)."""
    return predictions.withColumns(
        {
            "pow_score": F.expr("launch_speed - xev"),
            "xcon": F.col("p_contact"),
            "con_score": F.expr("if(decision = 1, contact - p_contact, NULL)"),
        }
    )


def projected_bat_speed(power_z: Column) -> Column:
    """Convert a power z-score to bat speed using the league mean and standard deviation."""
    return BAT_SPEED_MEAN + BAT_SPEED_SD * power_z


def with_bat_speed(scored: DataFrame) -> DataFrame:
    """Add projected ``bat_speed`` from power z-scores computed over all input pitches."""
    standardised = with_z_scores(scored, {"bat_speed": "pow_score"})
    return standardised.withColumn("bat_speed", projected_bat_speed(F.col("bat_speed")))


def score_pitches(
    labelled: DataFrame,
    models: PitchModels,
    league_values: Sequence[str] = LEAGUE_VALUES,
    group_cols: Sequence[str] = (),
    swing_value: str = "expected",
) -> DataFrame:
    """Add model predictions, league values, and the decision, power and contact scores.

    ``league_values`` must include both ``TAKE_VALUES``. Downstream steps read the result several
    times, so tree model predictions are materialized, while cheap cell lookups are recomputed.
    """
    if models.is_costly:
        model_input = labelled.selectExpr(
            *dict.fromkeys((*group_cols, *ANALYSIS_COLUMNS, *LABEL_COLUMNS))
        )
        with numeric_batch_config(labelled.sparkSession):
            predictions = materialize(
                models.predict(repartition_if_small(model_input)), "predictions"
            )
        enriched = with_league_values(predictions, league_values, group_cols)
    else:
        enriched = models.predict(
            with_league_values(labelled, league_values, group_cols)
        )
    enriched = enriched.withColumn("swing_rv", F.col(SWING_VALUES[swing_value]))
    return with_power_and_contact(with_decision_scores(enriched))
