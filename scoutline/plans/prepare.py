"""Filter and label the input pitches for a pipeline run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutline.functions import labels
from scoutline.models.specs import ModelSpec
from scoutline.operators.reshape import to_long
from scoutline.plans.run_values import mask_rare_classes, with_league_values
from scoutline.settings import GAME_TYPES, Period
from scoutline.sources.schemas import FEED_SCHEMA

ANALYSIS_COLUMNS = tuple(
    name
    for name in FEED_SCHEMA
    if name not in ("game_type", "bb_type", "launch_speed_angle")
)
LABEL_COLUMNS = (
    "decision",
    "contact",
    "cstrike",
    "count_state",
    "bb_barrels",
    "pitch_result",
    "count_result",
)
PREPARED_COLUMNS = (*ANALYSIS_COLUMNS, *LABEL_COLUMNS, "xrv", "crv")


def select_pitches(
    pitches: DataFrame,
    period: Period | None = None,
    game_types: Sequence[str] = GAME_TYPES,
) -> DataFrame:
    """Filter pitches by game type and period. Null dates are kept only if no period is given."""
    condition = F.col("game_type").isin(*game_types)
    if period:
        condition &= F.col("game_date").between(
            period.start.isoformat(), period.end.isoformat()
        )
        if "season" in pitches.columns:
            # Implied by the dates, but partition pruning needs a filter on the partition column.
            condition &= F.col("season").between(period.start.year, period.end.year)
    return pitches.where(condition)


def with_labels(pitches: DataFrame) -> DataFrame:
    """Add the label columns. This is stateless, so it also works on streaming DataFrames."""
    description = F.col("description")
    count_state = labels.count_label(F.col("balls"), F.col("strikes"))
    ball_class = labels.batted_ball_class(F.col("bb_type"), F.col("launch_speed_angle"))
    result = labels.pitch_result(description, ball_class)
    return pitches.withColumns(
        {
            "decision": labels.swing_flag(description),
            "contact": labels.contact_flag(description),
            "cstrike": labels.called_strike_flag(description),
            "count_state": count_state,
            "bb_barrels": ball_class,
            "pitch_result": result,
            "count_result": F.concat(count_state, result),
        }
    )


def select_and_label(
    pitches: DataFrame,
    period: Period | None = None,
    game_types: Sequence[str] = GAME_TYPES,
) -> DataFrame:
    """Filter pitches by game type and period, then add the label columns."""
    return with_labels(select_pitches(pitches, period, game_types))


def prepare(
    pitches: DataFrame, period: Period | None, game_types: Sequence[str] = GAME_TYPES
) -> DataFrame:
    """Filter and label pitches, add run values and mask rare batted-ball classes."""
    labelled = select_and_label(pitches, period, game_types)
    enriched = with_league_values(labelled, ("xrv", "crv", "class_pitches"))
    return mask_rare_classes(enriched).selectExpr(*PREPARED_COLUMNS)


def stack_training_sets(prepared: DataFrame, specs: Sequence[ModelSpec]) -> DataFrame:
    """Build all training sets in a single pass, with one row per model and eligible pitch."""
    dtypes = dict(prepared.dtypes)
    features = list(dict.fromkeys(name for spec in specs for name in spec.features))

    def build_column_exprs(spec: ModelSpec) -> dict[str, str]:
        is_string_target = dtypes[spec.target] == "string"
        value_expr, class_expr = (
            ("NULL", spec.target) if is_string_target else (spec.target, "NULL")
        )
        return {
            **{
                f: f if f in spec.features else f"CAST(NULL AS {dtypes[f]})"
                for f in features
            },
            "target_value": f"double({value_expr})",
            "target_class": f"string({class_expr})",
            "is_used": spec.condition,
        }

    columns_by_model = {spec.name: build_column_exprs(spec) for spec in specs}
    stacked = to_long(prepared, ["pitch_id"], "model_name", columns_by_model).where(
        "is_used"
    )
    return stacked.select(
        "model_name", "pitch_id", *features, "target_value", "target_class"
    )
