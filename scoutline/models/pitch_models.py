"""Saved model sets that predict how an average hitter would perform against a pitch.

Both implementations add the same columns to labelled pitches:

- ``p_swing``, ``p_called``, ``p_contact``: the probability of a swing, of a called strike given a
  take, and of contact given a swing;
- ``xev``: the expected exit velocity, for pitches with a measured exit velocity;
- ``swing_rv``: the run value of contact, weighted by the probability of each batted-ball class;
- ``top_class`` and ``top_class_rv``: the most likely class and its run value.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.functions.arrays import constant_array, dot, index_of_max
from scoutline.functions.statistics import clamp
from scoutline.models.fitted import FittedModel
from scoutline.models.learners import apply_batch_udf
from scoutline.models.specs import (
    CONTACT,
    EXIT_VELOCITY,
    OUTCOME,
    PITCH_MODELS,
    STRIKE,
    SWING,
)
from scoutline.operators.fingerprints import compute_fingerprint
from scoutline.operators.lookup import join_lookup
from scoutline.session import run_concurrently
from scoutline.sources import files, versions
from scoutline.sources.csv_files import read_published_csv
from scoutline.sources.layout import class_values_path, model_path
from scoutline.sources.schemas import TABLE_SCHEMAS, to_ddl
from scoutline.sources.tables import read_parquet

CELL_KEYS = ("zone_x", "zone_z", "balls", "strikes")
_CELL_VALUES = ("p_swing", "p_called", "p_contact", "ev_base", "ev_slope")

_PROBABILITY_SPECS = {"p_swing": SWING, "p_called": STRIKE, "p_contact": CONTACT}
_PREDICTION_TYPES = {
    **dict.fromkeys((*_PROBABILITY_SPECS, "xev", "swing_rv"), "double"),
    "_likeliest": "int",
}

MAX_EXIT_VELOCITY = 120.0


def clip_exit_velocity(prediction: Column) -> Column:
    """Clip a predicted exit velocity to 0-120 mph, or return null if ``launch_speed`` is null."""
    return F.when(
        F.col("launch_speed").isNotNull(), clamp(prediction, 0.0, MAX_EXIT_VELOCITY)
    )


def with_zones(pitches: DataFrame) -> DataFrame:
    """Bin each pitch's plate location into half-foot zones. The outer zones are unbounded."""
    return pitches.withColumns(
        {
            "zone_x": F.floor(clamp(2 * F.col("plate_x"), -4, 3)).cast("int"),
            "zone_z": F.floor(clamp(2 * F.col("plate_z"), 0, 9)).cast("int"),
        }
    )


def _cell_join_key() -> Column:
    """Pack the four cell keys, including nulls, into one long, which joins several times faster.

    Returns -1, which matches no cell, if the absolute value of any key exceeds 16,000.
    """
    encoded_keys = (
        f"CASE WHEN {key} IS NULL THEN 0 WHEN {key} BETWEEN -16000 AND 16000"
        f" THEN ({key} + 16001) * {32768**position}L END"
        for position, key in enumerate(CELL_KEYS)
    )
    return F.expr(f"coalesce({' + '.join(encoded_keys)}, -1)")


def with_cell_values(pitches: DataFrame, cells: DataFrame) -> DataFrame:
    """Join each pitch to its cell and add ``xev``. Unmatched pitches get nulls."""
    linear_ev = F.col("ev_base") + F.col("ev_slope") * F.abs(
        F.coalesce("launch_angle", F.lit(0.0))
    )
    range_error = F.raise_error("A model cell has a zone or count beyond 16,000")
    keyed_cells = cells.withColumn(
        "_cell", F.coalesce(F.nullif(_cell_join_key(), F.lit(-1)), range_error)
    )
    keyed_pitches = with_zones(pitches).withColumn("_cell", _cell_join_key())
    joined = join_lookup(keyed_pitches, keyed_cells.drop(*CELL_KEYS), ["_cell"])
    return joined.withColumn("xev", clip_exit_velocity(linear_ev)).drop("_cell")


@dataclass(frozen=True)
class CellModels:
    """Models stored as a lookup table with one row per plate zone and count.

    Swing run values require ``class_values``, which maps each ``bb_barrels`` to its ``run_value``.
    """

    cells: DataFrame
    class_values: DataFrame | None = None

    is_costly: ClassVar[bool] = False

    def predict(self, pitches: DataFrame) -> DataFrame:
        """Add the prediction columns to each pitch. Supports streaming DataFrames."""
        if self.class_values is None:
            return with_cell_values(
                pitches, self.cells.select(*CELL_KEYS, *_CELL_VALUES)
            )
        return with_cell_values(pitches, self._valued_cells())

    def identity(self) -> list[str]:
        """Fingerprint the model tables. Mean run values are cast to float to ignore rounding noise."""
        tables = [self.cells]
        if self.class_values is not None:
            tables.append(
                self.class_values.selectExpr("bb_barrels", "float(run_value) AS value")
            )
        return [compute_fingerprint(table) for table in tables]

    def _valued_cells(self) -> DataFrame:
        """Compute swing run values per cell to avoid joining the outcomes array to every pitch."""
        outcomes = self.cells.select(
            *CELL_KEYS, *_CELL_VALUES, F.inline_outer("outcomes")
        )
        top_outcome = F.min(F.struct(-F.col("p"), "bb_barrels", "run_value"))
        return (
            outcomes.join(self.class_values, "bb_barrels", "left")
            .groupBy(*CELL_KEYS, *_CELL_VALUES)
            .agg(
                F.expr("coalesce(sum(p * run_value), 0) AS swing_rv"),
                top_outcome["bb_barrels"].alias("top_class"),
                top_outcome["run_value"].alias("top_class_rv"),
            )
        )


@dataclass(frozen=True)
class TrainedModels:
    """The five tree models, with the run values of the outcome model's classes."""

    models: Mapping[str, FittedModel]
    class_values: Mapping[str, float | None]
    folders: list[str]

    is_costly: ClassVar[bool] = True

    @classmethod
    def load(cls, spark: SparkSession, models_dir: str) -> TrainedModels:
        """Load the latest version of each model, or raise an error naming the missing model."""
        latest_versions = {
            name: versions.require_latest(
                spark, model_path(models_dir, name), f"{name} model"
            )
            for name in (spec.name for spec in PITCH_MODELS)
        }
        models = dict(
            zip(
                latest_versions,
                run_concurrently(spark, FittedModel.read, latest_versions.values()),
            )
        )
        values_df = read_published_csv(
            spark, class_values_path(latest_versions[OUTCOME.name].folder)
        )
        known_classes_df = values_df.where(
            F.col("bb_barrels").isin(models[OUTCOME.name].target.classes)
        )
        class_values = dict(
            known_classes_df.select("bb_barrels", "run_value").collect()
        )
        return cls(
            models,
            class_values,
            [version.folder for version in latest_versions.values()],
        )

    def identity(self) -> list[str]:
        """Return the version folders that identify the loaded models."""
        return self.folders

    def predict(self, pitches: DataFrame) -> DataFrame:
        """Add the prediction columns to each pitch, including pitches with missing features."""
        supports_batches = all(model.takes_batches for model in self.models.values())
        predictions = (
            self._predict_at_once(pitches)
            if supports_batches
            else self._predict_in_turn(pitches)
        )
        output_columns = {
            "xev": clip_exit_velocity(F.col("xev")),
            "top_class": F.get(self.models[OUTCOME.name].class_names(), "_likeliest"),
            "top_class_rv": F.get(
                F.lit(self._run_values()).cast("array<double>"), "_likeliest"
            ),
        }
        return predictions.withColumns(output_columns).drop("_likeliest")

    def _run_values(self) -> list[float | None]:
        return [
            self.class_values.get(name)
            for name in self.models[OUTCOME.name].target.classes
        ]

    def _predict_in_turn(self, pitches: DataFrame) -> DataFrame:
        for output_col, spec in _PROBABILITY_SPECS.items():
            pitches = self.models[spec.name].predict_yes(pitches, output_col)
        pitches = self.models[EXIT_VELOCITY.name].predict(pitches, "xev")
        pitches = self.models[OUTCOME.name].predict(pitches, "_outcomes")
        probabilities = F.col("_outcomes")
        run_values = [value or 0.0 for value in self._run_values()]
        scored = pitches.withColumn(
            "swing_rv", dot(probabilities, constant_array(run_values))
        )
        return scored.withColumn("_likeliest", index_of_max(probabilities)).drop(
            "_outcomes"
        )

    def _predict_at_once(self, pitches: DataFrame) -> DataFrame:
        """Run all models in one UDF, serializing features once and returning no probability arrays."""

        def predict_batch(batch: Mapping[str, pa.Array]) -> pa.Array:
            outcome_probs = self.models[OUTCOME.name].of_batch(batch)
            columns = (
                *(
                    self.models[spec.name].yes_of_batch(batch)
                    for spec in _PROBABILITY_SPECS.values()
                ),
                self.models[EXIT_VELOCITY.name].of_batch(batch),
                sum(
                    probs * (value or 0.0)
                    for probs, value in zip(outcome_probs.T, self._run_values())
                ),
                outcome_probs.argmax(axis=1).astype("int32"),
            )
            return pa.StructArray.from_arrays(columns, list(_PREDICTION_TYPES))

        features = sorted(
            {name for model in self.models.values() for name in model.features}
        )
        predictions = pitches.withColumn(
            "_all", apply_batch_udf(features, predict_batch, to_ddl(_PREDICTION_TYPES))
        )
        return predictions.withColumns(
            {name: F.col("_all")[name] for name in _PREDICTION_TYPES}
        ).drop("_all")


PitchModels = CellModels | TrainedModels


def load_pitch_models(
    spark: SparkSession, path: str, class_values: DataFrame | None = None
) -> PitchModels:
    """Load a Parquet table of cells, or a folder of trained models with their own class values."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No pitch models found at {path}")
    if files.has_files(spark, path, ".parquet"):
        return CellModels(
            read_parquet(spark, path, TABLE_SCHEMAS["model_cells"]), class_values
        )
    return TrainedModels.load(spark, path)
