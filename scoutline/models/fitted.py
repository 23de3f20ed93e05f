"""A fitted model and the metadata needed for inference and persistence."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutline.models.calibration import calibrate, calibrate_batch
from scoutline.models.learners import (
    ArrayPredictor,
    Predictor,
    Target,
    to_arrow_predictions,
    centre_features,
    feature_shares,
    apply_batch_udf,
    with_raw_prediction,
)
from scoutline.sources.versions import Version

_PREDICTOR_TYPES = {cls.__name__: cls for cls in get_args(Predictor)}


@dataclass(frozen=True)
class FittedModel:
    """A predictor with its feature list, its target and, for a classifier, its calibration."""

    features: list[str]
    feature_means: list[float]
    target: Target
    predictor: Predictor | None
    calibration: list[list[float]] | None = None

    @property
    def takes_batches(self) -> bool:
        """Whether the predictor scores NumPy batches instead of using MLlib."""
        return isinstance(self.predictor, ArrayPredictor)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a column of values or class probabilities; null only if there was no training data.

        Missing features are imputed with their training means. An untracked pitch would then look
        like one down the middle, so the prediction is also shrunk towards the baseline in
        proportion to the total importance of the missing features.
        """
        if self.takes_batches:
            predictions = apply_batch_udf(
                self.features,
                lambda batch: to_arrow_predictions(self.of_batch(batch)),
                self.target.kind,
            )
            return df.withColumn(output_col, predictions)
        inputs = centre_features(self.features, self.feature_means)
        scored_df = with_raw_prediction(
            df, inputs, self.predictor, self.target, output_col
        )
        if self.predictor is None:
            return scored_df

        def blend(value: Column, baseline: Column) -> Column:
            return value * (1 - F.col("_missing")) + baseline * F.col("_missing")

        prediction = F.col(output_col)
        baseline = self.target.constant_prediction()
        scored_df = scored_df.withColumn("_missing", self._missing_importance())
        if self.target.classes is None:
            return scored_df.withColumn(output_col, blend(prediction, baseline)).drop(
                "_missing"
            )

        if self.calibration:
            scored_df = scored_df.withColumn(
                output_col, calibrate(prediction, self.calibration)
            )
        normalized_probs = F.aggregate(
            prediction,
            F.lit(0.0),
            lambda acc, prob: acc + prob,
            lambda total: F.zip_with(
                prediction, baseline, lambda p, b: blend(p / total, b)
            ),
        )
        return scored_df.withColumn(output_col, normalized_probs).drop("_missing")

    def chance_of(self, probs: Column, class_name: Column) -> Column:
        """Return the probability of the named class, or 0 if it was not seen in training."""
        index = F.array_position(self.class_names(), class_name).cast("int") - 1
        return F.coalesce(
            F.get(probs, index), F.lit(0.0 if self.target.classes else None)
        )

    def class_names(self) -> Column:
        """Return the class names as an array column, ordered like the predicted probabilities."""
        return F.lit(self.target.classes).cast("array<string>")

    def predict_yes(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability for a binary target."""
        if self.takes_batches:
            positive_prob = apply_batch_udf(self.features, self.yes_of_batch, "double")
            return df.withColumn(output_col, positive_prob)
        positive_prob = self.chance_of(F.col(output_col), F.lit("1"))
        return self.predict(df, output_col).withColumn(output_col, positive_prob)

    def write(self, version_dir: str) -> dict[str, Any]:
        """Save any MLlib predictor in ``version_dir`` and return the version marker's metadata."""
        is_array_predictor = isinstance(self.predictor, ArrayPredictor)
        if self.predictor is not None and not is_array_predictor:
            self.predictor.save(f"{version_dir}/predictor")
        return {
            "features": self.features,
            "feature_means": self.feature_means,
            "target": self.target,
            "kind": None if self.predictor is None else type(self.predictor).__name__,
            "predictor": self.predictor if is_array_predictor else None,
            "calibration": self.calibration,
        }

    @classmethod
    def read(cls, version: Version) -> FittedModel:
        """Load a model from a version saved by ``write``."""
        metadata = version.about
        predictor_cls = _PREDICTOR_TYPES[metadata["kind"]] if metadata["kind"] else None
        if metadata.get("predictor"):
            predictor = predictor_cls(**metadata["predictor"])
        else:
            predictor = (
                predictor_cls.load(f"{version.folder}/predictor")
                if predictor_cls
                else None
            )
        return cls(
            metadata["features"],
            metadata["feature_means"],
            Target(**metadata["target"]),
            predictor,
            metadata["calibration"],
        )

    def yes_of_batch(self, batch: Mapping[str, pa.Array]) -> pa.Array:
        """Compute the equivalent of ``predict_yes`` for an Arrow batch of features."""
        probs = self.of_batch(batch)
        classes = self.target.classes
        positive_probs = (
            probs[:, classes.index("1")] if "1" in classes else np.zeros(len(probs))
        )
        return pa.array(positive_probs)

    def of_batch(self, batch: Mapping[str, pa.Array]) -> np.ndarray:
        """Compute the equivalent of ``predict`` for an Arrow batch of features."""
        inputs, shrinkage = [], 0.0
        importances = feature_shares(self.predictor, len(self.features))
        for name, mean, importance in zip(
            self.features, self.feature_means, importances
        ):
            is_missing = np.asarray(batch[name].is_null())
            inputs.append(np.where(is_missing, 0.0, np.asarray(batch[name]) - mean))
            shrinkage = shrinkage + importance * is_missing
        values = self.predictor.predict(np.stack(inputs))
        shrinkage = np.minimum(shrinkage, 1)
        if self.target.classes is not None:
            if self.calibration:
                values = calibrate_batch(values, self.calibration)
            values = values / values.sum(axis=1, keepdims=True)
            shrinkage = shrinkage[:, None]
        return values * (1 - shrinkage) + np.array(self.target.baseline) * shrinkage

    def _missing_importance(self) -> Column:
        importances = feature_shares(self.predictor, len(self.features))
        terms = (
            f"if({name} IS NULL, {importance!r}D, 0)"
            for name, importance in zip(self.features, importances)
        )
        return F.expr(f"least({' + '.join(terms)}, 1)")
