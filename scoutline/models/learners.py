"""A common training and prediction interface for MLlib estimators.

Regression and binary targets use gradient-boosted trees. MLlib does not support multiclass
boosting, and its random forests merge leaves with the same majority class, which collapses a tree
when fouls are the majority in every leaf. Multiclass targets therefore use multinomial logistic
regression on degree-2 polynomial features.

MLlib fits one model at a time, each with its own copy of the data. For training sets that need more
than one task, equivalent models are trained with passes over the data that all fits share.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.feature import PolynomialExpansion
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutline.functions.arrays import constant_array
from scoutline.models.boosting import BINS, BoostedTrees
from scoutline.models.multinomial import (
    MAX_SOLVER_STEPS,
    SOLVER_TOLERANCE,
    QuadraticRegression,
)
from scoutline.models.passes import lists_to_matrix

ArrayPredictor = BoostedTrees | QuadraticRegression
Predictor = (
    GBTClassificationModel
    | GBTRegressionModel
    | LogisticRegressionModel
    | ArrayPredictor
)

_MIN_ROWS_PER_TASK = 25_000
_MAX_ROWS_PER_TASK = 2_000_000

STOPPING_TOLERANCE = 1e-3

_HELPER_COLUMNS = ("_linear", "_vector", "_number", "_chances", "_margins")


@dataclass(frozen=True)
class Target:
    """The prediction target: regression if ``classes`` is None, otherwise classification.

    ``baseline`` is the prediction without features: the label mean or the class priors. It is
    empty if there was no training data.
    """

    classes: list[str] | None
    baseline: list[float]

    @property
    def is_multinomial(self) -> bool:
        """Whether there are more than two classes, which boosting does not support."""
        return len(self.classes or ()) > 2

    @property
    def kind(self) -> str:
        """The SQL type of a prediction."""
        return "double" if self.classes is None else "array<double>"

    def constant_prediction(self) -> Column:
        """Return the baseline as a prediction column, or null if there is no baseline."""
        if not self.baseline:
            return F.lit(None).cast(self.kind)
        return (
            F.lit(self.baseline[0])
            if self.classes is None
            else constant_array(self.baseline)
        )


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for the size and regularization of a boosted ensemble.

    Boosting stops when a tree's relative improvement in validation loss is below ``tolerance``, or
    after ``n_estimators`` trees. A multinomial model uses only ``min_child_samples``, as the
    strength of its regularization towards the class priors, expressed as a number of rows.
    """

    learning_rate: float
    n_estimators: int
    num_leaves: int
    min_child_samples: int
    tolerance: float = STOPPING_TOLERANCE

    @property
    def depth(self) -> int:
        """The maximum depth that stays within ``num_leaves``, as MLlib grows trees level-wise."""
        return self.num_leaves.bit_length() - 1

    def as_used_for(self, target: Target) -> dict[str, float]:
        """Return the hyperparameters that apply to this target's estimator."""
        if target.is_multinomial:
            return {"prior_rows": self.min_child_samples}
        return asdict(self)


def get_num_fit_partitions(n_rows: int) -> int:
    """Return the training partition count. Each tree level is a job, so tiny tasks add overhead."""
    return math.ceil(
        max(1, math.sqrt(n_rows / _MIN_ROWS_PER_TASK), n_rows / _MAX_ROWS_PER_TASK)
    )


def repartition_for_fit(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition and sort deterministically by keys that uniquely identify each row.

    MLlib samples its split points by partition, so trees would otherwise vary with the cluster.
    """
    return df.repartition(get_num_fit_partitions(n_rows), *keys).sortWithinPartitions(
        *keys
    )


def get_num_iterations(predictor: Predictor) -> int:
    """Return a fitted predictor's number of trees or solver iterations."""
    if isinstance(predictor, LogisticRegressionModel):
        return predictor.summary.totalIterations
    if isinstance(predictor, QuadraticRegression):
        return predictor.steps
    return (
        len(predictor.trees)
        if isinstance(predictor, BoostedTrees)
        else predictor.getNumTrees
    )


def centre_features(features: Sequence[str], means: Sequence[float]) -> Column:
    """Return an array of features centred on their training means, with nulls mean-imputed."""
    terms = (
        f"coalesce(double({name}) - {mean!r}D, 0)"
        for name, mean in zip(features, means)
    )
    return F.expr(f"array({', '.join(terms)})")


def fit_predictor(
    examples_df: DataFrame,
    total_weight: float,
    target: Target,
    settings: TreeSettings,
    seed: int,
    use_frequency_weights: bool = True,
) -> Predictor | None:
    """Fit a predictor on the centred ``inputs``, ``label`` and ``weight`` columns.

    Return None if the total weight is zero or a classification target has fewer than two classes.
    With ``use_frequency_weights``, weights also count towards the minimum leaf size. If there is an
    ``is_validation`` column, boosting holds out the flagged rows for early stopping.
    """
    if not total_weight or (target.classes is not None and len(target.classes) < 2):
        return None
    train_df = _with_feature_vector(examples_df, F.col("inputs"), target).drop(
        "inputs", "_linear"
    )
    column_params = {
        "featuresCol": "_vector",
        "predictionCol": "_number",
        "weightCol": "weight",
    }
    min_weight_fraction = settings.min_child_samples / total_weight
    gbt_params = {
        "maxIter": settings.n_estimators,
        "stepSize": settings.learning_rate,
        "maxDepth": settings.depth,
        "maxBins": BINS,
        "minWeightFractionPerNode": (
            min(min_weight_fraction, 0.499) if use_frequency_weights else 0.0
        ),
        "minInstancesPerNode": (
            1 if use_frequency_weights else settings.min_child_samples
        ),
        "seed": seed,
    }
    if "is_validation" in train_df.columns:
        gbt_params |= {
            "validationIndicatorCol": "is_validation",
            "validationTol": settings.tolerance,
        }
    if target.classes is None:
        return GBTRegressor(**column_params, **gbt_params).fit(train_df)

    if target.is_multinomial:
        solver_params = {
            "maxIter": MAX_SOLVER_STEPS,
            "tol": SOLVER_TOLERANCE,
            "regParam": min_weight_fraction,
        }
        estimator = LogisticRegression(**column_params, **solver_params)
    else:
        estimator = GBTClassifier(**column_params, **gbt_params)
    estimator.setProbabilityCol("_chances").setRawPredictionCol("_margins")
    # Set the class count explicitly, or a fold missing the last classes would output fewer of them.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(target.classes)}}
    return estimator.fit(train_df.withMetadata("label", label_metadata))


def with_raw_prediction(
    df: DataFrame,
    inputs: Column,
    predictor: Predictor | None,
    target: Target,
    output_col: str,
) -> DataFrame:
    """Add the uncalibrated prediction: a regression value or an array of class probabilities."""
    if predictor is None:
        return df.withColumn(output_col, target.constant_prediction())
    if isinstance(predictor, ArrayPredictor):
        return df.withColumn(
            output_col, predict_in_batches(inputs, predictor.predict, target)
        )
    scored_df = predictor.transform(_with_feature_vector(df, inputs, target))
    prediction = (
        F.col("_number")
        if target.classes is None
        else vector_to_array(F.col("_chances"))
    )
    return scored_df.withColumn(output_col, prediction).drop(*_HELPER_COLUMNS)


def feature_shares(predictor: Predictor, n_features: int) -> list[float]:
    """Return normalized feature importances, which are uniform for non-tree models."""
    if isinstance(predictor, LogisticRegressionModel | QuadraticRegression):
        return [1 / n_features] * n_features
    if isinstance(predictor, BoostedTrees):
        return predictor.feature_shares
    return np.nan_to_num(predictor.featureImportances.toArray()).tolist()


def predict_in_batches(
    inputs: Column, predict_fn: Callable[[np.ndarray], np.ndarray], target: Target
) -> Column:
    """Apply ``predict_fn`` in an Arrow UDF, passing each batch as a (features, rows) matrix."""

    def predict(batch: pa.Array) -> pa.Array:
        return to_arrow_predictions(predict_fn(lists_to_matrix(batch)))

    return F.arrow_udf(predict, target.kind)(inputs)


def apply_batch_udf(
    features: Sequence[str],
    batch_fn: Callable[[dict[str, pa.Array]], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``batch_fn`` in an Arrow UDF, passing each batch as a dict keyed by feature name."""

    def apply(*columns: pa.Array) -> pa.Array:
        return batch_fn(dict(zip(features, columns)))

    return F.arrow_udf(apply, return_type)(
        *(F.expr(f"double({name})") for name in features)
    )


def to_arrow_predictions(values: np.ndarray) -> pa.Array:
    """Convert a vector to a flat Arrow array, or a matrix to a list array with one list per row."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, values.ravel())


def _with_feature_vector(df: DataFrame, inputs: Column, target: Target) -> DataFrame:
    if not target.is_multinomial:
        return df.withColumn("_vector", array_to_vector(inputs))
    expansion = PolynomialExpansion(degree=2, inputCol="_linear", outputCol="_vector")
    return expansion.transform(df.withColumn("_linear", array_to_vector(inputs)))
