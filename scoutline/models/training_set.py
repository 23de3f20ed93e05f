"""Training data, deduplicated with counts, split into stratified folds and materialized for reuse."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoutline.functions.arrays import constant_array, dot
from scoutline.functions.sampling import seeded_uniform
from scoutline.functions.statistics import MIN_PROBABILITY, log_loss
from scoutline.models.learners import (
    Target,
    centre_features,
    get_num_fit_partitions,
    repartition_for_fit,
)
from scoutline.models.passes import example_columns
from scoutline.models.specs import ModelSpec
from scoutline.operators.lookup import join_lookup
from scoutline.operators.ranking import compute_ranking_metrics, with_rank
from scoutline.sources.scratch import materialize

MAX_CLASSES = 1000

# Fraction of each fit's training rows held out for early stopping.
VALIDATION_FRACTION = 0.15

# Folds are assigned in buckets of about this many rows, so a large class spans multiple tasks.
_FOLD_BUCKET_SIZE = 5000


def row_loss(loss_name: str, prediction: Column) -> Column:
    """Compute the per-row loss against ``label``, a regression target or a class index."""
    label = F.col("label")
    if loss_name == "mse":
        return (prediction - label) ** 2
    if loss_name == "mae":
        return F.abs(prediction - label)
    label_prob = F.get(prediction, label.cast("int"))
    return (
        log_loss(label_prob)
        if loss_name == "log_loss"
        else dot(prediction, prediction) - 2 * label_prob + 1
    )


def batch_losses(
    loss_name: str, predictions: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Compute ``row_loss`` on NumPy arrays."""
    if loss_name == "mse":
        return (predictions - labels) ** 2
    if loss_name == "mae":
        return np.abs(predictions - labels)
    label_probs = predictions[np.arange(len(labels)), labels.astype(int)]
    if loss_name == "log_loss":
        return -np.log(np.maximum(label_probs, MIN_PROBABILITY))
    return (predictions**2).sum(axis=1) - 2 * label_probs + 1


def evaluate_predictions(predictions: DataFrame, spec: ModelSpec) -> float | None:
    """Compute the spec's metric from the ``prediction``, ``label`` and ``weight`` columns."""
    prediction = F.col("prediction")
    weight = F.col("weight")
    if spec.is_ranked:
        scored = predictions.withColumn("chance", F.get(prediction, 1))
        return compute_ranking_metrics(scored).first()[spec.loss]
    return predictions.agg(
        F.sum(row_loss(spec.loss, prediction) * weight) / F.sum(weight)
    ).first()[0]


@dataclass(frozen=True)
class TrainingSet:
    """Distinct (``inputs``, ``label``) rows with total (``copies``) and per-fold (``in_fold``) counts.

    The elements of both arrays are also available as columns: ``input_0``, ``share_0`` and so on.
    """

    spec: ModelSpec
    target: Target
    feature_means: list[float]
    rows: DataFrame
    fold_sizes: list[int]
    validation_sizes: list[int]
    constant_loss: float | None

    @property
    def n_rows(self) -> int:
        """The number of training rows, including duplicates."""
        return sum(self.fold_sizes)

    @property
    def shares_passes(self) -> bool:
        """Whether the dataset is large enough that all fits should share each pass over the data."""
        is_learnable = self.target.classes is None or len(self.target.classes) > 1
        return is_learnable and get_num_fit_partitions(self.n_rows) > 1

    @contextmanager
    def cached(self) -> Iterator[TrainingSet]:
        """Persist the rows for the duration of the block, so they are not recomputed for each fit.

        Partitions lost with an executor are recomputed from the materialized rows. Caching is
        skipped for fits that share passes, which keep their own packed copy.
        """
        try:
            if not self.shares_passes:
                self.rows.persist().count()
            yield self
        finally:
            self.rows.unpersist()

    def whole(self) -> DataFrame:
        """Return all rows, weighted by their duplicate counts."""
        return self._weighted("copies").drop("is_validation")

    def fold(self, fold: int) -> DataFrame:
        """Return the rows in the given fold."""
        return self._weighted(f"in_fold[{fold}]")

    def without_fold(self, fold: int) -> DataFrame:
        """Return the rows in all other folds, dropping ``is_validation`` if it is constant."""
        train_df = self._weighted(f"copies - in_fold[{fold}]")
        n_validation = sum(self.validation_sizes) - self.validation_sizes[fold]
        can_validate = 0 < n_validation < self.n_rows - self.fold_sizes[fold]
        return train_df if can_validate else train_df.drop("is_validation")

    def without_each(self, folds: Sequence[int | None]) -> DataFrame:
        """Return rows with ``weights`` excluding each fold. None keeps all and disables validation."""
        weight_exprs = [
            "copies" if fold is None else f"copies - share_{fold}" for fold in folds
        ]
        return self._examples(
            weight_exprs, "false" if None in folds else "is_validation"
        )

    def in_each_fold(self) -> DataFrame:
        """Return the rows with their ``weights`` within each fold."""
        weight_exprs = [f"share_{fold}" for fold in range(len(self.fold_sizes))]
        return self._examples(weight_exprs, "is_validation")

    def with_folds(self, prepared: DataFrame) -> DataFrame:
        """Return the source training pitches with their ``inputs``, ``label`` and ``fold``."""
        keyed = prepared.where(self.spec.condition).withColumns(
            {
                "inputs": centre_features(self.spec.features, self.feature_means),
                "label": _encode_label(self.spec, self.target),
            }
        )
        ranked = with_rank(keyed, ["pitch_id"], ["inputs", "label"])
        fold_counts = [f"in_fold[{fold}]" for fold in range(len(self.fold_sizes))]
        boundary_checks = (
            f"int(place > {' + '.join(fold_counts[:n])})"
            for n in range(1, len(fold_counts))
        )
        fold_lookup = self.rows.select("inputs", "label", "in_fold")
        joined = join_lookup(ranked, fold_lookup, ["inputs", "label"])
        return joined.selectExpr(
            *keyed.columns, f"{' + '.join(boundary_checks)} AS fold"
        )

    def _examples(self, weight_exprs: Sequence[str], validation_expr: str) -> DataFrame:
        input_cols = [f"input_{i}" for i in range(len(self.feature_means))]
        return self.rows.selectExpr(
            *example_columns(input_cols, weight_exprs, validation_expr)
        )

    def _weighted(self, weight_expr: str) -> DataFrame:
        weighted = self.rows.withColumn(
            "weight", F.expr(f"double({weight_expr})")
        ).where("weight > 0")
        return weighted.select("inputs", "label", "weight", "is_validation")


def build_training_set(
    prepared: DataFrame, spec: ModelSpec, folds: int, seed: int
) -> TrainingSet:
    """Build a model's training set from the prepared pitches. Fold assignment is deterministic."""
    train_df = spec.training_rows(prepared)
    target, class_sizes, feature_means = _compute_training_stats(train_df, spec)
    if spec.is_ranked and target.is_multinomial:
        raise ValueError(
            f"Model {spec.name} needs a target of two classes for {spec.loss}"
        )

    stratum = F.lit(0) if target.classes is None else F.col("label").cast("int")
    raw_features = {
        f"_raw{i}": F.expr(f"double({name})") for i, name in enumerate(spec.features)
    }
    deduplicated = (
        train_df.withColumns(raw_features)
        .groupBy(*raw_features, _encode_label(spec, target).alias("label"))
        .agg(F.count("*").alias("copies"))
        .withColumn("stratum", stratum)
    )
    assigned = _assign_folds(deduplicated, list(raw_features), class_sizes, folds, seed)
    is_validation = (seeded_uniform(seed, "shuffle") < VALIDATION_FRACTION).alias(
        "is_validation"
    )
    fold_counts = {
        f"share_{fold}": count for fold, count in enumerate(_copies_per_fold(folds))
    }
    inputs = {
        f"input_{i}": F.coalesce(F.col(name) - mean, F.lit(0.0))
        for i, (name, mean) in enumerate(zip(raw_features, feature_means))
    }
    examples = assigned.withColumns(inputs | fold_counts)
    examples = examples.select(*inputs, "label", "copies", *fold_counts, is_validation)
    # Arrays are slow to write and scan, so build them on demand after materializing.
    array_columns = {"inputs": F.array(*inputs), "in_fold": F.array(*fold_counts)}
    materialized = materialize(examples, "training-set").withColumns(array_columns)

    def count_per_fold(condition: str) -> Column:
        sums = (
            f"sum(share_{fold}) FILTER (WHERE {condition})" for fold in range(folds)
        )
        return F.array(*(F.expr(f"coalesce({total}, 0)") for total in sums))

    sizes = materialized.agg(
        count_per_fold("true"), count_per_fold("is_validation")
    ).first()
    baseline_columns = {
        "prediction": target.constant_prediction(),
        "weight": F.col("copies"),
    }
    constant_loss = evaluate_predictions(
        materialized.withColumns(baseline_columns), spec
    )
    training_set = TrainingSet(
        spec, target, feature_means, materialized, *sizes, constant_loss
    )
    if training_set.shares_passes:
        return training_set
    return replace(
        training_set,
        rows=repartition_for_fit(materialized, training_set.n_rows, "inputs", "label"),
    )


def _encode_label(spec: ModelSpec, target: Target) -> Column:
    if target.classes is None:
        return F.col(spec.target).cast("double")
    class_names = F.lit(target.classes).cast("array<string>")
    return (F.array_position(class_names, F.col(spec.target).cast("string")) - 1).cast(
        "double"
    )


def _compute_training_stats(
    df: DataFrame, spec: ModelSpec
) -> tuple[Target, list[int], list[float]]:
    """Return the target, class sizes and feature means. A regression target counts as one class."""
    class_name = F.col(spec.target).cast("string") if spec.is_classifier else F.lit("")
    numeric_cols = (
        spec.features if spec.is_classifier else (*spec.features, spec.target)
    )
    class_stats = (
        df.groupBy(class_name.alias("_class"))
        .agg(
            F.count("*").alias("_size"),
            *(F.sum(column).alias(column) for column in numeric_cols),
        )
        .orderBy("_class")
        .take(MAX_CLASSES + 1)
    )
    if len(class_stats) > MAX_CLASSES:
        raise ValueError(
            f"The target of model {spec.name} has over {MAX_CLASSES} classes"
        )
    if not class_stats:
        return (
            Target([] if spec.is_classifier else None, []),
            [],
            [0.0] * len(spec.features),
        )

    sizes = [row["_size"] for row in class_stats]
    means = {
        column: float(sum(row[column] for row in class_stats)) / sum(sizes)
        for column in numeric_cols
    }
    if spec.is_classifier:
        target = Target(
            [row["_class"] for row in class_stats],
            [size / sum(sizes) for size in sizes],
        )
    else:
        target = Target(None, [means[spec.target]])
    return target, sizes, [means[feature] for feature in spec.features]


def _assign_folds(
    deduplicated: DataFrame,
    features: list[str],
    class_sizes: list[int],
    folds: int,
    seed: int,
) -> DataFrame:
    """Assign folds round-robin in hash order, so a bucket's fold sizes differ by at most one row."""
    bucket_counts = constant_array(
        [math.ceil(size / _FOLD_BUCKET_SIZE) for size in class_sizes]
    )
    row_hash = F.xxhash64(F.lit(seed), *features, "label")
    bucket = F.pmod(row_hash, F.get(bucket_counts, "stratum").cast("long"))
    # Spark's fast prefix sort only covers the first key, so pack class and bucket into one number.
    bucket_window = Window.partitionBy("pile").orderBy("shuffle", *features, "label")

    return (
        deduplicated.withColumn("pile", bucket * MAX_CLASSES + F.col("stratum"))
        .repartition(get_num_fit_partitions(sum(class_sizes)), "pile")
        .withColumns({"shuffle": row_hash, "deck": F.expr(f"pile DIV {MAX_CLASSES}")})
        # Offset each bucket's starting fold so remainder rows do not all go to the first fold.
        .withColumn(
            "last_turn", F.sum("copies").over(bucket_window) + F.expr("stratum + deck")
        )
    )


def _copies_per_fold(folds: int) -> Iterator[Column]:
    """Yield, for each fold, the number of a row's duplicates assigned to it."""
    for fold in range(folds):
        end_position = f"last_turn + {folds - 1 - fold}"
        yield F.expr(
            f"({end_position}) DIV {folds} - ({end_position} - copies) DIV {folds}"
        )
