"""Tests for cross-validation folds and calibration on synthetic data with a known signal."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from scoutline.models import specs
from scoutline.models.calibration import calibrate, fit_calibration
from scoutline.models.learners import TreeSettings
from scoutline.models.specs import ModelSpec
from scoutline.models.training_set import build_training_set
from scoutline.queries.pitches import prepare_pitches
from scoutline.sources.tables import read_table
from tests.support import assert_same_rows, make_df

TREE_SETTINGS = TreeSettings(
    learning_rate=0.3, n_estimators=3, num_leaves=4, min_child_samples=10
)


def make_synthetic_data(spark, n_rows, target_expr):
    """Generate a predictive feature ``x`` in [0, 1), an unrelated ``noise`` and a target ``y``."""
    df = spark.range(n_rows).selectExpr(
        "id", f"id / {n_rows or 1} AS x", "hash(id) / 2147483648 AS noise"
    )
    return df.selectExpr("*", f"{target_expr} AS y")


def make_prediction_inputs(spark):
    rows = [(0.1, 0.0), (0.9, 0.0), (0.9, None), (None, 0.0)]
    return make_df(spark, rows, "x double, noise double")


def collect_predictions(df):
    return [row.out for row in df.collect()]


def test_folds_are_stratified_and_deterministic_with_many_duplicates(spark):
    df = make_synthetic_data(
        spark,
        24_000,
        "CASE WHEN id < 7 THEN 'rare' WHEN id < 60 THEN '' ELSE 'usual' END",
    )
    df = df.union(spark.range(12_001).selectExpr("0L", "0.5D", "0.5D", "'copied'"))
    spec = ModelSpec("m", "true", ("x", "noise"), "y", "log_loss")
    training_set = build_training_set(df, spec, folds=5, seed=6)

    per_fold = (
        training_set.rows.select("label", F.posexplode("in_fold"))
        .groupBy("label")
        .pivot("pos")
    )
    for label, *fold_sizes in per_fold.sum("col").collect():
        assert sum(fold_sizes) == [53, 12_001, 7, 23_940][int(label)]
        assert np.ptp(fold_sizes) <= max(1, sum(fold_sizes) / 4000)

    rebuilt_set = build_training_set(df.repartition(3), spec, folds=5, seed=6)
    assert_same_rows(
        *(
            d.rows.selectExpr("inputs[0]", "string(in_fold)")
            for d in (rebuilt_set, training_set)
        )
    )


def test_calibration_corrects_known_distortion(spark):
    df = spark.range(50_000).selectExpr("(id + 0.5) / 50000D AS p", "rand(1) AS u")
    holdout_df = df.selectExpr(
        "array(1 - p, p) AS prediction", "double(u < p * p) AS label", "1D AS weight"
    )
    curves = fit_calibration(holdout_df)
    assert (np.diff(curves) >= 0).all() and 0 < np.min(curves) and np.max(curves) < 1
    (calibrated,) = spark.range(1).select(calibrate(F.lit([0.4, 0.6]), curves)).first()
    assert calibrated == pytest.approx([0.64, 0.36], abs=0.04)
