"""Tests for batch scoring and for the data passes that model fits share on large training sets."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoutline.models import boosting, passes
from scoutline.models.calibration import NUM_BINS, calibrate, calibrate_batch
from scoutline.models.fitted import FittedModel
from scoutline.models.learners import Target, TreeSettings
from scoutline.models.multinomial import QuadraticRegression
from scoutline.models.pitch_models import TrainedModels
from scoutline.models.specs import ModelSpec
from scoutline.models.training_set import TrainingSet, build_training_set
from scoutline.sources import versions
from tests.support import assert_same_rows, make_df, get_physical_plan

TREE_SETTINGS = TreeSettings(
    0.3, n_estimators=6, num_leaves=8, min_child_samples=40, tolerance=0.02
)
CLASSIFICATION_TASK = "int(x * x + z / 2 + luck / 3 > 0.4)", "log_loss"
REGRESSION_TASK = "1000 + 9 * x * x + z + luck", "mse"


def make_noisy_data(spark, n_rows):
    """Generate two correlated features, a low-cardinality feature and a noise column.

    Every seventh row is duplicated.
    """
    x, z, noise = (f"xxhash64(id, {salt}) / pow(2, 63)" for salt in range(3))
    ids = spark.range(n_rows).union(spark.range(0, n_rows, 7))
    return ids.selectExpr(
        f"{x} AS x", f"{x} + {z} / 3 AS z", "id % 3 AS k", f"{noise} AS luck"
    )


def make_training_set(spark, n_rows, target_expr, loss):
    df = make_noisy_data(spark, n_rows).selectExpr("*", f"{target_expr} AS y")
    return build_training_set(
        df, ModelSpec("m", "true", ("x", "z", "k"), "y", loss), 2, seed=1
    )


def collect_predictions(spark, model):
    test_df = make_noisy_data(spark, 300).selectExpr(
        "x", "if(luck > 0.5, NULL, z) AS z", "k"
    )
    return np.array([row.out for row in model.predict(test_df, "out").collect()])


def save_and_reload(spark, model, model_dir):
    return FittedModel.read(versions.publish(spark, str(model_dir), model.write))


def test_probabilities_are_calibrated_and_blended_in_batches(spark):
    curves = np.linspace([0.1, 0.2, 0.3], 0.9, NUM_BINS).T.tolist()
    regression = QuadraticRegression([[0, 1, 0], [1, 0, 0], [0, 0, -1]], steps=1)
    raw_probs = regression.predict(np.array([[-900.0, 0.3, 900.0]]))
    df = make_df(spark, [(probs,) for probs in raw_probs.tolist()], "p array<double>")
    rowwise_probs = np.array(
        [row[0] for row in df.select(calibrate(F.col("p"), curves)).collect()]
    )
    assert (calibrate_batch(raw_probs, curves) == rowwise_probs).all()

    model = FittedModel(
        ["x"], [0.0], Target(list("abc"), [0.5, 0.3, 0.2]), regression, curves
    )
    scored = model.predict(
        make_df(spark, [(-900.0,), (0.3,), (900.0,), (None,)], "x double"), "out"
    )
    expected = np.vstack(
        (
            rowwise_probs / rowwise_probs.sum(axis=1, keepdims=True),
            model.target.baseline,
        )
    )
    assert np.array([row.out for row in scored.collect()]) == pytest.approx(expected)
    assert "lambdafunction" not in get_physical_plan(scored)


def test_all_five_models_score_in_one_udf_call(spark, monkeypatch):
    def make_stump_model(features, target):
        tree = boosting.Tree([[(0, 1, 0.1)]], [-0.5, 0.7])
        trees = boosting.BoostedTrees(
            [tree], 0.2, target.classes is not None, [0.25, 0.75]
        )
        return FittedModel(features, [0.3, -0.2], target, trees)

    binary_target = Target(["0", "1"], [0.6, 0.4])
    multiclass_target = Target(list("abc"), [0.5, 0.3, 0.2])
    regression = QuadraticRegression([[0, 3, 0], [1, 0, 0], [0, 0, 2]], steps=1)
    fitted_models = {
        "swing": make_stump_model(["x", "z"], binary_target),
        "strike": make_stump_model(["z", "k"], binary_target),
        "contact": make_stump_model(["z", "x"], binary_target),
        "exit_velocity": make_stump_model(["k", "z"], Target(None, [88.0])),
        "outcome": FittedModel(["z"], [0.1], multiclass_target, regression),
    }
    models = TrainedModels(fitted_models, {"a": 0.4, "b": None, "c": -0.1}, [])
    pitches = (
        make_noisy_data(spark, 300)
        .repartition(2)
        .selectExpr(
            "x",
            "if(luck > 0.5, NULL, z) AS z",
            "k",
            "if(k = 0, NULL, 90D) AS launch_speed",
        )
    )
    scored = models.predict(pitches)
    assert get_physical_plan(scored).count(
        "apply("
    ) == 1 and "lambdafunction" not in get_physical_plan(scored)
    batch_predictions = scored.toArrow()
    monkeypatch.setattr(FittedModel, "takes_batches", False)
    assert_same_rows(batch_predictions, models.predict(pitches))


def test_shared_passes_scan_scalar_columns_and_preserve_rows(spark, monkeypatch):
    monkeypatch.setattr(TrainingSet, "shares_passes", True)
    training_set = make_training_set(spark, 700, *CLASSIFICATION_TASK)
    for df in (
        training_set.without_each([0, 1]),
        training_set.without_each([None]),
        training_set.in_each_fold(),
    ):
        assert "array" not in get_physical_plan(df)
    block = passes.ExampleBlock.of(training_set.in_each_fold().toArrow())
    actual = zip(
        block.inputs.T.tolist(), block.labels.tolist(), block.weights.T.tolist()
    )
    assert sorted(actual) == sorted(
        training_set.rows.select("inputs", "label", "in_fold").collect()
    )
    assert block.weights.sum() == 800


@pytest.mark.parametrize("n_rows", [0, 1, 203])
def test_trees_evaluate_each_distinct_split_once(n_rows):
    compared_thresholds = []

    class ComparisonSpy(np.ndarray):
        def __gt__(self, threshold):
            compared_thresholds.append(threshold)
            return np.asarray(self) > threshold

    x, z = inputs = np.random.default_rng(1).integers(0, 9, (2, n_rows))
    first_tree = boosting.Tree([[(0, 0, 4)], [(0, 1, 2), (1, 1, 2)]], [1, 2, 3, 4])
    second_tree = boosting.Tree([[(0, 1, 2)], [(1, 0, 4)]], [10, 20, 30, 40])
    margins = boosting._predict_margins(
        [first_tree, second_tree, boosting.Tree([], [100])], inputs.view(ComparisonSpy)
    )
    expected = 101 + 2 * (x > 4) + (z > 2) + np.where(z > 2, 30 + 10 * (x > 4), 10)
    assert margins.tolist() == expected.tolist() and compared_thresholds == [4, 2]


@pytest.mark.parametrize("classes", [["0", "1"], ["1", "2"], ["0", "2"]])
def test_positive_class_probability_is_computed_without_arrays(spark, classes):
    trees = boosting.BoostedTrees(
        [boosting.Tree([[(0, 0, 0.1)]], [-0.5, 0.7])], 0.0, True, [1.0]
    )
    model = FittedModel(["x"], [0.2], Target(classes, [0.6, 0.4]), trees)
    df = make_df(spark, [(0.0,), (1.0,), (None,)], "x double")
    scored = model.predict_yes(df, "out")
    positive_prob = model.chance_of(F.col("out"), F.lit("1"))
    assert "array" not in get_physical_plan(
        scored
    ) and "coalesce" not in get_physical_plan(scored)
    assert_same_rows(scored, model.predict(df, "out").withColumn("out", positive_prob))
