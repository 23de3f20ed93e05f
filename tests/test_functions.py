"""Tests for row-level column expressions against hand-calculated values."""

from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoutline.functions import arrays, sampling, scale, statistics
from scoutline.models.pitch_models import clip_exit_velocity, with_zones
from scoutline.plans.prepare import LABEL_COLUMNS, with_labels
from scoutline.plans.scoring import with_decision_scores
from tests.support import make_df, make_pitch, make_input_df, values


def apply_column_function(spark, function, inputs, dtype="double"):
    df = make_df(spark, [(value,) for value in inputs], f"x {dtype}")
    return [row[0] for row in df.select(function(F.col("x"))).collect()]


@pytest.mark.parametrize(
    "changes, expected",
    [
        ({"description": "called_strike"}, (0, 0, 1, "0-0", "", "called_strike")),
        (
            {"description": "foul", "balls": 3, "strikes": 2},
            (1, 1, 0, "3-2", "", "foul"),
        ),
        ({"description": "Ball", "balls": None}, (1, 0, 0, "-0", "", "Ball")),
        ({"description": None, "bb_type": "popup"}, (1, 0, 0, "0-0", "popup", "popup")),
        (
            {
                "description": "hit_into_play",
                "bb_type": "fly_ball",
                "launch_speed_angle": 6,
            },
            (1, 1, 0, "0-0", "fly_ball6", "fly_ball6"),
        ),
    ],
)
def test_labels(spark, changes, expected):
    labelled_df = with_labels(
        make_input_df(spark, "pitches", [make_pitch(1, **changes)])
    )
    assert labelled_df.select(*LABEL_COLUMNS).first() == (
        *expected,
        expected[3] + expected[5],
    )


@pytest.mark.parametrize(
    "decision, p_swing, strike_rv, expected",
    [
        (1, 0.4, -0.06, (0.3, 0.3, 0.034, -0.01, 0.066)),
        (0, 0.4, -0.06, (0.3, 0.3, 0.034, -0.01, -0.044)),
        (0, 1.0, -0.06, (0.0, 0.0, 0.1, 0.0, -0.1)),
        (1, 0.4, None, (0.3, 0.3, None, None, None)),
        (0, None, -0.06, (None, None, None, 0.0, None)),
    ],
)
def test_decision_score(spark, decision, p_swing, strike_rv, expected):
    double_cols = ("p_swing", "strike_rv", "p_called", "swing_rv", "ball_rv")
    schema = "decision int, " + ", ".join(f"{name} double" for name in double_cols)
    df = make_df(spark, [(decision, p_swing, strike_rv, 0.5, 0.1, 0.04)], schema)
    output_cols = ("p_strike", "p_ball", "x_pitch_score", "take_score", "dec_score")
    assert tuple(
        with_decision_scores(df).select(*output_cols).first()
    ) == pytest.approx(expected)


def test_expected_exit_velocity_is_clipped_and_null_without_launch_speed(spark):
    cases = [(-5.0, 90.0), (130.0, 90.0), (88.0, 90.0), (88.0, None), (None, 90.0)]
    df = make_df(spark, cases, "guess double, launch_speed double")
    actual = df.select(clip_exit_velocity(F.col("guess"))).collect()
    assert [row[0] for row in actual] == [0.0, 120.0, 88.0, None, None]


def test_outer_zones_are_unbounded(spark):
    locations = [(-0.01, 0.5), (float("inf"), -3.0), (-9.0, 99.0), (None, None)]
    zones_df = with_zones(make_df(spark, locations, "plate_x double, plate_z double"))
    assert zones_df.select("zone_x", "zone_z").collect() == [
        (-1, 1),
        (3, 0),
        (-4, 9),
        (None, None),
    ]


def test_scale_helpers(spark):
    assert apply_column_function(
        spark, scale.floor_to_five, [54.9, 55.0, -3.0, None]
    ) == [50, 55, -5, None]
    assert apply_column_function(
        spark, scale.for_display, [50.125, 50.375, 50.126]
    ) == [50.12, 50.38, 50.13]
    assert apply_column_function(
        spark, scale.nearest_anchor, [-7.0, 44.99, 45.0, 75.0, 1e99]
    ) == [20, 40, 50, 80, 80]
    assert apply_column_function(spark, scale.anchor_label, [20, 80], "int") == [
        "Poor",
        "Elite",
    ]


def test_row_mean_skips_nulls(spark):
    df = make_df(
        spark, [(40.0, 70.0), (40.0, None), (None, None)], "a double, b double"
    )
    assert [r[0] for r in df.select(statistics.row_mean(["a", "b"])).collect()] == [
        55,
        40,
        None,
    ]


def test_constant_column_has_zero_stddev_and_null_correlation(spark):
    df = spark.range(0, 1001, 1, 7).selectExpr("double(id) AS x", "4.3D AS same")
    x, constant = F.col("x"), F.col("same")
    actual = df.agg(
        statistics.sample_sd(constant),
        statistics.sd_from_sums(
            F.count(constant), F.sum(constant), F.sum(constant * constant)
        ),
        statistics.correlation(x, constant),
        statistics.slope(constant, x),
    ).first()
    assert actual == (0.0, 0.0, None, None)


def test_normal_distribution_functions(spark):
    z_scores = np.linspace(-4.5, 4.5, 181).tolist()
    probabilities = [NormalDist().cdf(z) for z in z_scores]
    assert apply_column_function(spark, sampling.normal_cdf, z_scores) == pytest.approx(
        probabilities, rel=0, abs=1e-14
    )
    quantiles_df = sampling.to_normal_quantiles(
        make_df(spark, zip(probabilities), "x double"), ["x"]
    )
    assert values(quantiles_df, "x") == pytest.approx(z_scores, rel=0, abs=1e-8)


def test_interpolation_includes_both_endpoints(spark):
    actual = apply_column_function(
        spark, lambda x: arrays.interpolate([1, 3, 2], x), [0.0, 0.25, 1.5, 2.0, None]
    )
    assert actual == [1.0, 1.5, 2.5, 2.0, None]
