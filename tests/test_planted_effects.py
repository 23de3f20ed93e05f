"""Tests that analyses recover known simulated effects and reports match hand-computed results."""

from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from scoutline.operators import neighbours
from scoutline.plans import reliability, reports, validation
from scoutline.sources.schemas import ESTIMATES_SCHEMA
from tests.support import make_df, get_physical_plan, make_input_df, values


def simulate_league(spark, n_batters, n_pitches, park_bias=0.0):
    """Simulate scores as talent (SD 2) plus noise (SD 6), oversampling strong batters in park B."""
    rng = np.random.default_rng(1)
    talents = rng.normal(0, 2, n_batters)
    batter = np.repeat(np.arange(n_batters), n_pitches)
    park = rng.choice(["A", "B", "C"], len(batter))
    park[(talents[batter] > 1) & (rng.random(len(batter)) < 0.5)] = "B"
    score = talents[batter] + rng.normal(0, 6, len(batter)) + park_bias * (park == "A")
    pdf = pd.DataFrame(
        {"batter": batter, "home_team": park, "game_pk": np.arange(len(batter))}
    )
    pdf = pdf.assign(season=2024, game_date=date(2024, 6, 1), launch_speed=90 + score)
    pdf = pdf.assign(
        dec_score=score, pow_score=score, con_score=score - talents[batter]
    )
    return spark.createDataFrame(pa.table(pdf)), talents


def make_grade_row(batter, power_grade, **overrides):
    row = {"batter": batter, "season": 2024, **dict.fromkeys(ESTIMATES_SCHEMA, 50.0)}
    return row | {"pow_bayes_grade": power_grade} | overrides


def test_park_effects_control_for_batter_talent(spark):
    scored, _ = simulate_league(spark, 400, 100, park_bias=2)
    bias_by_park = dict(
        values(validation.estimate_park_effects(scored), "home_team", "pow_bias")
    )
    assert bias_by_park["A"] == pytest.approx(2, abs=0.2) and bias_by_park["B"] < 0


def test_sample_size_intervals_have_nominal_coverage(spark):
    scored, talents = simulate_league(spark, 3000, np.tile([3, 60], 1500))
    estimates = reliability.shrink_by_sample_size(scored).where("metric = 'pow'")
    _, lower, upper = np.array(values(estimates, "batter", "ci_lower", "ci_upper")).T
    covered = (lower <= talents) & (talents <= upper)
    assert [covered[::2].mean(), covered[1::2].mean()] == pytest.approx(
        [0.95, 0.95], abs=0.02
    )


def test_split_half_reliability_matches_talent_share_of_variance(spark):
    scored, _ = simulate_league(spark, 1500, 18)
    actual = {
        row[:2]: row
        for row in reliability.compute_split_half_reliability(
            scored, [18, 19]
        ).collect()
    }
    assert actual["pow", 18].reliability == pytest.approx(4 / (4 + 36 / 18), abs=0.05)
    assert abs(actual["con", 18].correlation) < 0.08
    assert actual["pow", 19][2:] == (0, None, None)


def test_leaderboard_is_filtered_and_paginated_without_global_sort(spark):
    overall = {1: 90.0, 2: None, 3: 90.0, 4: 80.0, 5: 99.0}
    power = {1: 60.001, 2: 70.0, 3: 60.004, 4: 44.996, 5: 44.994}
    rows = [
        make_grade_row(batter, power[batter], ovr_grade=overall[batter])
        for batter in power
    ]
    grades = make_input_df(spark, "saved_grades", rows)

    def get_page(page_number):
        request = reports.PageRequest(
            2024, "power >= 45", ["overall_grade"], page_number, page_size=3
        )
        return reports.get_leaderboard_page(grades, request)

    pages = [
        values(get_page(page_number), "line", "n_matches", "batter")
        for page_number in (1, 2, 3)
    ]
    assert pages == [[(1, 4, 4), (2, 4, 3), (3, 4, 1)], [(1, 4, 2)], []]
    assert "TakeOrderedAndProject" in get_physical_plan(get_page(1))


def test_extra_skill_is_detected_by_column_name_and_affects_ranking(spark):
    grades = make_input_df(
        spark,
        "saved_grades",
        [make_grade_row(1, 54.0), make_grade_row(2, 50.0, speed_grade=60.0)],
    )
    ranked = reports.rank_by_all_skills(
        grades.selectExpr("*", "speed_grade AS run_bayes_grade")
    )
    actual = values(
        ranked.where("skill = 'run'"), "place", "batter", "grade", "mean_grade"
    )
    assert actual == [(1, 2, 60, 52), (2, 1, None, 51)] and ranked.count() == 10


def test_nearest_neighbours_are_exact_across_boxes_with_ties_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "BOX_POINTS", 4)
    points = np.random.default_rng(2).integers(0, 12, (600, 3)).astype(float)
    points[::3] = 5
    df = make_df(
        spark, zip(range(600), *points.T), "id int, x double, y double, z double"
    )
    actual = neighbours.find_nearest_neighbours(df, "id", ["x", "y", "z"], [], 3)
    distances = np.linalg.norm(points[:, None] - points, axis=2) + np.diag(
        [np.inf] * 600
    )
    expected = np.argsort(distances, axis=1, kind="stable")[:, :3].ravel().tolist()
    assert [row[2] for row in values(actual, "id", "place", "neighbour")] == expected
