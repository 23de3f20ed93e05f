"""Tests that sketch estimates match exact results within their error bounds."""

import numpy as np
import pytest

from scoutline.jobs.sketches import sketch_table, store_season_sketches
from scoutline.plans.sketches import estimate_career_percentiles
from scoutline.queries import estimates
from scoutline.queries.common_sql import LABELLED_CTES
from tests.support import data_dir, make_pitch, run_sql, make_input_df, values


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_dir):
    return data_dir("sf0.1") if request.param == "sample" else awkward_dir


def read_exit_velocities(input_dir):
    sql = f"""WITH {LABELLED_CTES} SELECT batter, season, launch_speed FROM counted
        WHERE batter IS NOT NULL AND launch_speed IS NOT NULL"""
    return dict(iter(run_sql(sql, input_dir).to_pandas().groupby("batter")))


def assert_near_rank(estimate, speeds, quantile, rank_tolerance):
    rank_tolerance += 1 / len(speeds)
    low, high = np.quantile(
        speeds, np.clip([quantile - rank_tolerance, quantile + rank_tolerance], 0, 1)
    )
    assert low - 1e-9 <= estimate <= high + 1e-9


def test_exit_velocity_percentiles(spark, folder):
    speeds_by_batter = read_exit_velocities(folder)
    actual = estimates.approx_exit_velocity_percentiles(spark, folder).collect()
    assert sorted(row.batter for row in actual) == sorted(speeds_by_batter)
    for row in actual:
        speeds = speeds_by_batter[row.batter].launch_speed
        assert (row.n_tracked, row.max_ev) == (len(speeds), speeds.max())
        assert_near_rank(row.ev90, speeds, 0.9, 0.005)
        assert_near_rank(row.ev95, speeds, 0.95, 0.005)


def test_career_percentiles(spark, folder):
    speeds_by_batter = read_exit_velocities(folder)
    actual = estimates.approx_career_percentiles(spark, folder).collect()
    assert len(actual) == sum(
        batter_pdf.season.nunique() for batter_pdf in speeds_by_batter.values()
    )
    for row in actual:
        career_pdf = speeds_by_batter[row.batter]
        speeds = career_pdf.launch_speed[career_pdf.season <= row.season]
        assert row.n_tracked == len(speeds)
        assert_near_rank(row.ev95, speeds, 0.95, 0.01)


def test_batter_and_game_counts(spark, folder):
    sql = f"""WITH {LABELLED_CTES}
        SELECT season, grouping(home_team) = 1 AS is_total, home_team, count(*) AS n_pitches,
            count(DISTINCT batter) AS n_batters, count(DISTINCT game_pk) AS n_games
        FROM counted WHERE season IS NOT NULL GROUP BY season, ROLLUP (home_team)"""
    expected = {
        tuple(row.values())[:4]: row for row in run_sql(sql, folder).to_pylist()
    }
    actual = {
        row[:4]: row for row in estimates.approx_batter_counts(spark, folder).collect()
    }
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        for column in ("n_batters", "n_games"):
            assert row[column] == pytest.approx(expected[key][column], rel=0.05, abs=2)


def test_rebuilding_one_season_preserves_other_season_sketches(spark, tmp_path):
    path = str(tmp_path)
    pitch_2023 = make_pitch(
        1, launch_speed=110.0, game_date=make_pitch(1)["game_date"].replace(year=2023)
    )
    store_season_sketches(
        make_input_df(spark, "pitches", [pitch_2023, make_pitch(2, launch_speed=70.0)]),
        path,
    )
    store_season_sketches(
        make_input_df(spark, "pitches", [make_pitch(2, launch_speed=115.0)]), path, 2024
    )
    percentiles_df = estimate_career_percentiles(sketch_table(spark, path).read())
    assert values(percentiles_df, "season", "n_tracked", "ev95") == [
        (2023, 1, 110),
        (2024, 2, 115),
    ]
