"""Tests for grading job outputs, overwrite scope and incremental updates."""

import csv
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from scoutline.jobs import exports, regrading
from scoutline.plans import reports
from scoutline.queries import batters_sql
from scoutline.queries.common import load_saved_models
from scoutline.sources import versions
from scoutline.sources.layout import grades_path
from scoutline.sources.scratch import scratch_path
from scoutline.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    data_dir,
    make_pitch,
    run_sql,
    make_input_df,
    values,
)


def read_raw_csv_rows(spark, path):
    part_files = sorted(
        Path(versions.get_latest(spark, str(path)).folder).glob("part-*.csv")
    )
    return [
        row
        for part in part_files
        for row in csv.DictReader(part.read_text().splitlines())
    ]


def get_latest_versions(spark, output_dir):
    return {
        path.name: int(versions.get_latest(spark, str(path)).folder[-3:])
        for path in output_dir.iterdir()
    }


def test_grading_fails_without_saved_models(spark, tmp_path):
    (tmp_path / "pitches.parquet").symlink_to(f"{data_dir('sf0.001')}/pitches.parquet")
    with pytest.raises(FileNotFoundError, match="No pitch models found"):
        load_saved_models(spark, str(tmp_path))


def test_grades_path_rejects_path_traversal():
    with pytest.raises(ValueError, match="folder name"):
        grades_path("results", "x/../../models")


def test_regrading_is_incremental_and_idempotent(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    output_path = str(tmp_path)
    pitches, revisions = (
        read_table(spark, input_dir, t) for t in ("pitches", "pitch_revisions")
    )
    expected_sql = f"""SELECT batter, n_pitches_after AS n_pitches, grade_after AS ev95_grade
        FROM ({batters_sql.REGRADE_AFTER_REVISIONS}) WHERE n_pitches_after > 0"""
    regrading.store_exit_velocity_grades(pitches, output_path)
    regrading.update_exit_velocity_grades(
        pitches, revisions.where("season < 2023"), output_path
    )
    for _ in range(2):
        updated = regrading.update_exit_velocity_grades(pitches, revisions, output_path)
        assert_same_rows(
            updated.select("batter", "n_pitches", "ev95_grade"),
            run_sql(expected_sql, input_dir),
        )


def test_leaderboards_are_written_in_rank_order(spark, tmp_path, as_if_large):
    exports.export_leaderboards(
        read_table(spark, data_dir("sf0.01"), "saved_grades"), str(tmp_path)
    )
    for season in (2022, 2023, 2024):
        rows = read_raw_csv_rows(spark, tmp_path / f"leaderboard_{season}")
        assert len(rows) > 100
        assert [int(row["place"]) for row in rows] == list(range(1, len(rows) + 1))


def test_exporting_one_season_leaves_other_seasons_unchanged(spark, tmp_path):
    grades = read_table(spark, data_dir("sf0.001"), "saved_grades")
    exports.export_grades(grades, str(tmp_path))
    exports.export_grades(grades.where("season = 2023"), str(tmp_path))
    expected = {"grades_2022Grades": 1, "grades_2023Grades": 2, "grades_2024Grades": 1}
    assert get_latest_versions(spark, tmp_path) == expected


def test_density_curves_peak_at_one_even_for_out_of_range_grades(spark):
    grades = read_table(spark, data_dir("sf0.001"), "saved_grades")
    curves = reports.build_density_curves(
        grades.withColumn("pow_bayes_grade", F.lit(900.0)), as_points=()
    )
    peaks = (
        curves.groupBy("season", "batter", "metric")
        .agg(F.max("y"), F.count("*"))
        .dropna()
    )
    assert {row[2:] for row in peaks.collect()} == {
        (m, 1.0, 100) for m in reports.SKILL_GRADES
    }
