"""Tests for physical plan properties that affect scalability on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from scoutline.operators.percentiles import exact_percentiles
from scoutline.plans.batters import filter_tracked_contact
from scoutline.queries import batters, feed, pitches, reports, scores
from scoutline.sources.tables import read_table
from tests.support import data_dir, get_physical_plan

DATA_DIR = data_dir("sf0.001")

UNBOUNDED_OPERATORS = re.compile(
    r"CartesianProduct|NestedLoopJoin|collect_list|percentile\(|EvalPython"
)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet and CSV write during a test."""
    plans = []

    def with_plan_capture(write):
        def wrapper(writer, *args, **options):
            plans.append(get_physical_plan(writer._df))
            return write(writer, *args, **options)

        return wrapper

    for name in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    return plans


def find_lines_with_prefix(plan, prefix):
    return [line for line in plan.splitlines() if line.startswith(prefix)]


@pytest.mark.parametrize(
    "query",
    [
        batters.grade_batters,
        batters.season_to_date_scores,
        feed.ingest_pitch_archive,
        feed.merge_pitch_revisions,
        reports.leaderboard,
        reports.grade_density_curves,
    ],
)
def test_plans_avoid_cross_joins_unbounded_aggregates_and_python_udfs(
    spark, written_plans, query
):
    final_plan = get_physical_plan(query(spark, DATA_DIR))
    for plan in [*written_plans, final_plan]:
        assert not UNBOUNDED_OPERATORS.findall(plan)


@pytest.mark.parametrize("query", [batters.grade_batters, scores.score_season_pitches])
def test_grading_scans_period_at_most_three_times(spark, written_plans, query):
    final_plan = get_physical_plan(query(spark, DATA_DIR))
    scans = find_lines_with_prefix(
        "\n".join([*written_plans, final_plan]), "PushedFilters"
    )
    assert 0 < sum("game_date,2024-04-01" in scan for scan in scans) <= 3


def test_scans_use_predicate_pushdown_and_column_pruning(spark):
    (pushed_filters,) = find_lines_with_prefix(
        get_physical_plan(pitches.extract_date_range(spark, DATA_DIR)), "PushedFilters"
    )
    assert (
        "In(game_type" in pushed_filters
        and "GreaterThanOrEqual(game_date,2018-01-01)" in pushed_filters
    )
    (read_schema,) = find_lines_with_prefix(
        get_physical_plan(pitches.ball_strike_values(spark, DATA_DIR)), "ReadSchema"
    )
    expected_columns = ["game_type", "balls", "strikes", "description", "delta_run_exp"]
    assert re.findall(r"(\w+):\w", read_schema) == expected_columns


def test_tracked_contact_filter_is_pushed_down(spark):
    tracked_df = filter_tracked_contact(read_table(spark, DATA_DIR, "pitches"))
    (pushed_filters,) = find_lines_with_prefix(
        get_physical_plan(tracked_df), "PushedFilters"
    )
    assert "IsNotNull(launch_speed)" in pushed_filters


@pytest.mark.parametrize(
    "query", [pitches.prepare_pitches, scores.decision_scores, scores.power_scores]
)
def test_pitch_scoring_does_not_shuffle(spark, query):
    assert not re.search(r"\bExchange", get_physical_plan(query(spark, DATA_DIR)))


def test_skill_leaders_applies_group_limit_before_shuffle(spark):
    assert re.search(
        r"row_number\(\), 20, Partial",
        get_physical_plan(reports.skill_leaders(spark, DATA_DIR)),
    )


def test_percentiles_scan_input_once(spark, as_if_large):
    df = spark.read.parquet(f"{DATA_DIR}/pitches.parquet")
    result_df = exact_percentiles(
        df, ["batter"], ["launch_speed", "launch_angle"], [90], "plate_x"
    )
    result_df.collect()
    final_plan = get_physical_plan(result_df).split("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1 and "ReusedExchange" in final_plan
