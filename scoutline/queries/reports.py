"""Leaderboard, player comparison and validation queries over saved grades."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.jobs.exports import export_grades, export_leaderboards
from scoutline.operators.reshape import repartition_if_small
from scoutline.plans import reports, validation
from scoutline.plans.draws import with_targets
from scoutline.sources.scratch import scratch_path
from scoutline.sources.tables import read_table

DEFAULT_PAGE_REQUESTS = (
    reports.PageRequest(2024),
    reports.PageRequest(
        2024,
        "power >= 45 AND contains(player_name, 'v')",
        ["-contact", "overall_grade"],
        page=2,
    ),
    reports.PageRequest(2023, "average < 55", ["-player_name"], page=4),
)


def _load_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_grades")


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return each season's leaderboard, ranked by average grade."""
    return export_leaderboards(
        _load_grades(spark, data_dir), scratch_path(spark, "results")
    )


def leaderboard_pages(
    spark: SparkSession,
    data_dir: str,
    condition: str = "contact >= 50",
    descending: Sequence[str] = ("power", "swing_decision"),
    page_size: int = 20,
) -> DataFrame:
    """Paginate the leaderboard, by default ranking batters with contact >= 50 by power."""
    sort_columns = [F.desc(name) for name in descending]
    pages = reports.paginate(
        _load_grades(spark, data_dir), condition, sort_columns, page_size
    )
    return pages.drop("preparedness", "overall_grade", "average")


def fetch_board_page(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[reports.PageRequest] = DEFAULT_PAGE_REQUESTS,
) -> DataFrame:
    """Return one leaderboard page per request, each with its own filter and sort order."""
    grades = _load_grades(spark, data_dir)
    pages = (
        reports.get_leaderboard_page(grades, request).select(
            F.lit(request_id).alias("request_id"), "*"
        )
        for request_id, request in enumerate(requests, start=1)
    )
    return reduce(DataFrame.union, pages)


def similar_batters(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Find each batter's nearest neighbours by skill grades."""
    return reports.find_similar_batters(_load_grades(spark, data_dir), top_n)


def skill_leaders(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """Return the top batters for each season and skill."""
    return reports.get_skill_leaders(_load_grades(spark, data_dir), top_n)


def player_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each season's players by name, flagging duplicate names."""
    return reports.build_player_directory(_load_grades(spark, data_dir))


def player_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fully graded batter's labelled grades, intervals and mean grade, keyed by ID."""
    return reports.build_player_cards(_load_grades(spark, data_dir))


def compare_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grades, intervals and mean grade of the players in each comparison request."""
    requests = read_table(spark, data_dir, "player_picks")
    return reports.resolve_comparison_requests(requests, _load_grades(spark, data_dir))


def grade_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return density curve points for plotting the uncertainty of each grade."""
    return reports.build_density_curves(
        repartition_if_small(_load_grades(spark, data_dir))
    )


def full_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return density curves for all skills, including preparedness, for single-player analysis."""
    return reports.build_density_curves(
        repartition_if_small(_load_grades(spark, data_dir)), as_points=()
    )


def scouting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each grade to its scouting label, from Poor to Elite."""
    return reports.label_grades(_load_grades(spark, data_dir))


def grades_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each season's grades to CSV and read them back as a downstream job would."""
    return export_grades(_load_grades(spark, data_dir), scratch_path(spark, "results"))


def grade_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each grade and second-half production."""
    splits = read_table(spark, data_dir, "half_splits")
    return validation.compute_target_correlations(
        with_targets(_load_grades(spark, data_dir), splits)
    )


def year_to_year_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grade's correlation between consecutive seasons."""
    return validation.compute_year_to_year_correlations(_load_grades(spark, data_dir))
