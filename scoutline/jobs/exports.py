"""Export tables as CSV files, with one output per season."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.plans.reports import GRADE_SUFFIX, rank_by_all_skills, rank_by_average
from scoutline.session import run_concurrently
from scoutline.sources.csv_files import (
    publish_csv,
    read_csv,
    read_header,
    read_published_csv,
)
from scoutline.sources.layout import grades_path, leaderboard_path, season_suffix
from scoutline.sources.partitioned_table import get_distinct_seasons
from scoutline.sources.schemas import TABLE_SCHEMAS, conform_to_schema


def _export_by_season(
    df: DataFrame, get_path: Callable[[int], str], sort_cols: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the outputs for only the seasons in ``df``, then read them back."""

    def export_season(season: int) -> str:
        season_df = df.where(F.col("season").eqNullSafe(season))
        publish_csv(
            season_df.orderBy(*sort_cols) if sort_cols else season_df, get_path(season)
        )
        return get_path(season)

    paths = run_concurrently(df.sparkSession, export_season, get_distinct_seasons(df))
    return read_published_csv(df.sparkSession, *paths) if paths else df


def export_grades(grades: DataFrame, results_dir: str) -> DataFrame:
    """Write each season's grades with its standard suffix, such as ``2024Grades``."""
    return _export_by_season(
        grades, lambda year: grades_path(results_dir, season_suffix(year))
    )


def export_leaderboards(grades: DataFrame, results_dir: str) -> DataFrame:
    """Write each season's leaderboard, sorted by rank."""
    ranked = rank_by_average(grades)
    return _export_by_season(
        ranked, lambda year: leaderboard_path(results_dir, year), ["place"]
    )


def rank_grade_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Rank the batters in each grade CSV by all skill columns in that file's header."""

    def rank_file(path: str) -> DataFrame:
        skill_cols = {
            name: "double" for name in read_header(spark, path) if GRADE_SUFFIX in name
        }
        schema = {**TABLE_SCHEMAS["saved_grades"], **skill_cols}
        return rank_by_all_skills(
            conform_to_schema(read_csv(spark, path, schema), schema)
        )

    return reduce(DataFrame.union, run_concurrently(spark, rank_file, paths))
