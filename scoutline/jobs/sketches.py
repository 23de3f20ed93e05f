"""Persist exit-velocity sketches so career statistics never need to rescan past seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoutline.plans.prepare import select_pitches
from scoutline.plans.sketches import build_season_sketches
from scoutline.settings import Period
from scoutline.sources.partitioned_table import PartitionedTable, partition_folder


def sketch_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the sketch table, which has one row per batter and season."""
    schema = {
        "batter": "bigint",
        "season": "int",
        "n_tracked": "bigint",
        "sketch": "binary",
    }
    return PartitionedTable(spark, path, schema)


def store_season_sketches(
    pitches: DataFrame, path: str, season: int | None = None
) -> None:
    """Rebuild the sketches for all seasons, or overwrite only the given season's partition."""
    table = sketch_table(pitches.sparkSession, path)
    if season is None:
        table.replace(build_season_sketches(select_pitches(pitches)))
    else:
        sketches = build_season_sketches(select_pitches(pitches, Period.season(season)))
        table.replace_partitions(sketches, [partition_folder(season=season)])
