"""Incrementally update the stored exit-velocity grades from feed revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoutline.operators.lookup import join_lookup
from scoutline.plans.batters import aggregate_exit_velocity, filter_known_batters
from scoutline.plans.grades import with_exit_velocity_grade
from scoutline.plans.prepare import select_pitches
from scoutline.settings import MIN_QUALIFYING_PITCHES
from scoutline.sources.partitioned_table import PartitionedTable
from scoutline.sources.revisions import (
    mark_revised,
    replace_revised,
    get_latest_revisions,
)
from scoutline.sources.scratch import materialize

_SCHEMA = {
    "batter": "bigint",
    "n_pitches": "bigint",
    "is_qualified": "boolean",
    "ev95": "double",
    "ev95_grade": "double",
}


def exit_velocity_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the exit-velocity grades table, which has one row per batter."""
    return PartitionedTable(spark, path, _SCHEMA, partition_by=())


def store_exit_velocity_grades(
    pitches: DataFrame, path: str, qualifier: int = MIN_QUALIFYING_PITCHES
) -> DataFrame:
    """Recompute grades for all batters, overwrite the table and read it back."""
    table = exit_velocity_table(pitches.sparkSession, path)
    table.replace(
        with_exit_velocity_grade(
            aggregate_exit_velocity(select_pitches(pitches)), qualifier
        )
    )
    return table.read()


def update_exit_velocity_grades(
    pitches: DataFrame,
    revisions: DataFrame,
    path: str,
    qualifier: int = MIN_QUALIFYING_PITCHES,
) -> DataFrame:
    """Update the stored grades to reflect the revised pitches, then read them back.

    ``revisions`` is the full revision history of ``pitches``, so the call is idempotent.
    Percentiles are recomputed only for batters who lose or gain a pitch. All grades are then
    recomputed from the stored percentiles, because the league baseline also changes.
    """
    table = exit_velocity_table(pitches.sparkSession, path)
    if not table.snapshot().partitions:
        raise FileNotFoundError(f"No exit-velocity grades found at {path}")
    latest_revisions = materialize(get_latest_revisions(revisions), "winners")
    marked_pitches = mark_revised(pitches, latest_revisions)
    previous_batters = marked_pitches.where("winner_id IS NOT NULL").select("batter")
    affected = filter_known_batters(
        previous_batters.union(revisions.select("batter"))
    ).distinct()
    affected = materialize(
        affected.selectExpr("batter", "true AS is_touched"), "touched-batters"
    )

    revised = select_pitches(replace_revised(marked_pitches, latest_revisions))
    recomputed = aggregate_exit_velocity(
        join_lookup(revised, affected, ["batter"]).where("is_touched")
    )
    unchanged = (
        table.read().join(affected, "batter", "left_anti").select(*recomputed.columns)
    )
    table.replace(with_exit_velocity_grade(unchanged.union(recomputed), qualifier))
    return table.read()
