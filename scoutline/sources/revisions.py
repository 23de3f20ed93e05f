"""Apply feed corrections. A revision either replaces a pitch's entire row or voids the pitch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutline.operators.lookup import join_lookup


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each pitch, breaking ties by the highest ``revision_id``."""
    value_columns = [name for name in revisions.columns if name != "pitch_id"]
    latest_revision = F.max_by(
        F.struct(*value_columns), F.struct("revised_at", "revision_id")
    )
    return (
        revisions.groupBy("pitch_id")
        .agg(latest_revision.alias("won"))
        .select("pitch_id", "won.*")
    )


def mark_revised(pitches: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    """Add ``winner_id``, the id of the pitch's latest revision, or null if it has none."""
    revision_ids = latest_revisions.selectExpr("pitch_id", "revision_id AS winner_id")
    return join_lookup(pitches, revision_ids, ["pitch_id"], sparse=True)


def replace_revised(marked_df: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    """Replace all rows of each revised pitch with its latest revision, dropping voided pitches."""
    unchanged_df = marked_df.where("winner_id IS NULL")
    return unchanged_df.unionByName(
        latest_revisions.where("NOT is_void"), allowMissingColumns=True
    )
