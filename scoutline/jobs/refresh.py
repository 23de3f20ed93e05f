"""Recurring job that refreshes grades from new downloads and revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scoutline.jobs.grading import backfill_seasons
from scoutline.models.pitch_models import PitchModels
from scoutline.settings import MIN_QUALIFYING_PITCHES
from scoutline.sources.pitch_store import PitchStore
from scoutline.sources.scratch import job_scratch


def refresh_grades(
    store: PitchStore,
    records: DataFrame,
    revisions: DataFrame,
    models: PitchModels,
    sprint_times: DataFrame,
    results_dir: str,
    qualifier: int = MIN_QUALIFYING_PITCHES,
) -> DataFrame:
    """Load newly downloaded records, apply revisions and regrade the seasons that changed.

    Each step derives its pending work from stored state, so the job is idempotent and safe to
    rerun after an interruption or with no new data. Returns the grades for all seasons.
    """
    with job_scratch(records.sparkSession):
        store.add_records(records)
    store.apply_revisions(revisions)
    return backfill_seasons(
        store.pitches(), models, sprint_times, results_dir, qualifier
    )
