"""Ingest CSV downloads into the pitch store and merge revisions."""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from scoutline.sources.downloads import list_downloads, read_records
from scoutline.sources.pitch_store import PitchStore
from scoutline.sources.scratch import job_scratch

FILES_PER_COMMIT = 20_000


def ingest_folder(spark: SparkSession, folder: str, store_path: str) -> PitchStore:
    """Overwrite the entire store with the records from the folder's ``.csv`` files."""
    store = PitchStore(spark, store_path)
    with job_scratch(spark):
        store.replace_with_records(read_records(spark, folder))
    return store


def append_folder(spark: SparkSession, folder: str, store_path: str) -> PitchStore:
    """Append the folder's new ``.csv`` files to the store.

    New files are detected by name, so previously loaded files are never opened. A large backlog is
    committed in batches, so an interruption loses at most one batch of work.
    """
    store = PitchStore(spark, store_path)
    new_files = list_downloads(spark, folder).join(
        store.loaded_files(), "file_name", "left_anti"
    )
    file_names = (row.file_name for row in new_files.toLocalIterator())
    while batch := list(islice(file_names, FILES_PER_COMMIT)):
        with job_scratch(spark):
            store.add_records(read_records(spark, folder, batch))
    return store


def merge_into_store(revisions: DataFrame, store: PitchStore) -> DataFrame:
    """Merge revisions into the store's season partitions, then read back all pitches."""
    store.apply_revisions(revisions)
    return store.pitches()
