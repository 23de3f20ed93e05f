"""Ingestion, revision merging and data quality checks for the pitch feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.jobs.ingest import merge_into_store
from scoutline.plans import audits
from scoutline.plans.grades import season_batters
from scoutline.plans.prepare import select_pitches
from scoutline.sources.downloads import extract_download_records
from scoutline.sources.pitch_store import PitchStore
from scoutline.sources.schemas import FEED_SCHEMA
from scoutline.sources.scratch import scratch_path
from scoutline.sources.tables import read_table


def create_store(spark: SparkSession, pitches: DataFrame | None = None) -> PitchStore:
    """Create a pitch store in the scratch directory, optionally populated with ``pitches``."""
    store = PitchStore(spark, scratch_path(spark, "pitch-store"))
    if pitches is not None:
        store.replace(pitches)
    return store


def _create_store_from_downloads(spark: SparkSession, data_dir: str) -> PitchStore:
    store = create_store(spark)
    store.replace_with_records(
        extract_download_records(read_table(spark, data_dir, "pitch_files"))
    )
    return store


def ingest_pitch_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV downloads with differing schemas into one typed table and return its rows."""
    return (
        _create_store_from_downloads(spark, data_dir)
        .pitches()
        .selectExpr(*FEED_SCHEMA, "season")
    )


def set_aside_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the downloads and return the overlong records quarantined for repair."""
    return _create_store_from_downloads(spark, data_dir).set_aside()


def archive_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each download before ingestion and report the data that would be lost."""
    return audits.audit_downloads(read_table(spark, data_dir, "pitch_files"))


def rebuild_pitch_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pitches partitioned by season, then summarize the stored rows for reconciliation."""
    stored_pitches = create_store(
        spark, read_table(spark, data_dir, "pitches")
    ).pitches()
    return stored_pitches.groupBy("season", "game_type").agg(
        F.count("*").alias("n_pitches"),
        F.count("launch_speed").alias("n_tracked"),
        F.count_distinct("batter").alias("n_batters"),
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
    )


def append_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the downloads to a pitch store and count existing and added rows per season."""
    store = create_store(spark, read_table(spark, data_dir, "pitches"))
    store.add_downloads(read_table(spark, data_dir, "pitch_files"))
    return (
        store.pitches()
        .groupBy("season")
        .agg(
            F.count_if(F.isnull("file_name")).alias("n_before"),
            F.count("file_name").alias("n_added"),
            F.count("*").alias("n_after"),
            F.count_distinct("file_name").alias("n_files"),
        )
    )


def merge_pitch_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply revisions to the pitch store as upserts and deletes, and return the merged table."""
    store = create_store(spark, read_table(spark, data_dir, "pitches"))
    merged_pitches = merge_into_store(
        read_table(spark, data_dir, "pitch_revisions"), store
    )
    return merged_pitches.selectExpr(
        *FEED_SCHEMA, "revision_id IS NOT NULL AS is_revised"
    )


def pitch_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues per season that would silently affect models and grades."""
    return audits.audit_feed(read_table(spark, data_dir, "pitches"))


def lookup_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag batters who would be graded without a name, external ID, sprint time or target."""
    batter_seasons = season_batters(
        select_pitches(read_table(spark, data_dir, "pitches"))
    )
    lookups = (
        read_table(spark, data_dir, t)
        for t in ("players", "sprint_times", "half_splits")
    )
    return audits.audit_lookups(batter_seasons, *lookups)
