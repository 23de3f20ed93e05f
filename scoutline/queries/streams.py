"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.models.pitch_models import CellModels
from scoutline.queries.feed import create_store
from scoutline.sources.schemas import FEED_SCHEMA
from scoutline.sources.scratch import scratch_path
from scoutline.sources.tables import read_table, stream_table
from scoutline.streaming import feed, scores
from scoutline.streaming.runs import StreamRun


def _create_stream_run(spark: SparkSession) -> StreamRun:
    return StreamRun(scratch_path(spark, "stream-progress"))


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each downloaded file exactly once as it arrives."""
    store = create_store(spark)
    downloads = stream_table(spark, data_dir, "pitch_files")
    feed.load_downloads(downloads, store, _create_stream_run(spark)).awaitTermination()
    return store.pitches().selectExpr("file_name", *FEED_SCHEMA, "season")


def stream_deduplicate_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate pitches, keeping the first delivery so duplicates do not inflate counts."""
    pitches = stream_table(spark, data_dir, "pitches")
    path = scratch_path(spark, "deliveries")
    feed.append_deduplicated_pitches(
        pitches, path, _create_stream_run(spark)
    ).awaitTermination()
    return feed.deduplicated_pitch_table(spark, path).read().drop("season")


def stream_merge_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming revisions into the pitch store, then aggregate by batter."""
    store = create_store(spark, read_table(spark, data_dir, "pitches"))
    revisions = stream_table(spark, data_dir, "pitch_revisions")
    feed.apply_revisions(revisions, store, _create_stream_run(spark)).awaitTermination()
    return (
        store.pitches()
        .groupBy("batter")
        .agg(
            F.count("*").alias("n_pitches"),
            F.count("revision_id").alias("n_revised"),
            F.avg("launch_speed").alias("mean_ev"),
            F.avg("plate_z").alias("mean_plate_z"),
        )
    )


def stream_score_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming pitch for power and contact with the saved models."""
    pitches = stream_table(spark, data_dir, "pitches")
    path = scratch_path(spark, "scored")
    models = CellModels(read_table(spark, data_dir, "model_cells"))
    scores.append_scored_pitches(
        pitches, models, path, _create_stream_run(spark)
    ).awaitTermination()
    return scores.read_scored_pitches(spark, path)


def stream_run_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update run values by season, count and pitch result."""
    pitches = stream_table(spark, data_dir, "pitches")
    path = scratch_path(spark, "run-values")
    scores.track_run_values(pitches, path, _create_stream_run(spark)).awaitTermination()
    return scores.run_value_table(spark, path).read()


def stream_batter_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each batter's power and contact stats by season."""
    pitches = stream_table(spark, data_dir, "pitches")
    path = scratch_path(spark, "batter-lines")
    models = CellModels(read_table(spark, data_dir, "model_cells"))
    scores.track_batter_lines(
        pitches, models, path, _create_stream_run(spark)
    ).awaitTermination()
    return scores.batter_line_table(spark, path).read()


def stream_qualifier_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each batter's qualification date, accounting for late-arriving pitches."""
    pitches = stream_table(spark, data_dir, "pitches")
    path = scratch_path(spark, "qualifiers")
    scores.track_qualifiers(pitches, path, _create_stream_run(spark)).awaitTermination()
    return scores.qualifier_table(spark, path).read()
