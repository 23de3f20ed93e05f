"""Streaming ingestion of downloads, pitches and revisions into stored tables.

Each job either deduplicates a micro-batch against the target table or writes idempotently.
Replaying a batch after a restart is therefore safe, and state does not grow with the feed history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoutline.operators.lookup import join_lookup
from scoutline.sources.partitioned_table import PartitionedTable, build_season_filter
from scoutline.sources.pitch_store import PitchStore
from scoutline.sources.schemas import FEED_SCHEMA
from scoutline.sources.tables import with_season
from scoutline.streaming.runs import StreamRun


def load_downloads(
    downloads: DataFrame, store: PitchStore, run: StreamRun
) -> StreamingQuery:
    """Ingest a stream of downloads into the store, loading each file name only once."""
    return run.for_each_batch(downloads, store.add_downloads, store.compact)


def apply_revisions(
    revisions: DataFrame, store: PitchStore, run: StreamRun
) -> StreamingQuery:
    """Merge each micro-batch of revisions into the store, so that reads remain plain scans."""
    return run.for_each_batch(revisions, store.apply_revisions, store.compact)


def deduplicated_pitch_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of pitches deduplicated on all feed columns."""
    return PartitionedTable(
        spark, path, {**FEED_SCHEMA, "season": "int"}, sort_by=("game_date",)
    )


def append_deduplicated_pitches(
    pitches: DataFrame, path: str, run: StreamRun
) -> StreamingQuery:
    """Append streamed pitches, deduplicating against the table's full history.

    Duplicates share a game date and pitch id, so only stored rows for the batch's game dates are
    read; Parquet statistics let the scan skip the rest. The ids are counted separately, and full
    rows are shuffled only for ids that occur more than once.
    """
    table = deduplicated_pitch_table(pitches.sparkSession, path)

    def append_new_pitches(batch_df: DataFrame) -> None:
        game_dates = [
            row.game_date for row in batch_df.select("game_date").distinct().collect()
        ]
        date_filter = F.col("game_date").isin(
            [date.isoformat() for date in game_dates if date]
        )
        stored_df = table.read().where(
            build_season_filter({date and date.year for date in game_dates})
        )
        existing_df = stored_df.where(date_filter | F.isnull("game_date")).selectExpr(
            *FEED_SCHEMA, "true AS is_old"
        )
        combined_df = existing_df.union(batch_df.selectExpr("*", "false"))
        # Nearly all ids are distinct, so partial aggregation before the shuffle would only spill.
        grouped_ids = (
            combined_df.select("pitch_id", "is_old")
            .repartition("pitch_id")
            .groupBy("pitch_id")
        )
        duplicate_ids = grouped_ids.agg(
            F.expr("count(*) > 1 AND NOT min(is_old) AS repeats")
        ).where("repeats")
        marked_df = join_lookup(combined_df, duplicate_ids, ["pitch_id"], sparse=True)
        # A single aggregation deduplicates both within the batch and against stored rows.
        deduplicated_df = (
            marked_df.where("repeats")
            .groupBy(*FEED_SCHEMA)
            .agg(F.max("is_old").alias("is_old"))
        )
        unique_df = marked_df.where("repeats IS NULL").drop("repeats")
        table.append(
            with_season(unique_df.unionByName(deduplicated_df).where("NOT is_old"))
        )

    return run.for_each_batch(
        pitches.selectExpr(*FEED_SCHEMA), append_new_pitches, table.compact
    )
