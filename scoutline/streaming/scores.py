"""Streaming jobs that incrementally update pitch scores and season aggregates.

A pitch can arrive arbitrarily late, so there is no watermark. The state holds one row per output
key rather than per pitch, and Spark partially aggregates each micro-batch before the shuffle. The
tables receive full updated totals, never deltas, so writes are idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoutline.models.pitch_models import PitchModels
from scoutline.plans.batters import filter_known_batters
from scoutline.plans.prepare import select_and_label, select_pitches
from scoutline.plans.run_values import compute_average_run_value
from scoutline.plans.scoring import with_power_and_contact
from scoutline.settings import MIN_QUALIFYING_PITCHES
from scoutline.sources.partitioned_table import (
    BucketedTable,
    PartitionedTable,
    build_season_filter,
    get_distinct_seasons,
)
from scoutline.sources.schemas import to_ddl
from scoutline.streaming.runs import StreamRun

BATTER_BUCKETS = 8

_SCORED_PITCH_SCHEMA = {
    "pitch_id": "bigint",
    "batter": "bigint",
    "game_date": "date",
    "decision": "int",
    "contact": "int",
    "count_state": "string",
    "pitch_result": "string",
    "xev": "double",
    "pow_score": "double",
    "con_score": "double",
}
_RESULT_KEY_SCHEMA = {
    "season": "int",
    "count_state": "string",
    "pitch_result": "string",
}
_BATTER_KEY_SCHEMA = {"season": "int", "batter": "bigint"}


def _score_pitches(pitches_df: DataFrame, models: PitchModels) -> DataFrame:
    return with_power_and_contact(models.predict(select_and_label(pitches_df)))


def _start_upsert_stream(
    totals_df: DataFrame, table: PartitionedTable, keys: Sequence[str], run: StreamRun
) -> StreamingQuery:
    updates_df = totals_df.select(
        *(name for name in totals_df.columns if name in table.schema)
    )
    return run.for_each_change(
        updates_df, lambda batch_df: table.upsert(batch_df, keys)
    )


def read_scored_pitches(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows committed by ``append_scored_pitches``."""
    return spark.read.schema(to_ddl(_SCORED_PITCH_SCHEMA)).parquet(path)


def append_scored_pitches(
    pitches_df: DataFrame, models: PitchModels, path: str, run: StreamRun
) -> StreamingQuery:
    """Label pitches, score power and contact, and append to Spark's exactly-once file sink."""
    scored_df = _score_pitches(pitches_df, models).selectExpr(*_SCORED_PITCH_SCHEMA)
    return run.start(scored_df.writeStream.format("parquet").option("path", path))


def run_value_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of current run values by season, count state and pitch result."""
    return PartitionedTable(
        spark, path, {**_RESULT_KEY_SCHEMA, "n_pitches": "bigint", "crv": "double"}
    )


def track_run_values(
    pitches_df: DataFrame, path: str, run: StreamRun
) -> StreamingQuery:
    """Start a stream that upserts average run values into ``run_value_table``."""
    keys = list(_RESULT_KEY_SCHEMA)
    run_values_df = compute_average_run_value(
        select_and_label(pitches_df).where("season IS NOT NULL"), keys, "crv"
    )
    return _start_upsert_stream(
        run_values_df, run_value_table(pitches_df.sparkSession, path), keys, run
    )


def batter_line_table(
    spark: SparkSession, path: str, n_buckets: int = BATTER_BUCKETS
) -> BucketedTable:
    """Return the table of season-to-date power and contact stats for each batter."""
    count_fields = dict.fromkeys(("n_pitches", "n_swings"), "bigint")
    score_fields = dict.fromkeys(("pow_score", "con_score", "max_ev"), "double")
    return BucketedTable(
        spark, path, {**_BATTER_KEY_SCHEMA, **count_fields, **score_fields}, n_buckets
    )


def track_batter_lines(
    pitches_df: DataFrame,
    models: PitchModels,
    path: str,
    run: StreamRun,
    n_buckets: int = BATTER_BUCKETS,
) -> StreamingQuery:
    """Start a stream that upserts into ``batter_line_table``, rewriting only changed buckets."""
    keys = list(_BATTER_KEY_SCHEMA)
    batter_stats_df = (
        _score_pitches(
            filter_known_batters(pitches_df).where("season IS NOT NULL"), models
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_pitches"),
            F.sum("decision").alias("n_swings"),
            F.avg("pow_score").alias("pow_score"),
            F.avg("con_score").alias("con_score"),
            F.max("launch_speed").alias("max_ev"),
        )
    )
    return _start_upsert_stream(
        batter_stats_df,
        batter_line_table(pitches_df.sparkSession, path, n_buckets),
        keys,
        run,
    )


def qualifier_table(
    spark: SparkSession, path: str, n_buckets: int = BATTER_BUCKETS
) -> BucketedTable:
    """Return the table of pitch counts and qualification dates by season and batter."""
    schema = {**_BATTER_KEY_SCHEMA, "n_pitches": "bigint", "qualified_on": "date"}
    return BucketedTable(spark, f"{path}/status", schema, n_buckets)


def track_qualifiers(
    pitches_df: DataFrame,
    path: str,
    run: StreamRun,
    qualifier: int = MIN_QUALIFYING_PITCHES,
    n_buckets: int = BATTER_BUCKETS,
) -> StreamingQuery:
    """Start a stream that upserts each batter's qualification status into ``qualifier_table``.

    A late-arriving pitch can move the qualification date earlier, so updated daily counts are
    appended to a separate changelog and each affected batter's running total is recomputed (over
    at most 366 days). Counts only increase, so the maximum logged for a day is its current count.
    """
    spark = pitches_df.sparkSession
    keys = list(_BATTER_KEY_SCHEMA)
    status_table = qualifier_table(spark, path, n_buckets)
    daily_schema = {**_BATTER_KEY_SCHEMA, "game_date": "date", "n_pitches": "bigint"}
    daily_table = PartitionedTable(spark, f"{path}/daily", daily_schema)

    def process_batch(batch_df: DataFrame) -> None:
        daily_table.append(batch_df)
        changelog_df = (
            daily_table.read()
            .where(build_season_filter(get_distinct_seasons(batch_df)))
            .join(batch_df, keys, "left_semi")
        )
        latest_counts_df = changelog_df.groupBy(*keys, "game_date").agg(
            F.max("n_pitches").alias("n_pitches")
        )
        running_total = F.sum("n_pitches").over(
            Window.partitionBy(*keys).orderBy("game_date")
        )
        status_df = (
            latest_counts_df.withColumn(
                "qualified_on", F.when(running_total >= qualifier, F.col("game_date"))
            )
            .groupBy(*keys)
            .agg(
                F.sum("n_pitches").alias("n_pitches"),
                F.min("qualified_on").alias("qualified_on"),
            )
        )
        status_table.upsert(status_df, keys)

    valid_pitches_df = filter_known_batters(select_pitches(pitches_df)).where(
        "season IS NOT NULL"
    )
    daily_counts_df = valid_pitches_df.groupBy(*keys, "game_date").agg(
        F.count("*").alias("n_pitches")
    )
    return run.for_each_change(daily_counts_df, process_batch, daily_table.compact)
