"""Data quality checks for input defects that would silently change grades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutline.operators.lookup import join_lookup, join_null_safe
from scoutline.plans.draws import usable_targets
from scoutline.settings import GAME_TYPES, TRACKING_COLUMNS
from scoutline.sources.downloads import extract_download_records, parse_records
from scoutline.sources.schemas import DOWNLOAD_SCHEMA, FEED_SCHEMA
from scoutline.sources.scratch import materialize


def audit_downloads(downloads: DataFrame) -> DataFrame:
    """Report record counts, malformed records, unparseable values and schema drift per file."""
    feed_columns = F.lit(list(FEED_SCHEMA))

    def format_column_names(names: Column) -> Column:
        return F.when(F.col("kind") == "file", F.array_join(F.array_sort(names), ","))

    return (
        parse_records(extract_download_records(downloads))
        .groupBy("file_name")
        .agg(
            F.expr("count_if(kind != 'file') AS n_records"),
            F.expr("count_if(kind = 'pitch' AND n_fields < size(header)) AS n_short"),
            F.expr("count_if(kind = 'set_aside') AS n_long"),
            F.sum("n_bad_values").alias("n_bad_values"),
            F.max(format_column_names(F.array_except(feed_columns, "header"))).alias(
                "missing_columns"
            ),
            F.max(format_column_names(F.array_except("header", feed_columns))).alias(
                "extra_columns"
            ),
        )
    )


def extract_extra_column_values(stored_pitches: DataFrame) -> DataFrame:
    """Unpivot downloaded columns outside the feed schema into one row per non-null value."""
    typed_entries = (
        f"'{name}', string({name})"
        for name in DOWNLOAD_SCHEMA
        if name not in FEED_SCHEMA
    )
    explode_expr = (
        f"explode(map_concat(map({', '.join(typed_entries)}), other_columns))"
    )
    exploded = stored_pitches.selectExpr(
        "file_name",
        "pitch_id",
        "game_date",
        f"{explode_expr} AS (column_name, value_text)",
    )
    return exploded.where("value_text IS NOT NULL")


def audit_feed(pitches: DataFrame) -> DataFrame:
    """Count pitches, duplicates and rows failing each data quality check, per season."""
    defect_conditions = {
        "n_other_games": ~F.col("game_type").isin(*GAME_TYPES) | F.isnull("game_type"),
        "n_no_batter": F.isnull("batter"),
        "n_no_tracking": F.expr(
            " OR ".join(f"{name} IS NULL" for name in TRACKING_COLUMNS)
        ),
        "n_bad_count": F.expr(
            "(balls BETWEEN 0 AND 3 AND strikes BETWEEN 0 AND 2) IS NOT TRUE"
        ),
        "n_no_description": F.isnull("description"),
        "n_no_run_value": F.isnull("delta_run_exp"),
        "n_untracked_in_play": F.expr(
            "description = 'hit_into_play' AND launch_speed IS NULL"
        ),
    }
    counts = pitches.groupBy("season").agg(
        F.count("*").alias("n_pitches"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in defect_conditions.items()
        ),
    )
    # Count distinct IDs separately to avoid shuffling eight counters with every ID.
    id_counts = pitches.groupBy("season").agg(
        F.count_distinct("pitch_id").alias("n_ids")
    )
    return join_null_safe(counts, id_counts, ["season"], "inner").selectExpr(
        "season", "n_pitches", "n_pitches - n_ids AS n_repeats", *defect_conditions
    )


def audit_lookups(
    batters: DataFrame, players: DataFrame, sprint_times: DataFrame, splits: DataFrame
) -> DataFrame:
    """Flag which grading lookups would succeed for each (``season``, ``batter``) row."""
    registry = players.selectExpr(
        "key_mlbam AS batter",
        "true AS in_registry",
        "name_first IS NOT NULL AND name_last IS NOT NULL AS has_name",
        "key_fangraphs IS NOT NULL AS has_external_id",
        "key_fangraphs AS idfg",
    )
    sprint_lookup = (
        sprint_times.where("hp_to_1b IS NOT NULL")
        .selectExpr("season", "player_id AS batter", "true AS has_sprint_time")
        .distinct()
    )
    targets = usable_targets(splits).selectExpr("season", "idfg", "true AS has_target")
    joined = batters.join(sprint_lookup, ["season", "batter"], "left").join(
        registry, "batter", "left"
    )
    flags = [
        "in_registry",
        "has_name",
        "has_external_id",
        "has_sprint_time",
        "has_target",
    ]
    audited = join_lookup(materialize(joined, "batters"), targets, ["season", "idfg"])
    return audited.fillna(False, flags).select(*batters.columns, *flags)
