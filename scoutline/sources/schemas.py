"""Explicit schemas, as ordered mappings from column name to SQL type. Nothing is inferred."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from scoutline.settings import SKILLS

Schema = Mapping[str, str]

FEED_SCHEMA = {
    "pitch_id": "bigint",
    "game_date": "date",
    "game_type": "string",
    "home_team": "string",
    "batter": "bigint",
    "balls": "int",
    "strikes": "int",
    "description": "string",
    "release_speed": "double",
    "pfx_x": "double",
    "pfx_z": "double",
    "plate_x": "double",
    "plate_z": "double",
    "launch_speed": "double",
    "launch_angle": "double",
    "bb_type": "string",
    "launch_speed_angle": "int",
    "delta_run_exp": "double",
    "woba_value": "double",
    "woba_denom": "double",
    "estimated_woba_using_speedangle": "double",
}

_SPARSE_COLUMNS = ("launch_speed",)

# The typed columns of a download. Any other columns are kept as strings.
DOWNLOAD_SCHEMA = {**FEED_SCHEMA, "game_pk": "bigint", "des": "string"}

ESTIMATES_SCHEMA = {
    f"{skill}_{suffix}": "double"
    for skill in SKILLS
    for suffix in (
        "bayes",
        "ci_lower",
        "ci_upper",
        "bayes_grade",
        "ci_lower_grade",
        "ci_upper_grade",
    )
}

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "pitches": {**DOWNLOAD_SCHEMA, "received_at": "timestamp"},
    "pitch_files": {"file_name": "string", "csv_text": "string"},
    "pitch_revisions": {
        "revision_id": "bigint",
        "revised_at": "timestamp",
        "is_void": "boolean",
        **FEED_SCHEMA,
    },
    "players": {
        "key_mlbam": "bigint",
        "key_fangraphs": "bigint",
        "name_first": "string",
        "name_last": "string",
    },
    "sprint_times": {"player_id": "bigint", "season": "int", "hp_to_1b": "double"},
    "half_splits": {
        "playerid": "bigint",
        "season": "int",
        "pa": "int",
        "wrc_plus": "double",
    },
    "model_cells": {
        "zone_x": "int",
        "zone_z": "int",
        "balls": "int",
        "strikes": "int",
        "p_swing": "double",
        "p_called": "double",
        "p_contact": "double",
        "ev_base": "double",
        "ev_slope": "double",
        "outcomes": "array<struct<bb_barrels:string,p:double>>",
    },
    "saved_grades": {
        "batter": "bigint",
        "season": "int",
        "player_name": "string",
        "idfg": "bigint",
        "n_pitches": "bigint",
        "speed_grade": "double",
        "ovr_grade": "double",
        **ESTIMATES_SCHEMA,
    },
    "saved_draws": {
        "batter": "bigint",
        "draw": "int",
        "player_name": "string",
        "speed_grade": "double",
        **{f"{skill}_draw": "double" for skill in SKILLS},
        "wrc_plus": "double",
    },
    "player_picks": {
        "pick_id": "bigint",
        "season": "int",
        "player_names": "array<string>",
    },
}


def quoted(name: str) -> str:
    """Quote a column name with backticks for use in SQL expressions."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select exactly the schema's columns, in order. Missing columns and NaN values become null."""
    source_columns = set(df.columns)

    def build_column_expr(name: str, data_type: str) -> str:
        if name not in source_columns:
            return f"CAST(NULL AS {data_type})"
        if name in _SPARSE_COLUMNS:
            # Unlike nanvl, multiplication allows predicate pushdown of a later IS NOT NULL filter.
            return f"{name} * if(isnan({name}), NULL, 1D)"
        return f"nanvl({quoted(name)}, NULL)" if data_type == "double" else quoted(name)

    return df.selectExpr(
        *(
            f"{build_column_expr(*field)} AS {quoted(field[0])}"
            for field in schema.items()
        )
    )
