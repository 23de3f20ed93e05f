"""Edge-case input tables generated from the smallest sample dataset."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from scoutline.sources.schemas import TABLE_SCHEMAS
from tests.support import data_dir

NON_NULLABLE_COLUMNS = {
    "pitches": {"pitch_id", "received_at"},
    "pitch_files": {"file_name", "csv_text"},
    "pitch_revisions": {"revision_id", "revised_at", "is_void", "pitch_id"},
    "players": {"key_mlbam"},
    "sprint_times": {"player_id", "season"},
    "half_splits": {"playerid", "season"},
    "model_cells": set(TABLE_SCHEMAS["model_cells"]),
    "saved_grades": {"batter", "season", "n_pitches"},
    "saved_draws": {"batter", "draw"},
    "player_picks": {"pick_id"},
}
TABLES_ALLOWING_DUPLICATES = (
    "pitches",
    "pitch_revisions",
    "sprint_times",
    "half_splits",
)


def _read_sample_table(table_name: str) -> pa.Table:
    return pq.read_table(f"{data_dir('sf0.001')}/{table_name}.parquet")


def _make_skewed_pitches(rows: list[dict], rng: random.Random) -> list[dict]:
    """Add three hot batter keys, outliers, and duplicates of one hard-hit ball (1/3 of all rows)."""
    hot_batters = sorted({row["batter"] for row in rows if row["batter"]})[:3]
    recent_rows = [
        row
        for row in rows
        if row["game_date"] and row["game_date"].year in (2022, 2024)
    ]
    rows = rows + [
        {**row, "batter": batter}
        for batter in hot_batters
        for row in rng.sample(recent_rows, 2200)
    ]
    hard_hit = next(
        row
        for row in reversed(rows)
        if all(
            row[column] is not None
            for column in TABLE_SCHEMAS["pitches"]
            if column != "des"
        )
        and row["launch_speed"] > 100
        and row["game_type"] == "R"
        and "2024-04" < row["game_date"].isoformat() < "2025"
    )
    outliers = [
        {**hard_hit, "pitch_id": -1, "batter": -1, "plate_x": 1e30, "plate_z": -1e30},
        {**hard_hit, "pitch_id": -2, "batter": -2, "balls": -1, "strikes": 7},
        {**hard_hit, "pitch_id": -3, "batter": -3, "description": "", "bb_type": ""},
        {
            **hard_hit,
            "pitch_id": -4,
            "batter": -3,
            "description": "ball",
            "launch_speed": 0.0,
        },
        {
            **hard_hit,
            "pitch_id": -5,
            "batter": -4,
            "bb_type": "ball",
            "launch_speed_angle": None,
        },
    ]
    return rows + outliers + [hard_hit] * (len(rows) // 2)


def _inject_dirty_data(
    table_name: str, rows: list[dict], rng: random.Random
) -> list[dict]:
    for row in rows:
        row_seeded_rng = random.Random(repr(row))
        for column in row:
            if (
                column not in NON_NULLABLE_COLUMNS[table_name]
                and row_seeded_rng.random() < 0.02
            ):
                row[column] = None
    if table_name in TABLES_ALLOWING_DUPLICATES:
        rows = rows + rng.sample(rows, len(rows) // 10)
    if table_name == "pitches":
        rows = _make_skewed_pitches(rows, rng)
    if table_name == "model_cells":
        rows = rng.sample(rows, len(rows) - 100)
        for row in rows[:100]:
            row["outcomes"] = []
        for row in rows[100:200]:
            row["outcomes"] = [
                {"bb_barrels": outcome, "p": 0.5}
                for outcome in ("unheard_of", "popup3")
            ]
    if table_name == "saved_grades":
        for row in rows[::3]:
            row.update(player_name=rows[1]["player_name"], idfg=rows[1]["idfg"])
        for row, edge_case_name in zip(
            rows[2::3], ("", " ", 'a "b", c\r\nd\\', "null", "#é😀")
        ):
            row["player_name"] = edge_case_name
    rng.shuffle(rows)
    return rows


def write_edge_case_tables(output_dir: Path) -> str:
    """Write each table as three Parquet part files with nulls, duplicates, skew and outliers."""
    rng = random.Random(1)
    for table_name in TABLE_SCHEMAS:
        sample = _read_sample_table(table_name)
        rows = _inject_dirty_data(table_name, sample.to_pylist(), rng)
        (output_dir / f"{table_name}.parquet").mkdir()
        for part in range(3):
            path = output_dir / f"{table_name}.parquet" / f"part-{part}.parquet"
            pq.write_table(pa.Table.from_pylist(rows[part::3], sample.schema), path)
    return str(output_dir)


def write_truncated_tables(output_dir: Path, n_rows: int) -> str:
    """Write the first ``n_rows`` rows of each sample table; 0 writes empty tables."""
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            _read_sample_table(table_name).slice(0, n_rows),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)
