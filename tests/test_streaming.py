"""Tests that streaming output is unaffected by micro-batch boundaries, restarts and replays."""

import os
import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from scoutline.models.pitch_models import CellModels
from scoutline.queries import feed_sql, streams_sql
from scoutline.sources.downloads import stream_downloads
from scoutline.sources.pitch_store import PitchStore
from scoutline.sources.schemas import FEED_SCHEMA
from scoutline.sources.tables import read_table, stream_table
from scoutline.streaming import feed, scores
from scoutline.streaming.runs import StreamRun
from tests.support import (
    assert_same_rows,
    make_pitch,
    run_sql,
    make_input_df,
    values,
    work_done,
)


def delete_last_commit(run):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = Path(run.checkpoint, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "progress"), upkeep_every=2)


@pytest.fixture
def deliver_roughly(spark, awkward_dir, tmp_path, run):
    """Run a streaming job on a table's first file, simulate a crash, then restart with the rest."""

    def run_with_restart(table_name, start_query):
        input_dir = tmp_path / f"{table_name}.parquet"
        input_dir.mkdir()
        first_file, *remaining_files = sorted(
            Path(awkward_dir, input_dir.name).iterdir()
        )
        for new_files in ([first_file], remaining_files):
            for path in new_files:
                shutil.copy(path, input_dir)
            start_query(
                stream_table(spark, str(tmp_path), table_name, files_per_batch=1)
            ).awaitTermination()
            delete_last_commit(run)

    return run_with_restart


@pytest.fixture
def models(spark, awkward_dir):
    return CellModels(read_table(spark, awkward_dir, "model_cells"))


def test_scored_pitches_are_appended_once(
    spark, awkward_dir, deliver_roughly, models, out, run
):
    deliver_roughly(
        "pitches", lambda df: scores.append_scored_pitches(df, models, out, run)
    )
    expected = run_sql(streams_sql.STREAM_SCORE_PITCHES, awkward_dir)
    assert_same_rows(scores.read_scored_pitches(spark, out), expected)


def test_run_values_do_not_double_count(spark, awkward_dir, deliver_roughly, out, run):
    deliver_roughly("pitches", lambda df: scores.track_run_values(df, out, run))
    expected = run_sql(streams_sql.STREAM_RUN_VALUES, awkward_dir)
    assert_same_rows(scores.run_value_table(spark, out).read(), expected)


def test_batter_lines_do_not_double_count(
    spark, awkward_dir, deliver_roughly, models, out, run
):
    deliver_roughly(
        "pitches", lambda df: scores.track_batter_lines(df, models, out, run)
    )
    expected = run_sql(streams_sql.STREAM_BATTER_SCORES, awkward_dir)
    assert_same_rows(scores.batter_line_table(spark, out).read(), expected)


def test_qualifier_dates_do_not_double_count(
    spark, awkward_dir, deliver_roughly, out, run
):
    deliver_roughly("pitches", lambda df: scores.track_qualifiers(df, out, run))
    expected = run_sql(streams_sql.STREAM_QUALIFIER_DATES, awkward_dir)
    assert_same_rows(scores.qualifier_table(spark, out).read(), expected)


def test_pitches_are_deduplicated_across_restarts(
    spark, awkward_dir, deliver_roughly, out, run
):
    deliver_roughly(
        "pitches", lambda df: feed.append_deduplicated_pitches(df, out, run)
    )
    expected = run_sql(streams_sql.STREAM_DEDUPLICATE_PITCHES, awkward_dir)
    assert_same_rows(
        feed.deduplicated_pitch_table(spark, out).read().drop("season"), expected
    )


def test_merges_out_of_order_revisions(spark, awkward_dir, deliver_roughly, out, run):
    store = PitchStore(spark, out)
    store.replace(read_table(spark, awkward_dir, "pitches"))
    deliver_roughly("pitch_revisions", lambda df: feed.apply_revisions(df, store, run))
    stored_df = store.pitches().selectExpr(
        *FEED_SCHEMA, "revision_id IS NOT NULL AS is_revised"
    )
    assert_same_rows(stored_df, run_sql(feed_sql.MERGE_PITCH_REVISIONS, awkward_dir))


def test_late_arriving_pitch_moves_qualifying_date_earlier(spark, tmp_path, out, run):
    input_dir = tmp_path / "pitches.parquet"
    input_dir.mkdir()
    for batch_id, (days, expected_day) in enumerate(
        [((5, 9), None), ((20,), 20), ((1,), 9)]
    ):
        rows = [make_pitch(day, game_date=date(2024, 6, day)) for day in days]
        pq.write_table(
            make_input_df(spark, "pitches", rows).toArrow(),
            input_dir / f"{batch_id}.parquet",
        )
        pitches = stream_table(spark, str(tmp_path), "pitches")
        scores.track_qualifiers(pitches, out, run, qualifier=3).awaitTermination()
        (qualified_on,) = values(
            scores.qualifier_table(spark, out).read(), "qualified_on"
        )
        assert (qualified_on and qualified_on.day) == expected_day


def test_downloads_are_ingested_exactly_once_regardless_of_file_age(
    spark, tmp_path, out, run
):
    input_dir = tmp_path / "downloads"
    store = PitchStore(spark, out)
    input_dir.mkdir()
    for name, text in (
        ("a.csv", "pitch_id\n1\n2,3"),
        ("b.csv", "balls,pitch_id\n0,1\n0,4"),
    ):
        (input_dir / name).write_text(text)
        if name == "b.csv":
            os.utime(input_dir / name, (1e9, 1e9))
        (input_dir / f"{name}.bak").write_text(text)
        feed.load_downloads(
            stream_downloads(spark, str(input_dir)), store, run
        ).awaitTermination()
        delete_last_commit(run)
    loaded = values(store.pitches(), "file_name", "pitch_id")
    assert loaded == [("a.csv", 1), ("b.csv", 1), ("b.csv", 4)]
    assert store.set_aside().collect() == [("a.csv", "2,3")]


def test_deduplication_does_not_shuffle_full_rows_for_unique_pitches(spark, out):
    double_cols = [name for name, dtype in FEED_SCHEMA.items() if dtype == "double"]
    template_df = make_input_df(spark, "pitches", [make_pitch(1)]).drop(
        "pitch_id", *double_cols
    )
    measurement_exprs = (
        f"xxhash64(id % 20000, '{name}') / 1e17 AS {name}" for name in double_cols
    )
    base_df = spark.range(20_100).crossJoin(template_df.hint("broadcast"))
    batch_df = base_df.selectExpr("*", "id % 20000 AS pitch_id", *measurement_exprs)
    single_batch_run = SimpleNamespace(
        for_each_batch=lambda df, handler, upkeep: handler(df)
    )
    with work_done(spark) as metrics:
        feed.append_deduplicated_pitches(batch_df, out, single_batch_run)
    assert metrics["shuffled_bytes"] < 30 * 20_000
    assert values(feed.deduplicated_pitch_table(spark, out).read(), "pitch_id") == list(
        range(20_000)
    )
