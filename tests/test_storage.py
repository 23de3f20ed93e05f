"""Tests for atomic output replacement, recovery from failed writes and lossless round trips."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from scoutline.plans.prepare import select_pitches
from scoutline.session import run_steps_concurrently
from scoutline.settings import Period
from scoutline.sources import csv_files, files, partitioned_table, scratch, versions
from scoutline.sources.csv_files import publish_csv, read_published_csv
from scoutline.sources.inputs import read_input, read_pitches
from scoutline.sources.partitioned_table import BucketedTable, PartitionedTable
from scoutline.sources.pitch_store import PitchStore
from tests.support import (
    make_df,
    make_pitch,
    get_physical_plan,
    make_revision,
    make_input_df,
    values,
    work_done,
)

LAST_YEAR = date(2023, 6, 1)


@pytest.fixture
def store(spark, tmp_path):
    """Return a store with pitches 1 (duplicated) and 2 in 2024, 3 in 2023 and 4 with no date."""
    rows = [
        make_pitch(1),
        make_pitch(1),
        make_pitch(2),
        make_pitch(3, game_date=LAST_YEAR),
        make_pitch(4, game_date=None),
    ]
    pitch_store = PitchStore(spark, str(tmp_path))
    pitch_store.replace(make_input_df(spark, "pitches", rows))
    return pitch_store


def list_season_files(store, season):
    return {
        name
        for name in store.pitches().inputFiles()
        if f"kind=pitch/season={season}" in name
    }


def test_csv_round_trip_preserves_values(spark, tmp_path):
    strings = [
        None,
        "",
        " padded ",
        'a "b", c',
        "two\nlines",
        "cr\r\nlf\r",
        "back\\",
        '\\"',
        "#é😀",
    ]
    strings += ["null", "NaN", '""', '"', "\t"]
    numbers = [None, 0.1 + 0.2, 5e-324, -1.7976931348623157e308, 1e22]
    rows = [(text, 2**63 - 1 - i, numbers[i % 5]) for i, text in enumerate(strings)]
    publish_csv(
        make_df(spark, rows, "name string, id long, x double").coalesce(1),
        str(tmp_path),
    )
    assert read_published_csv(spark, str(tmp_path)).collect() == rows


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    path = str(tmp_path)
    first_version = publish_csv(spark.range(3), path)
    with pytest.raises(Exception, match="disk lost"):
        publish_csv(
            spark.range(9).selectExpr("if(id = 8, raise_error('disk lost'), id) AS id"),
            path,
        )
    assert values(read_published_csv(spark, path), "id") == [0, 1, 2]

    publish_csv(spark.range(1), path)
    assert values(read_published_csv(spark, path), "id") == [0]
    assert (
        first_version.folder in versions.list_superseded_folders(spark, path)
        and Path(first_version.folder).exists()
    )


def test_publish_fails_on_concurrent_write_conflict(spark, tmp_path):
    def slow_write(folder):
        spark.range(1).write.parquet(folder)
        publish_csv(spark.range(2), str(tmp_path))
        return {}

    with pytest.raises(RuntimeError, match="Another job"):
        versions.publish(spark, str(tmp_path), slow_write)
    assert read_published_csv(spark, str(tmp_path)).count() == 2


def test_external_csv_columns_are_matched_by_header(spark, tmp_path):
    # The player names and stats are synthetic test data.
    path = tmp_path / "splits.csv"
    path.write_text(
        '\ufeffName,wRC+,PA,PlayerId\r\n"Doe, J.",101.5,251,7\r\nRoe,NaN,,8.0\r\n'
    )
    splits = read_input(spark, str(path), "half_splits", season=2022)
    assert splits.collect() == [(7, 2022, 251, 101.5), (8, 2022, None, None)]
    with pytest.raises(ValueError, match="lack the columns ops"):
        read_input(
            spark, str(path), "half_splits", extra={"ops": "double"}, required=["ops"]
        )
    with pytest.raises(FileNotFoundError, match="No half_splits found"):
        read_input(spark, str(tmp_path / "absent.csv"), "half_splits")


def test_nan_is_read_as_null(spark, tmp_path):
    path = str(tmp_path / "pitches")
    make_input_df(
        spark, "pitches", [make_pitch(1, launch_speed=float("nan"))]
    ).write.parquet(path)
    assert values(read_pitches(spark, path), "launch_speed") == [None]


def test_scratch_uses_checkpoint_dir_and_requires_it_on_a_cluster(spark):
    assert scratch.scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=yarn_context))


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), {"season": "int", "batter": "int", "n": "int"}
    )
    schema = "season int, batter int, n int"
    keys = ["season", "batter"]
    table.upsert(
        make_df(spark, [(2023, 1, 5), (2024, 1, 5), (2024, 2, 5)], schema), keys
    )
    files_2023 = {name for name in table.read().inputFiles() if "season=2023" in name}
    table.upsert(make_df(spark, [(2024, 2, 6), (2024, 3, 1)], schema), keys)
    assert values(table.read(), *keys, "n") == [
        (2023, 1, 5),
        (2024, 1, 5),
        (2024, 2, 6),
        (2024, 3, 1),
    ]
    assert files_2023 <= set(table.read().inputFiles())


def test_replace_partitions_rejects_stale_snapshot(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), {"season": "int", "batter": "int"})
    first_df, second_df = (
        make_df(spark, [(2024, n)], "season int, batter int") for n in (1, 2)
    )
    table.append(first_df)
    stale_snapshot = table.snapshot()
    table.append(second_df)
    with pytest.raises(RuntimeError, match="Another job has changed"):
        table.replace_partitions(
            stale_snapshot.rows, stale_snapshot.partitions, stale_snapshot
        )
    assert values(table.read(), "batter") == [1, 2]


def test_replace_drops_seasons_missing_from_input(spark, store):
    assert values(store.pitches(), "season") == [None, 2023, 2024, 2024, 2024]
    store.replace(make_input_df(spark, "pitches", [make_pitch(9)]))
    assert values(store.pitches(), "pitch_id", "season") == [(9, 2024)]


def test_stored_pitches_are_sorted_by_date(spark, store):
    rows = [make_pitch(day, game_date=date(2024, 6, day)) for day in (9, 2, 5)]
    store.replace(make_input_df(spark, "pitches", rows).coalesce(1))
    assert [row.pitch_id for row in store.pitches().collect()] == [2, 5, 9]


def test_period_filter_prunes_partitions_and_has_inclusive_bounds(
    spark, store, tmp_path
):
    period = Period(date(2024, 6, 1), LAST_YEAR)
    filtered_df = select_pitches(read_pitches(spark, str(tmp_path)), period)
    (partition_filters,) = (
        line
        for line in get_physical_plan(filtered_df).splitlines()
        if "PartitionFilters" in line
    )
    assert ">= 2023" in partition_filters and "<= 2024" in partition_filters
    assert values(filtered_df, "pitch_id") == [1, 1, 2, 3]


def test_files_are_ingested_exactly_once_after_failed_attempt(spark, store):
    file_rows = [
        ("a.csv", "pitch_id\n1\n7"),
        ("a.csv", "pitch_id\n1\n7"),
        ("b.csv", "pitch_id\n7"),
    ]
    downloads = make_input_df(spark, "pitch_files", file_rows).repartition(2)
    failing_expr = F.expr("if(file_name = 'b.csv', raise_error('disk lost'), csv_text)")
    with pytest.raises(Exception, match="disk lost"):
        store.add_downloads(downloads.withColumn("csv_text", failing_expr))
    assert store.pitches().count() == 5

    for _ in range(2):
        store.add_downloads(downloads)
        assert values(store.pitches(), "pitch_id") == [1, 1, 1, 2, 3, 4, 7, 7]
    store.compact()
    assert values(store.pitches(), "pitch_id") == [1, 1, 1, 2, 3, 4, 7, 7]
    assert values(store.loaded_files(), "file_name") == ["a.csv", "b.csv"]


def test_apply_revisions_is_idempotent_and_rewrites_only_affected_partitions(
    spark, store
):
    revisions = [
        make_revision(12, pitch_id=1, day=1, is_void=True),
        make_revision(10, pitch_id=1, day=2, batter=5),
        make_revision(11, pitch_id=1, day=2, batter=None),
        make_revision(13, pitch_id=2, day=1, is_void=True),
        make_revision(14, pitch_id=4, day=1),
        make_revision(15, pitch_id=8, day=1),
        make_revision(16, pitch_id=9, day=1, is_void=True),
    ]
    expected = [
        (1, None, 2024, 11),
        (3, 1, 2023, None),
        (4, 1, 2024, 14),
        (8, 1, 2024, 15),
    ]
    files_2023 = list_season_files(store, 2023)
    files_2024_by_run = []
    for _ in range(2):
        store.apply_revisions(make_input_df(spark, "pitch_revisions", revisions))
        assert (
            values(store.pitches(), "pitch_id", "batter", "season", "revision_id")
            == expected
        )
        assert "Join" not in get_physical_plan(store.pitches())
        files_2024_by_run.append(list_season_files(store, 2024))
    assert (
        list_season_files(store, 2023) == files_2023
        and files_2024_by_run[0] == files_2024_by_run[1]
    )


def test_older_revision_does_not_restore_voided_pitch(spark, store):
    for revision in (
        make_revision(1, pitch_id=3, day=9, is_void=True),
        make_revision(2, pitch_id=3, day=1),
    ):
        store.apply_revisions(make_input_df(spark, "pitch_revisions", [revision]))
        assert values(store.pitches(), "pitch_id") == [1, 1, 2, 4]


def test_shuffle_size_scales_with_revision_count_not_table_size(
    spark, tmp_path, as_if_large
):
    store = PitchStore(spark, str(tmp_path))
    store.replace(
        spark.range(50_000).selectExpr(
            "id AS pitch_id", "date'2024-06-01' AS game_date"
        )
    )
    revisions = [
        make_revision(n, pitch_id=100 * n, day=1, is_void=n < 5) for n in range(50)
    ]
    with work_done(spark) as metrics:
        store.apply_revisions(make_input_df(spark, "pitch_revisions", revisions))
    assert 0 < metrics["shuffled"] <= 20 * len(revisions)
    assert store.pitches().selectExpr("count(*)", "count(revision_id)").first() == (
        49_995,
        45,
    )


def test_single_batter_upsert_rewrites_one_bucket(spark, tmp_path):
    schema = {"season": "int", "batter": "bigint", "n": "int"}
    keys = ["season", "batter"]
    table = BucketedTable(spark, str(tmp_path), schema, buckets=8)
    table.upsert(
        spark.range(200).selectExpr("2024 AS season", "id AS batter", "1 AS n"), keys
    )
    files_before = set(table.read().inputFiles())
    table.upsert(make_df(spark, [(2024, 7, 5)], "season int, batter long, n int"), keys)
    assert (
        len(files_before) == 8
        and len(files_before - set(table.read().inputFiles())) == 1
    )
    assert table.read().selectExpr("count(*)", "sum(n)").first() == (200, 204)


def test_latest_version_is_resolved_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    exists_calls, original_exists = [], files.exists
    for n_versions in (10, 5000):
        for version in range(1, n_versions):
            (tmp_path / str(n_versions) / f"version={version:09d}").mkdir(parents=True)
        path = str(tmp_path / str(n_versions))
        published = versions.publish(spark, path, lambda folder: {})
        with monkeypatch.context() as patch:
            patch.delattr(files, "matching_names")
            patch.setattr(
                files,
                "exists",
                lambda *args: exists_calls.append(args) or original_exists(*args),
            )
            assert versions.get_latest(
                spark, path
            ) == published and published.folder.endswith(str(n_versions))
    assert len(exists_calls) == 4


def test_job_scratch_cleans_up_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3), "lasting")
    with scratch.job_scratch(spark):
        (job_df,) = run_steps_concurrently(
            spark, lambda: scratch.materialize(outer_df, "passing")
        )
        assert files.exists(spark, job_df.inputFiles()[0])
    assert not files.exists(spark, job_df.inputFiles()[0]) and outer_df.count() == 3


def test_single_partition_csv_is_split_for_parallel_reads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "MAX_FILE_ROWS", 100)
    publish_csv(
        spark.range(0, 450, 1, 1).selectExpr("id", "'two\nlines' AS name"),
        str(tmp_path),
    )
    df = read_published_csv(spark, str(tmp_path))
    assert values(df.groupBy(F.input_file_name()).count(), "count") == [
        50,
        100,
        100,
        100,
        100,
    ]
    assert df.rdd.getNumPartitions() > 1 and values(df, "id") == list(range(450))


def test_compressed_csv_is_about_half_the_size_and_round_trips(spark, tmp_path):
    df = spark.range(0, 5000, 1, 2).selectExpr("id", "xxhash64(id) / 1e17 AS x")
    uncompressed_dir = publish_csv(df, str(tmp_path / "plain")).folder
    compressed_dir = publish_csv(df, str(tmp_path / "packed"), compressed=True).folder
    assert files.size_in_bytes(spark, compressed_dir) < 0.55 * files.size_in_bytes(
        spark, uncompressed_dir
    )
    assert (
        sorted(read_published_csv(spark, str(tmp_path / "packed")).collect())
        == df.collect()
    )


def test_write_limits_split_size_and_restores_session_conf(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioned_table, "SORTABLE_SPLIT_BYTES", 1024**2)
    session = spark.newSession()
    conf_key = "spark.sql.files.maxPartitionBytes"
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    source_df = session.range(0, 40, 1, 4).selectExpr("2024 AS season", "id")
    table = PartitionedTable(
        session, str(tmp_path / "table"), {"season": "int", "id": "bigint"}
    )
    table.replace(scratch.write_and_read_parquet(source_df, str(tmp_path / "source")))
    assert len(table.read().inputFiles()) == 4 and values(table.read(), "id") == list(
        range(40)
    )
    assert session.conf.get(conf_key, None) is None


def test_repeated_keys_add_little_to_compressed_csv_size(spark, tmp_path):
    df = spark.range(0, 5000, 1, 1).selectExpr(
        "xxhash64(id DIV 200) AS key", "rand(1) AS x"
    )
    with_key_dir = publish_csv(df, str(tmp_path / "keyed"), compressed=True).folder
    without_key_dir = publish_csv(
        df.drop("key"), str(tmp_path / "bare"), compressed=True
    ).folder
    assert files.size_in_bytes(spark, with_key_dir) < 1.3 * files.size_in_bytes(
        spark, without_key_dir
    )


def test_revisions_are_shuffled_once_when_no_stored_revisions_conflict(spark, store):
    revisions = [make_revision(n, pitch_id=n, day=1) for n in range(1, 501)]
    with work_done(spark) as metrics:
        store.apply_revisions(make_input_df(spark, "pitch_revisions", revisions))
    assert len(revisions) <= metrics["shuffled"] < 1.5 * len(revisions)
    assert values(store.pitches(), "revision_id") == list(range(1, 501))
    assert all(
        name.endswith(".zstd.parquet") for name in list_season_files(store, 2024)
    )
