"""Tests for ingesting CSV downloads, using Python's csv module as the reference."""

import csv
import io
import math
import random
from collections import Counter
from datetime import date
from decimal import Decimal
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from scoutline.jobs import ingest
from scoutline.plans.audits import audit_downloads
from scoutline.queries import feed, streams
from scoutline.sources import downloads
from scoutline.sources.schemas import FEED_SCHEMA
from tests.support import data_dir, make_input_df, values

NULL_VALUES = ("", "NA", "NaN", "null")

# Synthetic test files that are deliberately malformed.
EDGE_CASE_FILES = {
    "plain.csv": "pitch_id,balls,game_date\n1,6.0,2024-05-01\n2,1.5,2024-02-30\n3,x,2024",
    "moved a+b%.csv": (
        '\ufeff\r\n"balls",spin,pitch_id\r\n\r\n2,9,9007199254740993.0\r\n3\r\n1,2,3,4\r\n'
    ),
    "quotes.csv": (
        'description,home_team,pitch_id\n"a,""b""\r\nc", X ,5\nsay "hi","",6\n"x"y,NA,7\n,,\n""'
    ),
    "n[1]{é}.csv": "plate_x,strikes\n1e2,+2\n-.5,3000000000\n1f,null\nInfinity,NaN\n2.,-0\n",
    "huge.csv": "plate_x,plate_z\n1e999,-1e999\n1e308,1e-999",
    "tall header.csv": 'pitch_id,"spin\nrate",balls\n1,2,3\n4,5,0\n',
    "long.csv": 'pitch_id,description\n8,"'
    + 'ab"",\n' * 50_000
    + '"\n9,"never closed\n10,x',
    "many.csv": "pitch_id\n" + "\n".join(map(str, range(1500))),
    "header.csv": "pitch_id,Batter\n",
    "empty.csv": "",
    "old.csv.bak": "pitch_id\n99\n",
}


def cast_value(text, dtype):
    if text in NULL_VALUES:
        return None
    if dtype == "string":
        return text
    try:
        if dtype == "date":
            return date.fromisoformat(text)
        if dtype == "double":
            return float(text) if math.isfinite(float(text)) else None
        number = Decimal(text)
    except (ValueError, ArithmeticError):
        return None
    is_valid_integer = number % 1 == 0 and abs(number) < 2 ** (
        31 if dtype == "int" else 63
    )
    return int(number) if is_valid_integer else None


def parse_expected_rows(files):
    """Return Counters of the expected stored rows (file name, feed columns, season) and audit rows."""
    csv.field_size_limit(10**7)
    stored_rows, audit_rows = [], []
    for name, text in files.items():
        if not name.endswith(".csv"):
            continue
        csv_rows = [
            r for r in csv.reader(io.StringIO(text.lstrip("\ufeff"), newline="")) if r
        ]
        header, *records = csv_rows or [[]]
        n_invalid = 0
        for fields in (dict(zip(header, r)) for r in records if len(r) <= len(header)):
            row = {
                column: cast_value(fields.get(column, ""), dtype)
                for column, dtype in FEED_SCHEMA.items()
            }
            n_invalid += sum(
                row[c] is None and fields.get(c, "") not in NULL_VALUES
                for c in FEED_SCHEMA
            )
            stored_rows.append(
                (name, *row.values(), row["game_date"] and row["game_date"].year)
            )
        n_short = sum(len(r) < len(header) for r in records)
        n_long = sum(len(r) > len(header) for r in records)
        missing_cols, extra_cols = (
            ",".join(sorted({*a} - {*b}))
            for a, b in ((FEED_SCHEMA, header), (header, FEED_SCHEMA))
        )
        audit_rows.append(
            (name, len(records), n_short, n_long, n_invalid, missing_cols, extra_cols)
        )
    return Counter(stored_rows), Counter(audit_rows)


def count_row_occurrences(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def sample():
    input_dir = data_dir("sf0.01")
    files = pq.read_table(f"{input_dir}/pitch_files.parquet").to_pydict()
    return input_dir, *parse_expected_rows(
        dict(zip(files["file_name"], files["csv_text"]))
    )


@pytest.mark.parametrize("load", [ingest.ingest_folder, ingest.append_folder])
def test_ingest_maps_columns_by_header_in_edge_case_files(
    spark, tmp_path, monkeypatch, load
):
    monkeypatch.setattr(ingest, "FILES_PER_COMMIT", 4)
    (tmp_path / "in").mkdir()
    for name, text in EDGE_CASE_FILES.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    for _ in range(2):
        store = load(spark, str(tmp_path / "in"), str(tmp_path / "store"))

    expected_rows, _ = parse_expected_rows(EDGE_CASE_FILES)
    assert (
        count_row_occurrences(
            store.pitches().select("file_name", *FEED_SCHEMA, "season")
        )
        == expected_rows
    )
    assert store.set_aside().collect() == [("moved a+b%.csv", "1,2,3,4")]
    assert "header.csv" in values(store.loaded_files(), "file_name")


def test_parses_records_across_input_split_boundaries(spark, tmp_path, set_conf):
    # Fuzz with random CSV fragments so that opening, closing and unmatched quotes occur in any order.
    rng = random.Random(4)
    fragments = ['"', '"', '""', ",", ',"', "\n", "\n", "\r\n", "a", "é b", "7"]
    files = {name: text for name, text in EDGE_CASE_FILES.items() if len(text) < 1000}
    for n in range(12):
        body = "".join(rng.choices(fragments, k=400))
        files[f"{n}.csv"] = f"description,home_team,pitch_id\n{body}x"
    files["tall.csv"] = 'bb_type,balls\n"' + "a\r\n\n" * 200 + '",3\nlast,1'
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())

    set_conf("spark.sql.files.maxPartitionBytes", "97")
    parsed_rows = downloads.parse_records(
        downloads.read_records(spark, str(tmp_path))
    ).collect()
    expected_rows, expected_audit = parse_expected_rows(files)
    pitches = (row for row in parsed_rows if row.kind == "pitch")
    assert (
        Counter(map(itemgetter("file_name", *FEED_SCHEMA, "season"), pitches))
        == expected_rows
    )
    assert (
        sum(row.kind == "set_aside" for row in parsed_rows)
        == sum(row[3] for row in expected_audit)
        > 0
    )


def test_preserves_characters_across_read_buffer_boundaries(spark, tmp_path):
    descriptions = [f' é{"x" * (n % 97)} "{n}",\r\n' for n in range(60_000)]
    with (tmp_path / "season.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [("des", "pitch_id"), *((text, n) for n, text in enumerate(descriptions))]
        )
    parsed_df = downloads.parse_records(downloads.read_records(spark, str(tmp_path)))
    assert values(parsed_df.where("kind != 'file'"), "pitch_id", "des") == list(
        enumerate(descriptions)
    )


def test_stores_columns_outside_feed_schema(spark, tmp_path):
    (tmp_path / "in").mkdir()
    text = 'spin,pitch_id,game_pk,des,spin,umpire\n2200,1,7.0," A, b ",9,NA\n,2,x'
    (tmp_path / "in" / "a.csv").write_text(text)
    stored_df = ingest.ingest_folder(
        spark, str(tmp_path / "in"), str(tmp_path / "store")
    ).pitches()
    actual_df = stored_df.select("pitch_id", "game_pk", "des", "other_columns").orderBy(
        "pitch_id"
    )
    assert actual_df.collect() == [
        (1, 7, " A, b ", {"spin": "2200"}),
        (2, None, None, {}),
    ]


def test_audits_edge_case_files(spark):
    files_df = make_input_df(spark, "pitch_files", EDGE_CASE_FILES.items())
    assert (
        count_row_occurrences(audit_downloads(files_df))
        == parse_expected_rows(EDGE_CASE_FILES)[1]
    )


def test_batch_ingest_loads_entire_sample_archive(spark, sample):
    input_dir, expected_rows, _ = sample
    expected_without_file_names = Counter(row[1:] for row in expected_rows.elements())
    assert (
        count_row_occurrences(feed.ingest_pitch_archive(spark, input_dir))
        == expected_without_file_names
    )


def test_streaming_ingest_loads_entire_sample_archive(spark, sample):
    input_dir, expected_rows, _ = sample
    assert (
        count_row_occurrences(streams.stream_archive_ingest(spark, input_dir))
        == expected_rows
    )


def test_audits_sample_archive(spark, sample):
    input_dir, _, expected_audit = sample
    assert (
        count_row_occurrences(feed.archive_file_audit(spark, input_dir))
        == expected_audit
    )


def test_quarantines_sample_archive_records_with_too_many_fields(spark, sample):
    input_dir, _, expected_audit = sample
    counts_by_file = Counter(
        values(feed.set_aside_records(spark, input_dir), "file_name")
    )
    assert counts_by_file and counts_by_file == {
        name: n_long for name, _, _, n_long, *_ in expected_audit if n_long
    }


def test_appends_sample_archive_to_pitches(spark, sample):
    input_dir, archive_rows, _ = sample
    game_dates = pq.read_table(f"{input_dir}/pitches.parquet")["game_date"].to_pylist()
    n_before = Counter(game_date and game_date.year for game_date in game_dates)
    n_added = Counter(row[-1] for row in archive_rows.elements())
    n_files = Counter(
        season for _, season in {(row[0], row[-1]) for row in archive_rows}
    )
    expected = [
        (s, n_before[s], n_added[s], n_after, n_files[s])
        for s, n_after in (n_before + n_added).items()
    ]
    assert count_row_occurrences(
        feed.append_archive_files(spark, input_dir)
    ) == Counter(expected)
