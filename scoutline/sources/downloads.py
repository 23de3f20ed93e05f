"""Read and parse pitch downloads, which are CSV files whose columns vary from file to file.

Spark's CSV source matches columns by position and cannot distinguish a short record from one with
empty fields. It is therefore used only to split files of any size into records. Built-in
expressions then resolve each column by name against the file's own header.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.functions.parsing import safe_cast, null_if_missing
from scoutline.sources.csv_records import (
    attach_file_headers,
    split_csv_records,
    split_fields,
)
from scoutline.sources.schemas import DOWNLOAD_SCHEMA, FEED_SCHEMA
from scoutline.sources.tables import create_file_stream_reader

_CSV_FILES = "*.csv"
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")

# Spark URI-encodes the file name. Escape plus signs so url_decode does not turn them into spaces.
_FILE_NAME = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"

# The corrupt record column holds the raw text of each record that does not match the schema. An
# unmatchable date format sends every record there, except for a lone pair of quotes.
_RAW_RECORD_SCHEMA = "never date, record string"
_RECORD_TEXT = """coalesce(record, string(never), '""') AS record"""
_RECORD_OPTIONS = {
    "columnNameOfCorruptRecord": "record",
    "dateFormat": "'\uffff'yyyy",
    "enableDateTimeParsingFallback": False,
    "multiLine": True,
    "escape": '"',
    "lineSep": "\n",
    "pathGlobFilter": _CSV_FILES,
}


def list_downloads(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """List the ``file_name`` and ``length`` of each CSV file in a folder without opening it."""
    files_df = spark.read.load(paths, "binaryFile", pathGlobFilter=_CSV_FILES)
    return files_df.selectExpr(_FILE_NAME, "length")


def read_records(
    spark: SparkSession, folder: str, file_names: Sequence[str] = ()
) -> DataFrame:
    """Read records from a folder's CSV files of any size, limited to ``file_names`` if given."""
    paths = [
        f"{folder}/" + _GLOB_CHARACTER.sub(r"\\\g<0>", name) for name in file_names
    ] or folder
    raw_df = spark.read.schema(_RAW_RECORD_SCHEMA).options(**_RECORD_OPTIONS).csv(paths)
    return extract_download_records(raw_df.selectExpr(_FILE_NAME, _RECORD_TEXT))


def stream_downloads(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream a folder's CSV files as rows of ``file_name`` and ``record``."""
    reader = (
        create_file_stream_reader(spark, files_per_batch)
        .schema(_RAW_RECORD_SCHEMA)
        .options(**_RECORD_OPTIONS)
    )
    return reader.csv(folder).selectExpr(_FILE_NAME, _RECORD_TEXT)


def extract_download_records(downloads: DataFrame) -> DataFrame:
    """Extract CSV records from a file scan or a table of ``file_name`` and ``csv_text``.

    Only file names ending in ``.csv`` are included, and each is processed once.
    """
    if "record" in downloads.columns:
        return attach_file_headers(downloads, DOWNLOAD_SCHEMA)
    csv_files_df = downloads.where(F.col("file_name").endswith(".csv")).dropDuplicates(
        ["file_name"]
    )
    return split_csv_records(csv_files_df, DOWNLOAD_SCHEMA)


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each record into typed columns, ``season`` and an ``other_columns`` map.

    ``kind`` is the row type: ``file`` for the header (exactly one per file), ``set_aside`` for a
    quarantined record with more fields than the header, and ``pitch`` otherwise. Only ``pitch``
    rows have parsed values. ``n_bad_values`` counts the feed values that failed to parse.
    """
    kind = (
        F.when(F.col("is_header"), "file")
        .when(F.size("fields") > F.size("header"), "set_aside")
        .otherwise("pitch")
    )

    def build_fields_expr(indices_col: str) -> str:
        fields_expr = f"transform({indices_col}, slot -> if(kind = 'pitch', get(fields, slot), NULL))"
        return f"transform({fields_expr}, text -> {null_if_missing('text')})"

    text_exprs = (
        f"texts[{index}] AS {name}_text" for index, name in enumerate(DOWNLOAD_SCHEMA)
    )
    cast_exprs = (
        f"{safe_cast(f'{name}_text', DOWNLOAD_SCHEMA[name])} AS {name}"
        for name in DOWNLOAD_SCHEMA
    )
    other_columns_expr = f"map_from_arrays(transform(other_slots, i -> header[i]), {build_fields_expr('other_slots')})"
    parsed_count_expr = " + ".join(f"int({name} IS NOT NULL)" for name in FEED_SCHEMA)
    return (
        records.withColumn("fields", F.expr(split_fields("record")))
        .withColumns({"kind": kind, "n_fields": F.size("fields")})
        .selectExpr("*", f"{build_fields_expr('slots')} AS texts")
        .selectExpr("*", *text_exprs)
        .selectExpr("*", *cast_exprs)
        .selectExpr(
            *("kind", "file_name", "header", "record", "n_fields"),
            f"size(array_compact(slice(texts, 1, {len(FEED_SCHEMA)}))) - ({parsed_count_expr}) AS n_bad_values",
            f"map_filter({other_columns_expr}, (name, text) -> text IS NOT NULL) AS other_columns",
            *DOWNLOAD_SCHEMA,
            "year(game_date) AS season",
        )
    )
