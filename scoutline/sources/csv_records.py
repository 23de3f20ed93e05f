"""Parse CSV text into records and fields, allowing commas and line breaks in quoted fields.

Each output row has ``file_name``, the raw ``record`` text, ``is_header`` and the file's ``header``
as an array of column names. ``slots`` holds the zero-based header index of each expected column
(-1 if missing), and ``other_slots`` holds the index of the first occurrence of every other column
name. Byte order marks and blank lines are dropped.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutline.operators.lookup import join_lookup
from scoutline.session import get_shuffle_partitions
from scoutline.sources.scratch import materialize

# Possessive quantifiers keep matching linear-time and non-recursive on fields of any length.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_BYTE_ORDER_MARK = r"^\x{FEFF}"

_RECORDS_PER_CHUNK = 500
_COLUMNS = ("file_name", "record", "is_header", "header", "slots", "other_slots")


def split_fields(record: str) -> str:
    """Return a SQL expression that splits a record into unquoted fields."""
    unquoted = f"""CASE
        WHEN NOT startswith(field, '"') THEN field
        WHEN locate('"', field, 2) = length(field) THEN substring(field, 2, length(field) - 2)
        ELSE replace(regexp_extract(field, r'^"({_QUOTED_TEXT_PATTERN})', 1), '""', '"')
            || regexp_replace(field, r'^"{_QUOTED_TEXT_PATTERN}"?', '')
    END"""
    fields = f"regexp_extract_all(concat(',', {record}), r',({_FIELD_PATTERN})', 1)"
    quote_aware_split = f"transform({fields}, field -> {unquoted})"
    return f"""if(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""


def split_csv_records(files: DataFrame, expected_columns: Iterable[str]) -> DataFrame:
    """Split (``file_name``, ``csv_text``) rows into records. Empty files yield a null header row.

    Splitting records is cheap compared with parsing their fields, so records are repartitioned in
    chunks to keep one large file from causing a straggler task.
    """
    text = f"regexp_replace(csv_text, r'{_BYTE_ORDER_MARK}', '')"
    records = f"array_remove(regexp_extract_all({text}, r'{_RECORD_PATTERN}', 1), '')"
    chunk_starts = f"sequence(1, greatest(size(records), 1), {_RECORDS_PER_CHUNK})"
    return (
        files.selectExpr("file_name", f"{records} AS records")
        .selectExpr(
            "file_name",
            f"coalesce({split_fields('get(records, 0)')}, array()) AS header",
            f"transform({chunk_starts}, start -> slice(records, start, {_RECORDS_PER_CHUNK})) AS chunks",
        )
        .selectExpr(
            "file_name", "header", "posexplode_outer(chunks) AS (chunk, records)"
        )
        .repartition(get_shuffle_partitions(files.sparkSession), "file_name", "chunk")
        .withColumns(_get_column_positions(expected_columns))
        .selectExpr(
            "* EXCEPT (records)", "posexplode_outer(records) AS (position, record)"
        )
        .withColumn("is_header", F.expr("chunk = 0 AND coalesce(position, 0) = 0"))
        .select(*_COLUMNS)
    )


def attach_file_headers(
    records: DataFrame, expected_columns: Iterable[str]
) -> DataFrame:
    """Join each ``record`` to its file's header. Records must be in order within each file."""
    record = F.regexp_replace("record", _BYTE_ORDER_MARK, "")
    numbered = records.withColumns(
        {"record": record, "number": F.monotonically_increasing_id()}
    )
    # Materialize to keep the generated IDs stable and parse a large file's fields in parallel.
    materialized = materialize(numbered.where("record != ''"), "records")
    headers = (
        materialized.groupBy("file_name")
        .agg(
            F.min("number").alias("first"), F.min_by("record", "number").alias("header")
        )
        .withColumn("header", F.expr(split_fields("header")))
        .withColumns(_get_column_positions(expected_columns))
    )
    joined = join_lookup(materialized, headers, ["file_name"])
    return joined.withColumn("is_header", F.expr("number = first")).select(*_COLUMNS)


def _get_column_positions(expected_columns: Iterable[str]) -> dict[str, Column]:
    def find_positions(names_expr: str) -> Column:
        return F.expr(
            f"transform({names_expr}, name -> int(array_position(header, name)) - 1)"
        )

    names_expr = f"array({', '.join(map(repr, expected_columns))})"
    return {
        "slots": find_positions(names_expr),
        "other_slots": find_positions(f"array_except(header, {names_expr})"),
    }
