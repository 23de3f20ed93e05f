"""Write CSV outputs that round-trip losslessly and map CSV inputs to a schema by header."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from scoutline.functions.parsing import safe_cast
from scoutline.sources import versions
from scoutline.sources.schemas import Schema, to_ddl, quoted

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# By default, Spark reads both an empty field and "" as null. Setting nullValue to a sentinel that
# no file contains keeps empty fields null while reading "" as an empty string.
_NULL_SENTINEL = "\uffff\x00null"

# Cap the rows per file, since compressed files and files with string columns are not splittable.
MAX_FILE_ROWS = 200_000

# The fastest level already compresses repeated keys; higher levels gain little on random digits.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Maps headers in second-half result exports to schema column names.
HEADER_ALIASES: Mapping[str, str] = {
    "PlayerId": "playerid",
    "PA": "pa",
    "wRC+": "wrc_plus",
}


def _create_csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(**_CSV_OPTIONS, multiLine=True, nullValue=_NULL_SENTINEL)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Read the raw column names. Spark would rename a blank one, then report a header mismatch."""
    names = _create_csv_reader(spark).csv(path, header=False).first() or ()
    return [name or _NULL_SENTINEL for name in names]


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the schema columns that are present, matched by name. Files must share one header."""
    raw_schema = dict.fromkeys(read_header(spark, path), "string")
    raw_df = (
        _create_csv_reader(spark)
        .schema(to_ddl(raw_schema))
        .csv(path, header=True, enforceSchema=False)
    )
    source_columns = {
        n if n in schema else HEADER_ALIASES.get(n, n): quoted(n)
        for n in raw_df.columns
    }
    matched_columns = (name for name in schema if name in source_columns)
    return raw_df.selectExpr(
        *(
            f"{safe_cast(source_columns[n], schema[n])} AS {quoted(n)}"
            for n in matched_columns
        )
    )


def publish_csv(
    rows: DataFrame, path: str, recipe: Any = None, compressed: bool = False
) -> versions.Version:
    """Publish a new CSV version at ``path``. ``recipe`` lets later runs detect completed work.

    Each task writes its own files. If the rows are sorted, file name order preserves that order.
    Set ``compressed`` to write gzip files, tuned for high-precision numeric data.
    """
    options = {**_CSV_OPTIONS, **(_GZIP_OPTIONS if compressed else {})}

    def write(output_dir: str) -> dict[str, Any]:
        rows.write.options(**options, maxRecordsPerFile=MAX_FILE_ROWS).csv(output_dir)
        return {"schema": dict(rows.dtypes), "recipe": recipe}

    return versions.publish(rows.sparkSession, path, write)


def read_published_csv(spark: SparkSession, *paths: str) -> DataFrame:
    """Read one or more CSV outputs that share a schema, restoring their original column types."""
    latest_versions = [
        versions.require_latest(spark, path, "CSV output") for path in paths
    ]
    schema = latest_versions[0].about["schema"]
    reader = spark.read.schema(to_ddl(schema)).options(
        **_CSV_OPTIONS,
        nullValue=_NULL_SENTINEL,
        lineSep="\n",
        # Only string columns can contain line breaks; files without them stay splittable.
        multiLine="string" in schema.values(),
    )
    return reader.csv(
        [version.folder for version in latest_versions],
        enforceSchema=False,
        mode="FAILFAST",
    )
