"""Read inputs from user-supplied paths, detecting the storage format."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.sources import files, versions
from scoutline.sources.csv_files import read_csv, read_published_csv
from scoutline.sources.pitch_store import PitchStore
from scoutline.sources.schemas import TABLE_SCHEMAS, Schema, conform_to_schema
from scoutline.sources.tables import read_parquet, with_season


def read_pitches(spark: SparkSession, path: str) -> DataFrame:
    """Read pitches from a pitch store or a plain Parquet table."""
    if versions.get_latest(spark, path):
        return PitchStore(spark, path).pitches()
    return read_input(spark, path, "pitches")


def read_input(
    spark: SparkSession,
    path: str,
    table_name: str,
    season: int | None = None,
    extra: Schema | None = None,
    required: Iterable[str] = (),
) -> DataFrame:
    """Read Parquet, CSV or this library's versioned CSV output using an input table's schema.

    ``season`` supplies the value for single-season files that have no season column. ``extra``
    adds columns to the schema. Missing columns are filled with nulls unless they are ``required``.
    """
    schema = {**TABLE_SCHEMAS[table_name], **(extra or {})}
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No {table_name} found at {path}")
    if files.matching_names(spark, f"{path}/version=*"):
        df = read_published_csv(spark, path)
    elif files.has_files(spark, path, ".csv"):
        df = read_csv(spark, path, schema)
    else:
        source_columns = set(spark.read.parquet(path).columns)
        df = read_parquet(spark, path, schema).drop(*(set(schema) - source_columns))

    if missing_columns := [name for name in required if name not in df.columns]:
        raise ValueError(
            f"The {table_name} at {path} lack the columns {', '.join(missing_columns)}"
        )
    if "season" not in df.columns:
        df = df.withColumn("season", F.lit(season).cast("int"))
    return with_season(conform_to_schema(df, schema))
