"""Read the input tables, which are stored in a single directory as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from scoutline.sources.schemas import TABLE_SCHEMAS, Schema, conform_to_schema, to_ddl


def with_season(df: DataFrame) -> DataFrame:
    """Add ``season`` as the year of ``game_date``, if that column is present."""
    return (
        df.withColumn("season", F.year("game_date"))
        if "game_date" in df.columns
        else df
    )


def read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema."""
    return with_season(
        conform_to_schema(spark.read.schema(to_ddl(schema)).parquet(path), schema)
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path to an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name."""
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a file stream reader that includes files over a week old, which Spark skips by default."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream an input table's existing and newly arriving files."""
    # A stream cannot be opened on a single file, so use a glob that matches a file or a folder.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    df = (
        create_file_stream_reader(spark, files_per_batch)
        .schema(to_ddl(TABLE_SCHEMAS[name]))
        .parquet(pattern)
    )
    return with_season(conform_to_schema(df, TABLE_SCHEMAS[name]))
