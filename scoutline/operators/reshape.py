"""Helpers for reshaping, repartitioning and creating DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.sources.schemas import Schema, to_ddl

_SMALL_BYTES_PER_CORE = 16 * 1024 * 1024


def to_long(
    df: DataFrame,
    id_cols: Sequence[str],
    label_col: str,
    variants: Mapping[str, Mapping[str, Column | str]],
) -> DataFrame:
    """Unpivot to one row per input row and variant, with multiple value columns.

    ``variants`` maps each value of the new ``label_col`` column to that row's value columns, given
    as Column expressions or SQL strings.
    """

    def build_struct(name: str, columns: Mapping[str, Column | str]) -> Column:
        fields = (
            (
                F.expr(f"{value} AS {column}")
                if isinstance(value, str)
                else value.alias(column)
            )
            for column, value in columns.items()
        )
        return F.struct(F.lit(name).alias(label_col), *fields)

    return df.select(
        *id_cols, F.inline(F.array(*(build_struct(*item) for item in variants.items())))
    )


def repartition_if_small(
    df: DataFrame, source_df: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row processing.

    Compressed input is split by its size on disk, which is a poor proxy for downstream cost.
    A large input already has enough splits and is not shuffled. Pass ``source_df`` to use its
    size instead when Spark cannot estimate the size of ``df``.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    plan = (
        (df if source_df is None else source_df)._jdf.queryExecution().optimizedPlan()
    )
    is_small = int(str(plan.stats().sizeInBytes())) <= cores * _SMALL_BYTES_PER_CORE
    return df.repartition(cores) if is_small else df


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    columns = {name: [row[index] for row in rows] for index, name in enumerate(schema)}
    return spark.createDataFrame(pa.table(columns), to_ddl(schema))
