"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import inspect
import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timezone
from io import StringIO
from types import ModuleType
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoutline.operators.lookup import BROADCAST_THRESHOLD_KEY
from scoutline.sources.schemas import TABLE_SCHEMAS, to_ddl
from scoutline.sources.tables import with_season

# Simulate large inputs by disabling broadcast joins and partition coalescing.
LARGE_DATA_SETTINGS = {
    BROADCAST_THRESHOLD_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def data_dir(name: str) -> str:
    """Return the path to the named directory of sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return a module's public functions by name, excluding imported ones."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_queries_concurrently(
    spark: SparkSession, queries: Iterable[Callable], input_dir: str
) -> dict[Callable, Future[pa.Table]]:
    """Run queries in a thread pool, since a single query on small tables leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        return {
            q: pool.submit(lambda query: query(spark, input_dir).toArrow(), q)
            for q in queries
        }


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def work_done(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield a dict that is populated on exit with input and shuffle metrics for the block's jobs."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = {}
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = []
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        try:
            stages.append(sc._jsc.sc().statusStore().lastStageAttempt(stage_id))
        except Py4JJavaError:
            # In a long session Spark may evict skipped stages at any time. They ran no tasks, so ignore them.
            if tracker.getStageInfo(stage_id):
                raise
    metrics["read"] = sum(stage.inputRecords() for stage in stages)
    metrics["shuffled"] = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics["shuffled_bytes"] = sum(stage.shuffleWriteBytes() for stage in stages)


def run_sql(sql: str, input_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL against a directory's Parquet tables and any Arrow tables passed by name."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = f"{input_dir}/{name}.parquet"
            if os.path.exists(path):
                pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.sql(f"CREATE VIEW {name} AS FROM '{pattern}'")
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing fields with null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_input_df(spark: SparkSession, table_name: str, rows) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return with_season(make_df(spark, rows, to_ddl(TABLE_SCHEMAS[table_name])))


def make_pitch(pitch_id: int, **overrides) -> dict:
    """Build a pitch record, defaulting to a first-pitch ball in the 2024 regular season."""
    return {
        "pitch_id": pitch_id,
        "game_date": date(2024, 6, 1),
        "game_type": "R",
        "batter": 1,
        "balls": 0,
        "strikes": 0,
        "description": "ball",
        **overrides,
    }


def make_revision(
    revision_id: int, pitch_id: int, day: int, is_void: bool = False, **overrides
) -> dict:
    """Build a pitch revision record dated the given day of July 2024."""
    revised_at = datetime(2024, 7, day, tzinfo=timezone.utc)
    metadata = {
        "revision_id": revision_id,
        "revised_at": revised_at,
        "is_void": is_void,
    }
    return make_pitch(pitch_id, **metadata, **overrides)


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as scalars or several as tuples, sorted with nulls first."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def _sort_rows(table: pa.Table) -> pa.Table:
    exact_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float_cols = [
        column for column in table.columns if pa.types.is_floating(column.type)
    ]
    # The offset keeps values with few decimal places away from quantization boundaries.
    quantized_cols = [
        pc.floor(pc.add(pc.multiply(column, 1e5), 0.3183)) for column in float_cols
    ]
    sort_keys = pa.table(
        {
            str(index): key
            for index, key in enumerate(exact_cols + quantized_cols + float_cols)
        }
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that columns, types and rows match within floating-point tolerance, ignoring row order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"the nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-8, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), f"the values of {name} differ"
