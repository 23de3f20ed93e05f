"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are materialized as Parquet so that they survive executor loss, are computed
only once, and have an exact rather than estimated size.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from scoutline.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_app_folders: dict[str, str] = {}
_app_folders_lock = Lock()
_job_folder: ContextVar[str | None] = ContextVar("job_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    if not sc.getCheckpointDir():
        # MLlib uses this directory to truncate the lineage of long boosting runs.
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="scoutline-"))
    return checkpoint_dir or sc.getCheckpointDir()


def _get_or_create_app_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark).rstrip("/")
    with _app_folders_lock:
        if checkpoint_dir not in _app_folders:
            folder = f"{checkpoint_dir}/scoutline-{uuid4().hex}"
            files.create_temporary_folder(spark, folder)
            _app_folders[checkpoint_dir] = folder
        return _app_folders[checkpoint_dir]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, deleted when the active ``job_scratch`` or else the application exits."""
    return f"{_job_folder.get() or _get_or_create_app_folder(spark)}/{label}-{uuid4().hex[:12]}"


@contextmanager
def job_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate tables created in this context on exit. They cannot be used afterwards."""
    with files.temporary_folder(spark, scratch_path(spark, "job")) as folder:
        token = _job_folder.set(folder)
        try:
            yield
        finally:
            _job_folder.reset(token)


def write_and_read_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet to a new path and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. ``label`` names the folder and its scan."""
    return write_and_read_parquet(df, scratch_path(df.sparkSession, label))
