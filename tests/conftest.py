"""Shared pytest fixtures for the Spark session and input data."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from scoutline.session import build_session
from tests.awkward_tables import write_edge_case_tables, write_truncated_tables
from tests.support import LARGE_DATA_SETTINGS, run_queries_concurrently


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": (
            "-XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"
            " -XX:+UseParallelGC -Xms1g -Xmn512m"
        ),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark: SparkSession):
    """Override Spark config values for one test and restore them on teardown."""
    original_conf = {}

    def override_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(set_conf) -> None:
    """Force the code paths used for large inputs."""
    for key, value in LARGE_DATA_SETTINGS.items():
        set_conf(key, value)


@pytest.fixture(scope="module")
def finished_runs() -> dict:
    return {}


@pytest.fixture
def result_on(
    spark: SparkSession, request: pytest.FixtureRequest, query, finished_runs: dict
):
    """Return a function that gets the result of the test's ``query`` for an input directory.

    The first parametrized case runs all selected cases' queries concurrently and caches the results.
    """

    def get_result(input_dir: str):
        if request.function not in finished_runs:
            cases = (
                case
                for case in request.session.items
                if case.function is request.function
            )
            queries = [case.callspec.params["query"] for case in cases]
            finished_runs[request.function] = run_queries_concurrently(
                spark, queries, input_dir
            )
        return finished_runs[request.function][query].result()

    return get_result


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_truncated_tables(tmp_path_factory.mktemp("empty"), 0)
