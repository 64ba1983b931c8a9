"""Shared fixtures for the Spark session and source data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from starloom.operators.columns import create_literal_df
from starloom.plans.warehouse import Warehouse
from starloom.session import build_session
from tests.awkward import generate_edge_case_tables, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with daylight saving time. Results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Xms2g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables with a few thousand rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01/.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case source tables and return their directory."""
    return write_sources(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture
def sources(spark: SparkSession, tmp_path: Path) -> Callable[..., str]:
    """Return a function that writes rows to a source directory: `sources(products=[{...}])`."""
    return lambda **tables: write_sources(tmp_path / "sources", tables)


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a function that creates a DataFrame from a schema and rows."""
    return lambda schema, rows: create_literal_df(spark, rows, schema)


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse."""
    return Warehouse.for_increments(spark, "test")


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark config for one test, then restore the original values."""
    original_conf: dict[str, str | None] = {}

    def override_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_slices(settings: Callable[[dict], None]) -> None:
    """Disable AQE partition coalescing so that small tables span multiple partitions, like large ones."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
