"""Shared fixtures for the Spark session and input table directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from martflow.session import build_session
from martflow.sources.lake import Lake
from tests.inputs import SourceFolder
from tests.probes import NO_BROADCASTS, settings
from tests.unruly import generate_edge_case_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session in a daylight saving time zone to catch results that depend on the zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable broadcasts so small inputs use the same shuffle and salted joins as large ones."""
    with settings(spark, NO_BROADCASTS):
        yield


@pytest.fixture(scope="session")
def tiny_source() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_source() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def medium_source() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def unruly_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return SourceFolder(tmp_path_factory.mktemp("unruly")).add(
        **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return SourceFolder(tmp_path_factory.mktemp("empty")).path


@pytest.fixture
def source(tmp_path) -> SourceFolder:
    return SourceFolder(tmp_path / "source")


@pytest.fixture
def lake(spark: SparkSession, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))
