"""Test helpers for inspecting Spark execution and injecting job failures."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from martflow.sources import files
from martflow.sources.tables import Table

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def create_isolated_session(
    spark: SparkSession, changes: Mapping[str, str]
) -> SparkSession:
    """Create a session with its own config and a dedicated database for the tables it registers."""
    session = spark.newSession()
    database = f"test_{uuid4().hex}"
    for key, value in changes.items():
        session.conf.set(key, value)
    session.sql(f"CREATE DATABASE {database}")
    session.catalog.setCurrentDatabase(database)
    return session


@contextmanager
def stopped_before_publishing(table: str, version: int = 1) -> Iterator[None]:
    """Inject and expect a failure after a table version is written but before it is published."""
    original_create_text = files.create_text

    def create_text_or_fail(spark: SparkSession, path: str, text: str) -> None:
        if path.endswith(f"/{table}/_versions/{version:010d}.json"):
            raise InterruptedError("stopped by the test")
        original_create_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "create_text", create_text_or_fail)
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="stopped by"
        ):
            yield


def read_latest_part(table: Table) -> DataFrame:
    """Read the table's latest part directly, including rows hidden from normal reads."""
    version = table.published()
    return table.spark.read.schema(version.schema).parquet(
        f"{table.path}/{version.parts[-1]}"
    )


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute the query and return total shuffle bytes written, excluding cache materialization."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        metric = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        node_bytes = metric.get().value() if metric.isDefined() else 0
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(index)) for index in range(children.size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan().executedPlan())
