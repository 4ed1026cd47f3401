"""Helpers to materialize intermediate results to shared storage or cache them temporarily."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from martflow.sources import files
from martflow.sources.formats import PARQUET


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="martflow-"))
    return context.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back. Files are deleted on application exit.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, it also gives
    Spark accurate size statistics for join planning and allows column pruning.
    """
    spark = rows.sparkSession
    path = f"{files.make_temporary_folder(spark, get_shared_folder(spark))}/rows"
    rows.write.parquet(path)
    return PARQUET.read(spark, path, rows.schema)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
