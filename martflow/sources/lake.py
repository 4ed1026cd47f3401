"""The data lake where jobs store their output tables."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from martflow.sources import catalog, files
from martflow.sources.formats import PARQUET, FileFormat
from martflow.sources.scratch import get_shared_folder
from martflow.sources.tables import KeyedTable, CommitMetadata, Table, open_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lake:
    """A root folder with one subfolder per table."""

    spark: SparkSession
    root: str

    def table(
        self,
        name: str,
        file_format: FileFormat = PARQUET,
        partition_by: Sequence[str] = (),
    ) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, f"{self.root}/{name}", file_format, partition_by)

    def keyed_table(
        self, name: str, *keys: str, **table_options: Sequence[str]
    ) -> KeyedTable:
        """Return a handle to the named Parquet table for upserts by ``keys``; see ``KeyedTable``."""
        return KeyedTable(self.spark, f"{self.root}/{name}", keys=keys, **table_options)

    def read(self, name: str) -> DataFrame:
        """Read the current rows of any table in the lake."""
        return open_table(self.spark, f"{self.root}/{name}").read()

    def create_views(self) -> None:
        """Register each table's current rows as a temp view, for SQL without a shared catalog."""
        for versions_path in files.matches(self.spark, f"{self.root}/*/_versions"):
            name = versions_path.split("/")[-2]
            self.read(name).createOrReplaceTempView(name)

    def publish(
        self,
        name: str,
        rows: DataFrame,
        expect_rows: int | None = None,
        notes: CommitMetadata | None = None,
    ) -> DataFrame:
        """Overwrite a Parquet table, register it in the current database and read it back."""
        table = self.table(name)
        published_df = table.overwrite(rows, expect_rows=expect_rows, notes=notes)
        catalog.create_or_replace_view(name, table)
        return published_df

    def report(self, name: str, metrics: dict[str, Any]) -> None:
        """Log run metrics and save them as a timestamped JSON report alongside earlier ones."""
        log.info("%s: %s", name, metrics)
        path = f"{self.root}/_reports/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}.json"
        files.create_text(self.spark, path, json.dumps(metrics))

    def last_report(self, name: str) -> dict[str, Any] | None:
        """Return the latest metrics reported under ``name``, if any."""
        path = files.last_match(self.spark, f"{self.root}/_reports/{name}/*.json")
        return json.loads(files.read_text(self.spark, path)) if path else None


def open_lake(spark: SparkSession, target: str | None = None) -> Lake:
    """Open the lake at ``target``, or a new one in the cluster's shared folder for a trial run."""
    return Lake(
        spark, target or f"{get_shared_folder(spark)}/martflow-lake-{uuid4().hex}"
    )
