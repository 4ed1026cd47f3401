"""Versioned, directory-based tables with atomic commits.

Spark's overwrite mode deletes a directory before writing, so an interrupted job leaves nothing to
read. Here each write creates a new subdirectory (a *part*), then commits a small numbered manifest
listing the table's parts. Readers use the latest manifest, and nothing is ever deleted. Concurrent
writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pmod
from pyspark.sql.types import StructType

from martflow.sources import files
from martflow.sources.formats import PARQUET, FileFormat
from martflow.sources.schemas import BIGINT, STRING, record

MAX_ROWS_PER_FILE = 2_000_000
MAX_PARTS = 8
MAX_ZONES = 1024
IDS_PER_ZONE = 1 << 18

CommitMetadata = dict[str, Any]


class RowCountError(RuntimeError):
    """Raised when a write fails row count validation and is not committed."""


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table.

    ``parts`` lists its subdirectories, oldest first. ``layout`` holds its format, partitioning and
    keys, so a reader only needs the table's path.
    """

    number: int
    parts: list[str]
    columns: dict[str, Any]
    layout: dict[str, Any]
    notes: CommitMetadata

    @property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return StructType.fromJson(self.columns)


@dataclass(frozen=True)
class Table:
    """A versioned dataset at ``path`` with atomic writes.

    Commit metadata (``notes``) is committed together with the data, so a job's recorded progress
    is always consistent with the table's contents.
    """

    spark: SparkSession
    path: str
    file_format: FileFormat = PARQUET
    partition_by: Sequence[str] = ()
    _last_seen: list[Version] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    @property
    def name(self) -> str:
        """The name of the table's directory."""
        return self.path.rpartition("/")[2]

    def current(self) -> Version | None:
        """Return the latest committed version, or None if there is none yet.

        Manifests are listed once. Later calls only check for the next version number.
        """
        cache = self._last_seen
        if not cache:
            latest_manifest = files.last_match(
                self.spark, f"{self.path}/_versions/*.json"
            )
            if latest_manifest is None:
                return None
            cache[:] = [self._load(latest_manifest)]
        while files.exists(
            self.spark, next_manifest := self._marker(cache[0].number + 1)
        ):
            cache[0] = self._load(next_manifest)
        return cache[0]

    def published(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        current = self.current()
        if current is None:
            raise FileNotFoundError(f"Nothing was published at {self.path}")
        return current

    def version(self, number: int) -> Version:
        """Load a version by number. Versions start at 1."""
        return self._load(self._marker(number))

    def exists(self) -> bool:
        """Return whether a committed version exists, ignoring files from interrupted writes."""
        return self.current() is not None

    def notes(self) -> CommitMetadata:
        """Return the commit metadata of the latest version."""
        current = self.current()
        return current.notes if current else {}

    def location(self) -> str:
        """Return the data directory of a single-part table, for the catalog and external readers."""
        first_part, *other_parts = self.published().parts
        if other_parts:
            raise ValueError(f"{self.path} has several parts; compact it first")
        return f"{self.path}/{first_part}"

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the given version, defaulting to the latest."""
        version = version or self.published()
        return self._rows(version.parts, version.schema)

    def refuse_if_published(self) -> None:
        """Raise ``FileExistsError`` if the table exists, for jobs that must not overwrite it."""
        if self.exists():
            raise FileExistsError(f"{self.path} already holds a dataset")

    def overwrite(
        self,
        rows: DataFrame,
        *,
        expect_rows: int | None = None,
        notes: CommitMetadata | None = None,
    ) -> DataFrame:
        """Replace the table's data and schema, then read back the new version."""
        return self.read(self._write(self.current(), [], rows, expect_rows, notes))

    def append(
        self,
        rows: DataFrame,
        *,
        expect_rows: int | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Append rows as a new part, compacting small parts once the count exceeds ``MAX_PARTS``."""
        previous = self.current()
        retained_parts = previous.parts if previous else []
        version = self._write(previous, retained_parts, rows, expect_rows, notes)
        if len(version.parts) > MAX_PARTS:
            self._rewrite(version, self._first_part_to_merge(version.parts))

    def compact(self) -> DataFrame:
        """Compact the table into one part of evenly sized files and return its rows."""
        return self.read(self._rewrite(self.published(), first_part=0))

    def _first_part_to_merge(self, parts: list[str]) -> int:
        """Skip leading parts larger than all later parts combined, to limit write amplification."""
        sizes = [
            files.size_in_bytes(self.spark, f"{self.path}/{part}") for part in parts
        ]
        candidates = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        return min(next(candidates, MAX_PARTS), MAX_PARTS - 1)

    def _rewrite(self, version: Version, first_part: int) -> Version:
        df = self._rows(version.parts[first_part:], version.schema)
        rebalanced_df = df.hint("rebalance", *self.partition_by)
        return self._write(
            version,
            version.parts[:first_part],
            rebalanced_df,
            df.count(),
            version.notes,
        )

    def _write(
        self,
        previous: Version | None,
        retained_parts: list[str],
        rows: DataFrame,
        expect_rows: int | None,
        notes: CommitMetadata | None,
    ) -> Version:
        """Write and validate a new part, then commit a version listing it after ``retained_parts``."""
        number = previous.number + 1 if previous else 1
        part = f"part={number:010d}-{uuid4().hex}"
        self._writer(rows).save(
            f"{self.path}/{part}",
            self.file_format.name,
            maxRecordsPerFile=MAX_ROWS_PER_FILE,
            **self.file_format.options,
        )
        if expect_rows is not None:
            row_count = self._scan([part], rows.schema).count()
            if row_count != expect_rows:
                raise RowCountError(
                    f"{self.path}: expected {expect_rows} rows, found {row_count}"
                )
        columns = rows.schema.jsonValue()
        version = Version(
            number, [*retained_parts, part], columns, self._layout(), notes or {}
        )
        files.create_text(self.spark, self._marker(number), json.dumps(asdict(version)))
        return version

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.partitionBy(*self.partition_by)

    def _scan(self, parts: list[str], schema: StructType) -> DataFrame:
        """Read the parts, adding the directory name as a ``part`` column that sorts in write order."""
        paths = [f"{self.path}/{part}" for part in parts]
        read_schema = record(schema, part=STRING)
        return self.file_format.read(self.spark, paths, read_schema, basePath=self.path)

    def _rows(self, parts: list[str], schema: StructType) -> DataFrame:
        return self._scan(parts, schema).select(schema.names)

    def _layout(self) -> dict[str, Any]:
        return {
            "file_format": asdict(self.file_format),
            "partition_by": list(self.partition_by),
        }

    def _marker(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"

    def _load(self, manifest_path: str) -> Version:
        return Version(**json.loads(files.read_text(self.spark, manifest_path)))


@dataclass(frozen=True, kw_only=True)
class KeyedTable(Table):
    """A merge-on-read table where new rows replace all earlier rows with the same non-null key.

    ``zone`` is a numeric SQL expression over the keys. Each part is partitioned by zone, so lookups
    can prune partitions. Reads filter on ``shown_if`` and project the SQL expressions in ``shown``,
    which lets a job store tombstones and other internal state without exposing them to readers.
    """

    keys: Sequence[str]
    zone: str = "0"
    shown: Sequence[str] = ("*",)
    shown_if: str = "true"

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the visible rows and columns of the given version, defaulting to the latest."""
        return self.read_stored(version).filter(self.shown_if).selectExpr(*self.shown)

    def read_stored(self, version: Version | None = None) -> DataFrame:
        """Read the stored rows without the ``shown_if`` filter or ``shown`` projection."""
        return super().read(version)

    def upsert(self, rows: DataFrame, *, notes: CommitMetadata | None = None) -> None:
        """Insert or replace rows by key, writing only the given rows."""
        self._adopt_zones()
        self.append(rows, notes=notes)

    def read_matching(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Look up materialized or cached ``rows`` in the table by ``keys`` (default: the full key)."""
        self._adopt_zones()
        version = self.published()
        keys_df = rows.select(*keys or self.keys)
        zones = [zone for (zone,) in keys_df.select(self._zone()).distinct().collect()]
        pattern = f"{self.path}/{_build_glob_pattern(version.parts)}/zone={_build_glob_pattern(zones)}"
        zone_dirs = [
            "/".join(path.split("/")[-2:])
            for path in files.matches(self.spark, pattern)
        ]
        matched_df = (
            self._scan(
                zone_dirs or version.parts[-1:], record(version.schema, zone=BIGINT)
            )
            .filter(col("zone").isin(zones))
            .join(keys_df.distinct(), keys_df.columns, "left_semi")
        )
        latest_df = self._newest(matched_df) if len(version.parts) > 1 else matched_df
        return latest_df.select(version.schema.names)

    def _adopt_zones(self) -> None:
        """Rewrite the table if its zone expression changed, since lookups would otherwise miss rows."""
        current = self.current()
        if current and current.layout.get("zone") != self.zone:
            self.compact()

    def _zone(self) -> Column:
        return pmod(expr(self.zone), MAX_ZONES)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        zoned_df = rows.withColumn("zone", self._zone()).hint("rebalance", "zone")
        return zoned_df.write.partitionBy("zone")

    def _rows(self, parts: list[str], schema: StructType) -> DataFrame:
        """Merge parts by key. The large base part is only filtered, so small changes don't shuffle it."""
        base_df = super()._rows(parts[:1], schema)
        if len(parts) == 1:
            return base_df
        changes_df = self._scan(parts[1:], schema)
        unchanged_df = base_df.join(changes_df, list(self.keys), "left_anti").select(
            schema.names
        )
        latest_df = self._newest(changes_df) if len(parts) > 2 else changes_df
        return unchanged_df.union(latest_df.select(schema.names))

    def _newest(self, rows: DataFrame) -> DataFrame:
        latest_part = F.max("part").over(Window.partitionBy(*self.keys))
        return rows.withColumn("newest_part", latest_part).filter("part = newest_part")

    def _layout(self) -> dict[str, Any]:
        keyed_layout = {
            name: getattr(self, name) for name in ("keys", "zone", "shown", "shown_if")
        }
        return super()._layout() | keyed_layout


def zone_by_id_range(column: str) -> str:
    """Return a range-partitioning zone expression for a numeric key whose new values are clustered."""
    return f"{column} div {IDS_PER_ZONE}"


def zone_by_day(column: str) -> str:
    """Return a zone expression that partitions a date or timestamp key by day."""
    return f"unix_date(date({column}))"


def open_table(spark: SparkSession, path: str) -> Table:
    """Open the table at ``path`` using the layout in its latest manifest."""
    layout = Table(spark, path).published().layout
    table_cls = KeyedTable if "keys" in layout else Table
    return table_cls(spark, path, FileFormat(**layout.pop("file_format")), **layout)


def _build_glob_pattern(values: Sequence[object]) -> str:
    """Build a glob pattern that matches any of the values."""
    return "{" + ",".join(map(str, values)) + "}"
