"""File formats and the read/write options needed for lossless round trips."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format and the options shared by its reader and writer."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self,
        spark: SparkSession,
        paths: str | list[str],
        schema: StructType,
        **options: str,
    ) -> DataFrame:
        """Read files or folders of this format with an explicit schema."""
        return spark.read.load(paths, self.name, schema, **self.options, **options)


PARQUET = FileFormat("parquet")

TEXT = FileFormat("text")

# Spark's default format would truncate timestamps to milliseconds.
JSON = FileFormat("json", {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})

# Titles contain commas, quotes, surrounding whitespace and newlines. Escape quotes per RFC 4180.
_CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A fixed line separator keeps the reader from rewriting carriage returns inside values.
CSV = FileFormat("csv", {**_CSV_DIALECT, "header": "true", "lineSep": "\n"})

HEADERLESS_CSV = FileFormat("csv", {**_CSV_DIALECT, "header": "false"})
