"""Batch and streaming readers for a source's input tables.

A source is a folder path. An optional query string overrides individual inputs with a catalog name
or a lake table path: ``/data/raw?film_details=d_filmes&film_list=/data/lake/curated_list``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from urllib.parse import parse_qsl, unquote, urlencode

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, lit, unix_millis, xxhash64

from martflow.sources import files
from martflow.sources.formats import HEADERLESS_CSV, JSON, PARQUET, FileFormat
from martflow.sources.schemas import INPUT_SCHEMAS
from martflow.sources.scratch import materialize
from martflow.sources.sizes import get_core_count, is_underpartitioned
from martflow.sources.tables import Table, open_table

MAX_LISTED_FILES = 10_000

_POSITIONAL_INPUTS = ("film_list", "award_nominations")


def with_table_overrides(source: str, **tables: str) -> str:
    """Return ``source`` with the given inputs overridden by catalog names or lake table paths."""
    return f"{get_source_folder(source)}?{urlencode(_parse_table_overrides(source) | tables, safe='/:')}"


def get_source_folder(source: str) -> str:
    """Return the source's folder path without any table overrides."""
    return source.partition("?")[0]


def locate_input(spark: SparkSession, source: str, name: str) -> tuple[str, FileFormat]:
    """Return the path and format of an input file or folder, preferring ``<name>.parquet``.

    Falls back to headerless ``<name>.csv`` for the film list and award nominations, and to
    ``<name>.json`` for all other inputs.
    """
    if name in _parse_table_overrides(source):
        raise ValueError(
            f"{name} has to be files in the source's folder here, not a table"
        )
    text_format = HEADERLESS_CSV if name in _POSITIONAL_INPUTS else JSON
    for file_format in (PARQUET, text_format):
        path = f"{get_source_folder(source)}/{name}.{file_format.name}"
        if files.exists(spark, path):
            return path, file_format
    raise FileNotFoundError(
        f"{source} holds neither {name}.parquet nor {name}.{text_format.name}"
    )


def read_input(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    Override table columns are resolved by position for the film list and awards, otherwise by name.
    """
    schema = INPUT_SCHEMAS[name]
    table = _parse_table_overrides(source).get(name)
    if table is None:
        path, file_format = locate_input(spark, source, name)
        return file_format.read(spark, path, schema)
    df = open_table(spark, table).read() if "/" in table else spark.table(table)
    df = (
        df.toDF(*schema.names)
        if name in _POSITIONAL_INPUTS
        else df.select(schema.names)
    )
    return df if df.schema == schema else df.to(schema)


def fingerprints(
    spark: SparkSession, source: str, names: Iterable[str]
) -> dict[str, int]:
    """Hash each input's file paths, sizes and modification times without reading the contents."""
    listings = {name: _list_input_files(spark, source, name) for name in names}
    all_files = reduce(DataFrame.union, listings.values())
    hashes = all_files.groupBy("input").agg(
        bit_xor(xxhash64("path", "length", "modified"))
    )
    return dict.fromkeys(listings, 0) | dict(hashes.collect())


@contextmanager
def unapplied_rows(ledger: Table, source: str, name: str) -> Iterator[DataFrame]:
    """Yield rows from input files not yet in ``ledger``, then record those files on success.

    New files are picked up regardless of name or date. If there are more than ``MAX_LISTED_FILES``,
    or the input has a table override, the full input is yielded, so processing must be idempotent.
    """
    spark = ledger.spark
    listing = _list_input_files(spark, source, name)
    new_files = materialize(
        listing.subtract(ledger.read()) if ledger.exists() else listing
    )
    paths = [_escape_glob(file.path) for file in new_files.take(MAX_LISTED_FILES + 1)]
    if not paths:
        yield read_input(spark, source, name).limit(0)
        return
    if len(paths) > MAX_LISTED_FILES or name in _parse_table_overrides(source):
        yield read_input(spark, source, name)
    else:
        yield locate_input(spark, source, name)[1].read(
            spark, paths, INPUT_SCHEMAS[name]
        )
    ledger.append(new_files)


def stream_input(
    spark: SparkSession, source: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table's existing and newly arriving files as a stream."""
    _, file_format = locate_input(spark, source, name)
    # A file stream accepts a single file only through a glob; this pattern also matches a folder.
    pattern = f"{get_source_folder(source)}/{{{name}.{file_format.name}}}"
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark ignores files more than a week older than the newest one.
    reader = reader.option("maxFileAge", "36500d")
    stream = reader.load(
        pattern, file_format.name, INPUT_SCHEMAS[name], **file_format.options
    )
    # A stream has no size estimate, so use the existing files to decide whether to repartition.
    needs_repartition = is_underpartitioned(read_input(spark, source, name))
    return stream.repartition(get_core_count(stream)) if needs_repartition else stream


def _parse_table_overrides(source: str) -> dict[str, str]:
    overrides = dict(parse_qsl(source.partition("?")[2], strict_parsing=True))
    if unknown_inputs := overrides.keys() - INPUT_SCHEMAS.keys():
        raise ValueError(f"Not inputs: {sorted(unknown_inputs)}")
    return overrides


def _list_input_files(spark: SparkSession, source: str, name: str) -> DataFrame:
    if name in _parse_table_overrides(source):
        paths = [
            _escape_glob(unquote(uri))
            for uri in read_input(spark, source, name).inputFiles()
        ]
    else:
        paths = [locate_input(spark, source, name)[0]]
    listing = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    modified_ms = unix_millis("modificationTime").alias("modified")
    return listing.select(lit(name).alias("input"), "path", "length", modified_ms)


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)
