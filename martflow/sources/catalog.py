"""Catalog registration for stored tables, so that SQL users and other jobs can query them."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from martflow.sources import files
from martflow.sources.tables import KeyedTable, Table

PREVIEW_ROWS = 10

_PART_TABLE_PATTERN = re.compile(r"[\w.]+__[0-9a-f]{12}\b")


def register(name: str, table: Table) -> None:
    """Register the table's current location as an external table, unless ``name`` exists."""
    if not table.spark.catalog.tableExists(name):
        _create_external_table(name, table, table.location())


def create_or_replace_view(name: str, table: Table) -> None:
    """Create or replace ``name`` as a view of the table's current rows.

    The view reads from one external table per part. An existing view is switched in a single
    catalog update, so it stays readable throughout, even if the schema changes.
    """
    if not re.fullmatch(r"[\w.]+", name):
        raise ValueError(f"{name!r} is not a plain table name")
    spark = table.spark
    table_info = _describe_table(table.spark, name)
    old_part_tables = _get_part_tables(table_info)
    parts = {f"{name}__{part[-12:]}": part for part in table.published().parts}
    for part_table, part in parts.items():
        if not spark.catalog.tableExists(part_table):
            _create_external_table(part_table, table, f"{table.path}/{part}")
    if table_info and not old_part_tables:
        drop(spark, name)
    spark.sql(
        f"{'ALTER' if old_part_tables else 'CREATE'} VIEW {name} AS {_build_current_rows_query(table, *parts)}"
    )
    _drop_tables(spark, *old_part_tables - parts.keys())


def drop(spark: SparkSession, name: str) -> None:
    """Drop a registered table from the catalog if it exists, keeping its data files."""
    table_info = _describe_table(spark, name)
    if part_tables := _get_part_tables(table_info):
        spark.sql("DROP VIEW IDENTIFIER(:name)", {"name": name})
        _drop_tables(spark, *part_tables)
    elif table_info.get("Type") == "EXTERNAL":
        _drop_tables(spark, name)
    elif table_info:
        raise ValueError(
            f"{name} is not an external table; dropping it would lose its content"
        )


def preview(spark: SparkSession, name: str, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to ``limit`` arbitrary rows from a registered table."""
    return spark.sql(
        "SELECT * FROM IDENTIFIER(:name) LIMIT :rows", {"name": name, "rows": limit}
    )


def _create_external_table(name: str, table: Table, path: str) -> None:
    if table.partition_by:
        raise ValueError(f"{table.path} is partitioned; read it by its path")
    # Qualify the path, since the catalog resolves relative paths against its warehouse directory.
    location = files.qualify_path(table.spark, path)
    schema = table.published().schema
    options = {**table.file_format.options, "recursiveFileLookup": "true"}
    table.spark.catalog.createTable(
        name, location, table.file_format.name, schema, **options
    )


def _build_current_rows_query(table: Table, base_part: str, *newer_parts: str) -> str:
    """Build the SQL equivalent of ``table.read()`` over the part tables, given oldest first."""
    columns = ", ".join(f"`{name}`" for name in table.published().schema.names)
    if not isinstance(table, KeyedTable):
        return " UNION ALL ".join(
            f"SELECT {columns} FROM {part}" for part in (base_part, *newer_parts)
        )
    query = f"SELECT {columns} FROM {base_part}"
    for part in newer_parts:
        anti_join = f"({query}) LEFT ANTI JOIN {part} USING ({', '.join(table.keys)})"
        query = (
            f"SELECT {columns} FROM {anti_join} UNION ALL SELECT {columns} FROM {part}"
        )
    return f"SELECT {', '.join(table.shown)} FROM ({query}) WHERE {table.shown_if}"


def _get_part_tables(table_info: dict[str, str]) -> set[str]:
    """Return the part tables backing a view from ``create_or_replace_view``, else an empty set."""
    return set(_PART_TABLE_PATTERN.findall(table_info.get("View Text", "")))


def _drop_tables(spark: SparkSession, *names: str) -> None:
    for name in names:
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})


def _describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    if not spark.catalog.tableExists(name):
        return {}
    description = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name})
    return {row.col_name: row.data_type for row in description.collect()}
