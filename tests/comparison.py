"""Helpers for comparing a job's result with its equivalent SQL, run by DuckDB on the same files."""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from martflow.sources.schemas import INPUT_SCHEMAS
from martflow.statements import get_equivalent_sql, prepend_definitions

JSON_COLUMNS = ("document", "value_json")


def run_sql(source: str, statement: str) -> pa.Table:
    """Run a complete SQL statement against the input tables in ``source``."""
    with duckdb.connect() as connection:
        for name, schema in INPUT_SCHEMAS.items():
            path = Path(source) / f"{name}.parquet"
            files = sorted(path.glob("*.parquet")) if path.is_dir() else [path]
            if files:
                connection.read_parquet([str(file) for file in files]).create_view(name)
            else:
                connection.register(name, to_arrow_schema(schema).empty_table())
        return connection.sql(statement).to_arrow_table()


def query_model(source: str, statement: str) -> list[dict]:
    """Run a SQL statement with the model's shared CTEs and return the rows as dicts."""
    return run_sql(source, prepend_definitions(statement)).to_pylist()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df``, or only the given columns, as sorted tuples with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(result_df: DataFrame, job: Callable, source: str) -> None:
    """Assert that ``result_df`` matches the output of the job's equivalent SQL on ``source``."""
    assert_same_table(result_df, run_sql(source, get_equivalent_sql(job)))


def assert_same_table(result_df: DataFrame, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for doubles."""
    actual = result_df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        return (
            pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[list]:
    rows = [
        [
            json.loads(value) if name in JSON_COLUMNS else value
            for name, value in row.items()
        ]
        for row in table.to_pylist()
    ]
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, (float, dict))])
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-13)
    return found == wanted
