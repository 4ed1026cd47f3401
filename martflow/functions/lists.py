"""Array column helpers that need no explode, window or join.

Higher-order functions are avoided where possible because Spark evaluates them without codegen.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    get,
    lit,
    sort_array,
    struct,
)


def first_matching_value(
    array_col: str, field: str, filters: Mapping[str, object]
) -> Column:
    """Return ``field`` from the first struct in ``array_col`` that matches all ``filters``."""
    target_struct = struct(*(lit(value).alias(name) for name, value in filters.items()))
    position = array_position(_select_fields(array_col, *filters), target_struct)
    return get(f"{array_col}.{field}", (position - 1).cast("int"))


def all_matching_values(
    array_col: str, field: str, filters: Mapping[str, object]
) -> Column:
    """Return ``field`` from every struct in ``array_col`` that matches all ``filters``."""

    def matches_filters(element: Column) -> Column:
        return reduce(and_, (element[name] == value for name, value in filters.items()))

    return F.filter(_select_fields(array_col, field, *filters), matches_filters)[field]


def or_empty(array: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(array, F.array())


def null_safe_concat(*arrays: Column | str) -> Column:
    """Concatenate arrays. Unlike ``concat``, this treats a null array as empty."""
    return concat(*map(or_empty, arrays))


def null_safe_zip(**arrays: Column | str) -> Column:
    """Zip arrays into one array of structs, padding the shorter ones with nulls.

    Unlike ``arrays_zip``, this treats a null array as empty instead of returning null.
    """
    return arrays_zip(*(or_empty(array).alias(name) for name, array in arrays.items()))


def sorted_distinct(values: Column | str) -> Column:
    """Return the distinct non-null elements in ascending order, or an empty array for null."""
    return or_empty(sort_array(array_except(values, F.array(lit(None)))))


def elements_after(values: Column | str, position: Column) -> Column:
    """Return the elements after ``position``, which is zero-based as in ``posexplode``."""
    return F.slice(values, position + 2, array_size(values))


def _select_fields(array_col: str, *fields: str) -> Column:
    """Select ``fields`` from an array of structs so the Parquet reader can prune the others."""
    return arrays_zip(*(col(f"{array_col}.{field}").alias(field) for field in fields))
