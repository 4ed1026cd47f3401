"""Column expressions for schemaless JSON values stored as variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import is_variant_null, schema_of_variant, when


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: null, boolean, number, string, array or object."""
    # Detect arrays and objects with a cast, since inferring their schema traverses the whole value.
    scalar_type = schema_of_variant(value)
    return (
        when(value.isNull() | is_variant_null(value), "null")
        .when(value.try_cast("array<variant>").isNotNull(), "array")
        .when(value.try_cast("map<string,variant>").isNotNull(), "object")
        .when(scalar_type == "STRING", "string")
        .when(scalar_type == "BOOLEAN", "boolean")
        .otherwise("number")
    )
