"""Details and credits documents, parsed from the collector's per-film responses."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from martflow.operators.ranking import RECENCY_COLUMNS, latest_row_per_key
from martflow.sources.bodies import with_parsed_document

HTTP_OK = 200
HTTP_NOT_FOUND = 404
HTTP_THROTTLED = 429
HTTP_SERVER_ERROR = 500

RESPONSE_INPUTS = {
    "list": "list_responses",
    "details": "detail_responses",
    "credits": "credit_responses",
}
FILM_KINDS = ("details", "credits")


def read_responses_by_kind(
    read_table: Callable[[str], DataFrame], kinds: Iterable[str]
) -> DataFrame:
    """Union the responses of the given kinds into one DataFrame, tagged with a ``kind`` column.

    ``read_table`` takes the name of an input table. Columns missing from a kind are null.
    """
    tagged_dfs = (
        read_table(RESPONSE_INPUTS[kind]).withColumn("kind", lit(kind))
        for kind in kinds
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def is_usable() -> Column:
    """Return whether a parsed response succeeded and contains the requested film; never null."""
    succeeded = col("http_status").eqNullSafe(HTTP_OK)
    return succeeded & col("document.id").eqNullSafe(col("film_id"))


def is_not_found() -> Column:
    """Return whether the response is a 404, meaning the film is unknown or was removed."""
    return col("http_status") == HTTP_NOT_FOUND


def get_usable_documents(responses: DataFrame, schema: StructType) -> DataFrame:
    """Return usable responses in the stored document schema: recency columns and body fields."""
    return (
        with_parsed_document(responses, schema)
        .filter(is_usable())
        .select(*RECENCY_COLUMNS, "document.*")
    )


def get_latest_documents(responses: DataFrame, schema: StructType) -> DataFrame:
    """Return the latest usable document per film, ignoring any later failed responses."""
    return latest_row_per_key(get_usable_documents(responses, schema), "id")
