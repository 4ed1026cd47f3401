"""Deduplication and join key helpers that minimise shuffling of text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, min_by, struct, xxhash64

from martflow.sources.scratch import materialize

BROADCAST_KEYS = 2_000_000


def deduplicate_by_id(
    rows: DataFrame, id_column: str, *content_columns: str
) -> DataFrame:
    """Keep one row per id, choosing the one with the lowest hash of ``content_columns``.

    All rows with a null id are kept. If there are no duplicates, only the ids are read and shuffled.
    """
    has_id = col(id_column).isNotNull()
    grouped_by_id = rows.filter(has_id).groupBy(id_column)
    if grouped_by_id.count().filter("count > 1").isEmpty():
        return rows
    deduplicated_df = grouped_by_id.agg(
        min_by(struct("*"), xxhash64(*content_columns)).alias("row")
    )
    return deduplicated_df.select("row.*").union(rows.filter(~has_id))


def materialize_join_keys(keys: DataFrame) -> DataFrame:
    """Materialize distinct keys (a few numeric columns) for the right side of a join with text data.

    The keys are counted and broadcast if there are at most ``BROADCAST_KEYS``, otherwise shuffled.
    """
    distinct_keys_df = materialize(keys.distinct())
    return (
        broadcast(distinct_keys_df)
        if distinct_keys_df.count() <= BROADCAST_KEYS
        else distinct_keys_df
    )
