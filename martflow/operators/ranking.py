"""Per-group selection of the latest row, the mode or the top N rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

RECENCY_COLUMNS = ("fetched_at", "landing_id")


def latest_value(value_col: Column | str) -> Column:
    """Return an aggregate for the latest ``value_col``, by ``fetched_at`` then ``landing_id``."""
    return max_by(value_col, struct(*RECENCY_COLUMNS))


def latest_value_where(value_col: Column | str, condition: Column) -> Column:
    """Return the ``latest_value`` aggregate over the rows that satisfy ``condition``."""
    return max_by(value_col, when(condition, struct(*RECENCY_COLUMNS)))


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key; null keys compare equal.

    Partial aggregation means each task shuffles at most one row per key, however many duplicates
    it reads. The row is shuffled as a single struct, so select the needed columns first.
    """
    payload = struct(*(name for name in df.columns if name not in keys))
    max_row = max_by(payload, struct(*order_by))
    return df.groupBy(*keys).agg(max_row.alias("row")).select(*keys, "row.*")


def latest_row_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Return the latest row per key, by ``fetched_at`` then ``landing_id``."""
    return max_row_per_key(df, keys, RECENCY_COLUMNS)


def mode_per_key(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the most frequent non-null ``value_col`` per key; ties go to the smallest value."""
    value_counts = df.dropna(subset=[key, value_col]).groupBy(key, value_col).count()
    mode = F.min(struct(-col("count"), value_col))[value_col]
    return value_counts.groupBy(key).agg(mode.alias(value_col))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1 in a new column ``place``.

    Spark pushes limits of up to 1,000 below the shuffle, so each task truncates large groups
    before they are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)
