"""Award wins. The awards file has no film id, so the title is the join key to films."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from martflow.operators.joins import KeySkewStats, skew_join

# Literals in the awards file: the winner flag's header and values, and the missing-title marker.
FLAG_HEADER = "winner"
FLAG_WON = "True"
FLAG_LOST = "False"
MISSING_TITLE = "null"


def drop_header_rows(nominations: DataFrame) -> DataFrame:
    """Drop header rows that were read as data."""
    return nominations.filter(~col("_c6").eqNullSafe(FLAG_HEADER))


def is_win() -> Column:
    """Return whether the flag is set to anything but the losing or header value; never null."""
    flag = col("_c6")
    return flag.isNotNull() & ~flag.isin(FLAG_LOST, FLAG_HEADER)


def get_wins(nominations: DataFrame) -> DataFrame:
    """Return ``award_title`` and ``award_year`` (string) of wins with a title; keeps duplicates."""
    wins = nominations.filter(is_win() & (col("_c5") != MISSING_TITLE))
    return wins.select(col("_c5").alias("award_title"), col("_c0").alias("award_year"))


def count_wins_per_title(
    nominations: DataFrame, title_col: str = "original_title"
) -> DataFrame:
    """Return one row per winning title, in ``title_col``, with its win count as ``qtd_oscar``."""
    by_title = get_wins(nominations).groupBy(col("award_title").alias(title_col))
    return by_title.agg(count("*").alias("qtd_oscar"))


def with_award_counts(
    films: DataFrame, nominations: DataFrame, skew_stats: KeySkewStats | None = None
) -> DataFrame:
    """Add ``qtd_oscar``: the number of wins that exactly match ``original_title``, null if none.

    Unreleased films share a placeholder title, which makes this the model's most skewed join.
    """
    counts = count_wins_per_title(nominations)
    return skew_join(
        films, counts, ["original_title"], "left", spread_by=["id"], census=skew_stats
    )
