"""Load the two positional CSV inputs, the film list and award nominations, into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from martflow.functions.text import cast_if_matches
from martflow.model.awards import (
    FLAG_LOST,
    FLAG_WON,
    MISSING_TITLE,
    is_win,
    drop_header_rows,
)
from martflow.model.offers import is_valid_listing, get_valid_listings
from martflow.session import run_concurrently
from martflow.sources.inputs import read_input
from martflow.sources.lake import open_lake

CURATED_LIST = "curated_list"
LIST_QUARANTINE = "list_quarantine"
AWARD_TABLE = "d_premiacao"

_AWARD_NUMERIC_COLUMNS = {"film_year": "_c0", "ceremony_year": "_c1", "edition": "_c2"}


def film_list_curation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the headerless film list into a typed, compacted table and quarantine invalid rows."""
    lake = open_lake(spark, target)
    film_list = read_input(spark, source, "film_list")
    table = lake.table(CURATED_LIST)
    run_concurrently(
        spark,
        lambda: lake.table(LIST_QUARANTINE).overwrite(
            film_list.filter(~is_valid_listing())
        ),
        lambda: table.overwrite(get_valid_listings(film_list)),
    )
    return table.compact()


def parse_nominations(nominations: DataFrame) -> DataFrame:
    """Rename and cast the nomination columns. ``odd_flag`` marks rows with shifted columns."""
    numeric_columns = (
        cast_if_matches(col(column), "[0-9]{1,4}", "int").alias(name)
        for name, column in _AWARD_NUMERIC_COLUMNS.items()
    )
    win_flag = col("_c6")
    return drop_header_rows(nominations).select(
        *numeric_columns,
        col("_c3").alias("category"),
        col("_c4").alias("nominee"),
        nullif("_c5", lit(MISSING_TITLE)).alias("nome_filme"),
        is_win().alias("won"),
        (win_flag.isNull() | ~win_flag.isin(FLAG_WON, FLAG_LOST)).alias("odd_flag"),
    )


def award_table_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse the positional awards file and publish it as the typed table ``d_premiacao``."""
    nominations = parse_nominations(read_input(spark, source, "award_nominations"))
    return open_lake(spark, target).publish(AWARD_TABLE, nominations)
