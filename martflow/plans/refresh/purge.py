"""Purge films that the catalogue API has withdrawn from the stored tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from martflow.model.documents import is_usable, is_not_found
from martflow.operators.ranking import RECENCY_COLUMNS, latest_row_per_key
from martflow.session import run_concurrently
from martflow.sources.bodies import with_parsed_document
from martflow.sources.inputs import read_input
from martflow.sources.lake import Lake, open_lake
from martflow.sources.schemas import FILM_ID_BODY
from martflow.sources.scratch import materialize

# Maps each input to purge to (film id column, output count column).
_PURGE_TARGETS = {
    "film_list": ("_c0", "list_rows"),
    "film_details": ("id", "detail_rows"),
    "film_credits": ("id", "credit_rows"),
}


def find_withdrawn_films(responses: DataFrame, details: DataFrame) -> DataFrame:
    """Return ``id_filme`` and ``withdrawn_at`` for films whose latest API response is a 404.

    Other failures are ignored. A stored record that is strictly newer overrides the 404.
    """
    conclusive = with_parsed_document(responses, FILM_ID_BODY).filter(
        is_usable() | is_not_found()
    )
    latest = latest_row_per_key(
        conclusive.selectExpr("film_id AS id", *RECENCY_COLUMNS, "http_status"), "id"
    )
    stored_timestamps = details.groupBy("id").agg(
        F.max("fetched_at").alias("stored_at")
    )
    return (
        latest.filter(is_not_found())
        .join(stored_timestamps, "id", "left")
        .filter("stored_at IS NULL OR stored_at <= fetched_at")
        .selectExpr("id AS id_filme", "fetched_at AS withdrawn_at")
    )


def withdrawn_film_purge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Move withdrawn films' rows from the stored list, details and credits into archive tables.

    The first run copies each input to ``kept_<input>``. Rows are deleted only after being archived
    in ``withdrawn_<input>``. Returns every withdrawn film with its archived row counts.
    """
    lake = open_lake(spark, target)
    read = partial(read_input, spark, source)
    films = materialize(
        find_withdrawn_films(read("detail_responses"), read("film_details"))
    )
    purge_tasks = [
        partial(_purge_table, lake, source, name, films) for name in _PURGE_TARGETS
    ]
    for counts in run_concurrently(spark, *purge_tasks):
        films = films.join(counts, "id_filme", "left")
    return films.fillna(0)


def _purge_table(lake: Lake, source: str, name: str, films: DataFrame) -> DataFrame:
    """Purge ``films`` from one table and return the archived row count per film."""
    table = lake.table(f"kept_{name}")
    archive = lake.table(f"withdrawn_{name}")
    if not table.exists():
        table.overwrite(read_input(lake.spark, source, name))
    existing, (key, count_column) = table.read(), _PURGE_TARGETS[name]
    ids = films.select(
        "id_filme", col("id_filme").cast(existing.schema[key].dataType).alias("key")
    )
    join_condition = col(key) == col("key")

    to_purge = materialize(existing.join(ids, join_condition, "left_semi"))
    archive.append(to_purge.exceptAll(archive.read()) if archive.exists() else to_purge)
    if not to_purge.isEmpty():
        retained = existing.join(ids, join_condition, "left_anti")
        table.overwrite(retained, expect_rows=existing.count() - to_purge.count())
    counts = archive.read().groupBy(key).agg(count("*").alias(count_column))
    return counts.join(ids, join_condition).select("id_filme", count_column)
