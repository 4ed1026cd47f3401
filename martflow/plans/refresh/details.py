"""Upsert fetched detail documents into the stored film table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from martflow.model.documents import get_latest_documents
from martflow.operators.ranking import latest_row_per_key
from martflow.sources.inputs import read_input
from martflow.sources.lake import open_lake
from martflow.sources.schemas import DETAILS_BODY
from martflow.sources.scratch import materialize
from martflow.sources.tables import KeyedTable, zone_by_id_range

FILM_TABLE = "stored_films"

_OUTPUT_FIELDS = (
    "fetched_at",
    "imdb_id",
    "original_title",
    "budget",
    "revenue",
    "popularity",
    "vote_average",
    "vote_count",
)


def upsert_documents(table: KeyedTable, documents: DataFrame) -> DataFrame:
    """Upsert the documents that are new or strictly newer, replacing each film's entire row.

    Returns every document's ``id`` and ``action``: insert, update or stale.
    """
    documents = materialize(documents)
    existing = table.read_matching(documents).select(
        "id", col("fetched_at").alias("stored_at")
    )
    action = (
        when(col("stored_at").isNull(), "insert")
        .when(col("fetched_at") > col("stored_at"), "update")
        .otherwise("stale")
    )
    classified = documents.join(existing, "id", "left").withColumn("action", action)
    table.upsert(classified.filter("action != 'stale'").select(documents.columns))
    return classified.select("id", "action")


def film_details_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert fetched details, skipping stale records, and return each film with its ``action``.

    The first run initialises the table with the latest stored record for each film.
    """
    table = open_lake(spark, target).keyed_table(
        FILM_TABLE, "id", zone=zone_by_id_range("id")
    )
    if not table.exists():
        details = read_input(spark, source, "film_details").filter("id IS NOT NULL")
        table.overwrite(latest_row_per_key(details, "id"))
    fetched = get_latest_documents(
        read_input(spark, source, "detail_responses"), DETAILS_BODY
    )
    actions = upsert_documents(table, fetched)
    films = table.read().join(actions, "id", "left").fillna({"action": "keep"})
    return films.select("id", "action", *_OUTPUT_FIELDS)
