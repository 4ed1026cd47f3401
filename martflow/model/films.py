"""Current films and credits, deduplicated from the stored versions of their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from martflow.functions.films import first_director, first_lead
from martflow.functions.lists import sorted_distinct
from martflow.operators.ranking import RECENCY_COLUMNS, latest_row_per_key

# Maps the catalogue service's fields to the dimensional model's Portuguese column names.
MODEL_COLUMN_MAPPING = {
    "id": "id_filme",
    "original_title": "nome_filme",
    "overview": "sinopse",
    "release_date": "data_lancamento",
    "runtime": "duracao",
    "budget": "orcamento",
    "revenue": "receita",
    "popularity": "popularidade",
    "vote_average": "nota",
}


def rename_to_model_columns(df: DataFrame) -> DataFrame:
    """Rename source fields to their model column names, ignoring any that are absent."""
    return df.withColumnsRenamed(MODEL_COLUMN_MAPPING)


def identified(details: DataFrame) -> DataFrame:
    """Keep records with a non-null ``imdb_id``, including empty strings."""
    return details.filter(col("imdb_id").isNotNull())


def get_latest_records(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest record per non-null id: ``id``, the recency columns and ``columns``."""
    return latest_row_per_key(
        documents.filter("id IS NOT NULL").select("id", *RECENCY_COLUMNS, *columns),
        "id",
    )


def get_current_films(details: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``id`` and ``columns`` from each film's latest record that has an ``imdb_id``."""
    return get_latest_records(identified(details), *columns).drop(*RECENCY_COLUMNS)


def get_latest_by_id_and_title(details: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest record per ``(id, original_title)``, the mart's grain. Nulls compare equal.

    Records without an ``imdb_id`` are dropped first, so that they can't supersede a valid one.
    """
    records = identified(details).select(
        "id", "original_title", *RECENCY_COLUMNS, *columns
    )
    return latest_row_per_key(records, "id", "original_title")


def current_credits(credits: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``id`` and ``columns`` from each film's latest credits document."""
    return get_latest_records(credits, *columns).drop(*RECENCY_COLUMNS)


def lead_and_director_columns() -> list[Column]:
    """Return the mart's lead actor and director columns, derived from a credits document."""
    return [first_lead().alias("protagonista"), first_director().alias("diretor")]


def get_current_casts(credits: DataFrame) -> DataFrame:
    """Return one row per film: ``id`` and ``people``, the sorted distinct ids of its full cast."""
    return current_credits(credits, sorted_distinct("cast.id").alias("people"))
