"""Export nested film documents for the catalogue application."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    from_json,
    sort_array,
    struct,
    to_json,
)

from martflow.functions.films import genre_names
from martflow.functions.lists import or_empty
from martflow.model.films import get_current_films, rename_to_model_columns
from martflow.model.offers import (
    explode_providers,
    collect_providers_by_film,
    get_valid_listings,
    with_prices,
)
from martflow.sources.formats import TEXT
from martflow.sources.inputs import read_input
from martflow.sources.lake import open_lake

EXPORT_TABLE = "film_documents"

_SUMMARY_SCHEMA = "id_filme bigint, generos array<string>, streamings array<struct<id_streaming:string>>"


def build_documents(
    details: DataFrame, listings: DataFrame, providers: DataFrame
) -> DataFrame:
    """Build one JSON string per film in the ``value`` column, omitting null fields."""
    offers = with_prices(
        explode_providers(collect_providers_by_film(listings)), providers
    )
    offer = struct("id_streaming", "nome_streaming", "valor_streaming")
    offers_by_film = offers.groupBy("id").agg(
        sort_array(collect_list(offer)).alias("streamings")
    )
    films = (
        get_current_films(
            details, "original_title", "vote_average", genre_names().alias("generos")
        )
        .join(offers_by_film, "id", "left")
        .withColumn("streamings", or_empty("streamings"))
    )
    document = to_json(struct("*"), {"ignoreNullFields": "true"})
    return rename_to_model_columns(films).select(document.alias("value"))


def film_document_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export one JSON line per film, with its genres and the providers that offer it.

    Returns the lines read back from the export, with the film id and array sizes parsed from each.
    """
    documents = build_documents(
        read_input(spark, source, "film_details"),
        get_valid_listings(read_input(spark, source, "film_list")),
        read_input(spark, source, "providers"),
    )
    lines = open_lake(spark, target).table(EXPORT_TABLE, TEXT).overwrite(documents)
    return lines.withColumn("parsed", from_json("value", _SUMMARY_SCHEMA)).select(
        "parsed.id_filme",
        col("value").alias("document"),
        array_size("parsed.generos").alias("n_generos"),
        array_size("parsed.streamings").alias("n_streamings"),
    )
