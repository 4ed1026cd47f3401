"""The provider dimension and the film availability fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from martflow.model.awards import with_award_counts
from martflow.model.films import get_current_films, rename_to_model_columns
from martflow.model.offers import (
    explode_providers,
    collect_providers_by_film,
    get_valid_listings,
    with_prices,
)
from martflow.sources.formats import JSON
from martflow.sources.inputs import read_input
from martflow.sources.lake import Lake, open_lake
from martflow.sources.tables import Table

PROVIDER_TABLE = "d_streaming"
FACT_TABLE = "f_disponibilidade"

_MEASURES = ("original_title", "vote_average", "popularity", "budget", "revenue")


def get_provider_table(lake: Lake) -> Table:
    """Return the provider dimension table."""
    return lake.table(PROVIDER_TABLE, JSON)


def provider_dimension(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish hand-maintained providers and monthly prices as JSON. Fail if already published."""
    table = get_provider_table(open_lake(spark, target))
    table.refuse_if_published()
    return table.overwrite(read_input(spark, source, "providers"))


def build_fact(
    listings: DataFrame, providers: DataFrame, films: DataFrame, nominations: DataFrame
) -> DataFrame:
    """Build one row per offer in ``listings``, including offers with no matching film or provider.

    ``films`` must contain one details document per id.
    """
    film_measures = films.select("id", *_MEASURES, lit(True).alias("has_film"))
    listed_films = (
        collect_providers_by_film(listings)
        .join(film_measures, "id", "left")
        .fillna({"has_film": False})
    )
    priced_offers = with_prices(
        explode_providers(with_award_counts(listed_films, nominations)), providers
    )
    fact = priced_offers.select(
        "id", *providers.columns, "has_film", *_MEASURES, "qtd_oscar"
    )
    return rename_to_model_columns(fact)


def report_unmatched(lake: Lake, fact: DataFrame) -> None:
    """Report how many fact rows have no matching film or provider."""
    metrics = fact.agg(
        count("*").alias("rows"),
        count_if(~col("has_film")).alias("without_film"),
        count_if(col("nome_streaming").isNull()).alias("without_provider"),
    )
    lake.report(FACT_TABLE, metrics.first().asDict())


def availability_fact(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish ``f_disponibilidade``: one row per film and provider, with price and measures."""
    lake = open_lake(spark, target)
    fact = build_fact(
        get_valid_listings(read_input(spark, source, "film_list")),
        read_input(spark, source, "providers"),
        get_current_films(read_input(spark, source, "film_details"), *_MEASURES),
        read_input(spark, source, "award_nominations"),
    )
    published = lake.publish(FACT_TABLE, fact)
    report_unmatched(lake, published)
    return published
