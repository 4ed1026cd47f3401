"""Offers: film availability by provider, derived from the stored film list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, explode, sort_array

from martflow.functions.text import cast_if_matches
from martflow.operators.joins import skew_join

# The value of the film id column in header rows of the list's CSV files.
HEADER_ID = "id"


def _parse_listing_id() -> Column:
    return cast_if_matches(col("_c0"), "[1-9][0-9]{0,17}", "bigint")


def is_valid_listing() -> Column:
    """Return false for header rows, the placeholder id 0, null ids and fragments of split rows."""
    return _parse_listing_id().isNotNull() & col("_c2").isNotNull()


def get_valid_listings(film_list: DataFrame) -> DataFrame:
    """Return valid rows as ``id``, ``title`` and ``streaming``; keeps duplicates."""
    return film_list.filter(is_valid_listing()).select(
        _parse_listing_id().alias("id"),
        col("_c1").alias("title"),
        col("_c2").alias("streaming"),
    )


def collect_providers_by_film(listings: DataFrame) -> DataFrame:
    """Aggregate valid listings to one row per film: ``id`` and sorted, distinct ``providers``.

    The array size is bounded by the number of providers. The result is partitioned by film id,
    so it joins one-to-one with films and credits without another shuffle.
    """
    providers = sort_array(collect_set("streaming"))
    return listings.groupBy("id").agg(providers.alias("providers"))


def explode_providers(films: DataFrame) -> DataFrame:
    """Explode the ``providers`` array into one row per ``id_streaming``."""
    return films.withColumn("id_streaming", explode("providers")).drop("providers")


def with_prices(offers: DataFrame, providers: DataFrame) -> DataFrame:
    """Add the name and price of each offer's provider, null if it isn't in the price list."""
    return skew_join(offers, providers, ["id_streaming"], "left", spread_by=["id"])
