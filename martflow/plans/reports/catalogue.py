"""Catalogue reports on the films each provider offers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    asc,
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from martflow.functions.films import CREDIT_TYPES, genre_names, rating, release_year
from martflow.model.films import (
    current_credits,
    get_current_films,
    rename_to_model_columns,
)
from martflow.model.offers import (
    explode_providers,
    collect_providers_by_film,
    get_valid_listings,
)
from martflow.operators.ranking import top_per_group
from martflow.sources.inputs import read_input

UNKNOWN = "unknown"
TOP_FILMS = 10
MIN_VOTES = 50
# 2^15 HyperLogLog registers give a standard error below 0.6%.
SKETCH_BITS = 15


def catalogue_cube(spark: SparkSession, source: str) -> DataFrame:
    """Compute film count and mean rating by provider, genre and decade, with all subtotals.

    A film can have multiple providers and genres, so a plain cube would double-count it in the
    subtotals. Appending a null to each dimension before exploding puts the film in each group
    exactly once, which avoids a distinct count.
    """
    decade = when(release_year().isNotNull(), expr("left(release_date, 3) || '0'"))
    films = get_current_films(
        read_input(spark, source, "film_details"),
        genre_names().alias("genres"),
        decade.otherwise(UNKNOWN).alias("decade"),
        rating().alias("rating"),
    )
    genres = when(array_size("genres") > 0, col("genres")).otherwise(lit([UNKNOWN]))
    return (
        _join_providers(spark, source, films)
        .withColumn("id_streaming", _explode_with_total(col("providers")))
        .withColumn("genre", _explode_with_total(genres))
        .withColumn("decade", _explode_with_total(array("decade")))
        .groupBy("id_streaming", "genre", "decade")
        .agg(count("*").alias("films"), avg("rating").alias("mean_rating"))
    )


def provider_top_films(
    spark: SparkSession, source: str, limit: int = TOP_FILMS
) -> DataFrame:
    """Return the ``limit`` highest-rated films with at least 50 votes per provider and genre."""
    details = read_input(spark, source, "film_details")
    output_columns = ("original_title", "vote_average", "vote_count")
    films = get_current_films(details, *output_columns, genre_names().alias("genres"))
    eligible = films.filter(
        col("vote_average").isNotNull() & (col("vote_count") >= MIN_VOTES)
    )
    candidates = explode_providers(_join_providers(spark, source, eligible)).select(
        "id_streaming", explode("genres").alias("genre"), "id", *output_columns
    )
    order_by = [desc("vote_average"), desc("vote_count"), asc("id")]
    ranked = top_per_group(candidates, ["id_streaming", "genre"], order_by, limit)
    return rename_to_model_columns(
        ranked.select("id_streaming", "genre", "place", "id", *output_columns)
    )


def approx_provider_people(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct cast and crew counts per provider, with totals.

    One HyperLogLog sketch is built per provider and role, and the totals merge those sketches.
    """
    role_columns = (col(f"{role}.id").alias(role) for role in CREDIT_TYPES)
    credits = current_credits(read_input(spark, source, "film_credits"), *role_columns)
    return (
        explode_providers(_join_providers(spark, source, credits))
        .unpivot("id_streaming", list(CREDIT_TYPES), "role", "people")
        .withColumn("person", explode("people"))
        .filter("person IS NOT NULL")
        .groupBy("id_streaming", "role")
        .agg(
            count("*").alias("entries"),
            hll_sketch_agg("person", SKETCH_BITS).alias("sketch"),
        )
        .cube("id_streaming", "role")
        .agg(
            F.sum("entries").alias("entries"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("people"),
        )
    )


def _join_providers(spark: SparkSession, source: str, films: DataFrame) -> DataFrame:
    listings = get_valid_listings(read_input(spark, source, "film_list"))
    return films.join(collect_providers_by_film(listings), "id")


def _explode_with_total(values: Column) -> Column:
    return explode(array_append(values, lit(None)))
