"""Provider reports: scorecards, catalogue overlap and subscription bundles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
)

from martflow.functions.films import rating
from martflow.functions.lists import elements_after
from martflow.model.awards import with_award_counts
from martflow.model.films import get_current_films
from martflow.model.offers import (
    explode_providers,
    collect_providers_by_film,
    get_valid_listings,
)
from martflow.operators.labels import count_label_pairs
from martflow.sources.inputs import read_input

MAX_BUNDLE_SIZE = 4


def provider_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Compare providers by catalogue size, exclusives, award winners, rating and price per film."""
    film_providers = collect_providers_by_film(
        get_valid_listings(read_input(spark, source, "film_list"))
    )
    details = read_input(spark, source, "film_details")
    films = get_current_films(details, "original_title", rating().alias("rating"))
    catalogue = with_award_counts(
        film_providers.join(films, "id", "left"),
        read_input(spark, source, "award_nominations"),
    )
    metrics = (
        explode_providers(
            catalogue.withColumn("exclusive", array_size("providers") == 1)
        )
        .groupBy("id_streaming")
        .agg(
            count("*").alias("offered"),
            count_if("exclusive").alias("exclusives"),
            count("qtd_oscar").alias("award_winners"),
            avg("rating").alias("mean_rating"),
        )
    )
    return (
        read_input(spark, source, "providers")
        .join(metrics, "id_streaming", "left")
        .withColumn("price_per_film", col("valor_streaming") / col("offered"))
        .fillna(0, ["offered", "exclusives", "award_winners"])
        .drop("valor_streaming")
    )


def provider_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Compute the shared film count and Jaccard similarity for each pair of providers."""
    combinations = _count_provider_combinations(
        get_valid_listings(read_input(spark, source, "film_list"))
    )
    # Add a zero-count combination of all providers so pairs with no overlap still get a row.
    all_providers = explode_providers(combinations).agg(
        collect_set("id_streaming"), lit(0)
    )
    pairs = count_label_pairs(combinations.union(all_providers), "providers").filter(
        "a < b"
    )
    return pairs.selectExpr(
        "a AS provider_a",
        "b AS provider_b",
        "with_a AS films_a",
        "with_b AS films_b",
        "together AS shared",
        "together / (with_a + with_b - together) AS jaccard",
    )


def subscription_bundles(
    spark: SparkSession, source: str, largest: int = MAX_BUNDLE_SIZE
) -> DataFrame:
    """Compute the price and film count of every bundle of up to ``largest`` providers.

    ``best_buy`` flags Pareto-optimal bundles: no other bundle offers as many films at a lower
    price, or more films at the same or a lower price. After one pass over the listings, the
    remaining work depends only on the number of providers in the price list.
    """
    providers = read_input(spark, source, "providers")
    listings = get_valid_listings(read_input(spark, source, "film_list")).join(
        providers, col("streaming") == col("id_streaming"), "left_semi"
    )
    combinations = _count_provider_combinations(listings).withColumn(
        "member", explode("providers")
    )
    bundles = (
        _build_priced_bundles(providers, largest)
        .withColumn("member", explode("members"))
        .join(combinations, "member", "left")
        .drop("member")
        .distinct()
        .groupBy("members", "price")
        .agg(coalesce(F.sum("count"), lit(0)).alias("films"))
    )
    price_window = Window.orderBy((col("price") * 100).cast("bigint"))
    max_films_up_to_price = F.max("films").over(price_window)
    max_films_below_price = F.max("films").over(
        price_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_dominated = (
        max_films_up_to_price > col("films")
    ) | max_films_below_price.eqNullSafe(col("films"))
    return bundles.select(
        array_join("members", "+").alias("bundle"),
        array_size("members").alias("n_providers"),
        "price",
        "films",
        (~is_dominated).alias("best_buy"),
    )


def _count_provider_combinations(listings: DataFrame) -> DataFrame:
    """Count films grouped by the exact set of ``providers`` that offer them."""
    return collect_providers_by_film(listings).groupBy("providers").count()


def _build_priced_bundles(providers: DataFrame, largest: int) -> DataFrame:
    """Build each bundle's ``members`` and ``price`` from the small, hand-maintained price list."""
    provider_price = struct(
        "id_streaming", col("valor_streaming").cast("decimal(18,2)").alias("price")
    )
    bundles = providers.agg(
        array().cast("array<string>").alias("members"),
        lit(0).cast("decimal(18,2)").alias("price"),
        sort_array(collect_list(provider_price)).alias("open"),
    )
    bundles_by_size = []
    for _ in range(largest):
        bundles = bundles.select(
            "*", posexplode("open").alias("index", "added")
        ).select(
            array_append("members", col("added.id_streaming")).alias("members"),
            (col("price") + col("added.price")).cast("decimal(18,2)").alias("price"),
            elements_after("open", col("index")).alias("open"),
        )
        bundles_by_size.append(bundles.drop("open"))
    return reduce(DataFrame.union, bundles_by_size)
