"""Reports on changes to provider catalogues between harvests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    arrays_zip,
    asc,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    element_at,
    explode,
    lag,
    posexplode,
    sort_array,
    transform,
    when,
)

from martflow.model.pages import (
    collect_harvest_dates,
    explode_page_results,
    parse_latest_pages,
)
from martflow.operators.ranking import top_per_group
from martflow.sources.inputs import read_input

TOP_MOVERS = 20


def build_availability_intervals(responses: DataFrame) -> DataFrame:
    """Build one row per interval of consecutive harvests in which a provider listed a film.

    Returns ``id``, ``provider``, ``spell`` (0-based interval index) and the 1-based positions of
    the ``first`` and ``last`` harvest in the harvest calendar. Each film's harvest array is bounded
    by the calendar length, so the intervals are derived from that array with a single shuffle.
    """
    harvest_index = array_position(
        collect_harvest_dates(responses), col("harvest_date")
    ).cast("int")
    harvests_per_offer = (
        explode_page_results(parse_latest_pages(responses))
        .withColumn("harvest", harvest_index)
        .groupBy("id", "provider")
        .agg(sort_array(collect_set("harvest")).alias("seen"))
    )

    def find_boundaries(offset: int) -> Column:
        return array_except("seen", transform("seen", lambda x: x + offset))

    bounds = arrays_zip(
        find_boundaries(1).alias("first"), find_boundaries(-1).alias("last")
    )
    intervals = harvests_per_offer.select(
        "id", "provider", posexplode(bounds).alias("spell", "run")
    )
    return intervals.select("id", "provider", "spell", "run.*")


def availability_spells(spark: SparkSession, source: str) -> DataFrame:
    """Collapse consecutive harvests into availability intervals per film and provider."""
    responses = read_input(spark, source, "list_responses")
    intervals = build_availability_intervals(responses).withColumn(
        "calendar", collect_harvest_dates(responses)
    )
    return intervals.select(
        "id",
        "provider",
        element_at("calendar", col("first")).alias("first_harvest"),
        element_at("calendar", col("last")).alias("last_harvest"),
        (col("last") - col("first") + 1).cast("bigint").alias("harvests"),
        (col("last") == array_size("calendar")).alias("is_current"),
    )


def catalogue_churn(spark: SparkSession, source: str) -> DataFrame:
    """Count the films added, removed and re-added per provider and harvest."""
    responses = read_input(spark, source, "list_responses")
    changes = (
        _get_availability_changes(responses)
        .groupBy("provider", "harvest")
        .agg(
            count_if("arrives").alias("added"),
            count_if(~col("arrives")).alias("removed"),
            count_if(col("arrives") & (col("spell") > 0)).alias("returned"),
        )
    )
    date_spine = (
        responses.select("provider")
        .distinct()
        .withColumn("calendar", collect_harvest_dates(responses))
        .select("provider", posexplode("calendar").alias("index", "harvest_date"))
        .withColumn("harvest", col("index") + 1)
    )
    cumulative_window = Window.partitionBy("provider").orderBy("harvest")
    film_count = F.sum(col("added") - col("removed")).over(cumulative_window)
    return (
        date_spine.join(changes, ["provider", "harvest"], "left")
        .fillna(0)
        .select(
            "provider",
            "harvest_date",
            film_count.alias("films"),
            "added",
            "removed",
            "returned",
        )
    )


def provider_moves(spark: SparkSession, source: str) -> DataFrame:
    """Count the films that moved from one provider to another between consecutive harvests.

    A film that leaves or joins multiple providers in one harvest is counted once per provider pair.
    """
    responses = read_input(spark, source, "list_responses")
    provider = col("provider")
    is_added = col("arrives")
    harvest_index = col("harvest")
    return (
        _get_availability_changes(responses)
        .groupBy("id", "harvest")
        .agg(
            collect_list(when(~is_added, provider)).alias("left"),
            collect_list(when(is_added, provider)).alias("joined"),
        )
        .withColumn("from_provider", explode("left"))
        .withColumn("to_provider", explode("joined"))
        .groupBy("harvest", "from_provider", "to_provider")
        .agg(count("*").alias("films"))
        .withColumn("calendar", collect_harvest_dates(responses))
        .select(
            element_at("calendar", harvest_index).alias("harvest_date"),
            element_at("calendar", harvest_index - 1).alias("previous_harvest"),
            "from_provider",
            "to_provider",
            "films",
        )
    )


def popularity_movers(
    spark: SparkSession, source: str, limit: int = TOP_MOVERS
) -> DataFrame:
    """Return each provider's top ``limit`` films by popularity growth since the prior harvest."""
    responses = read_input(spark, source, "list_responses")
    harvest_index = array_position(
        collect_harvest_dates(responses), col("harvest_date")
    )
    offer_window = Window.partitionBy("id", "provider").orderBy("harvest")
    is_consecutive = lag("harvest").over(offer_window) == col("harvest") - 1
    trending_films = (
        explode_page_results(parse_latest_pages(responses, "results.popularity"))
        .groupBy("provider", "harvest_date", "id")
        .agg(F.max("popularity").alias("popularity"))
        .withColumn("harvest", harvest_index)
        .withColumn(
            "previous_popularity",
            when(is_consecutive, lag("popularity").over(offer_window)),
        )
        .filter("previous_popularity > 0 AND popularity > previous_popularity")
        .withColumn("growth", col("popularity") / col("previous_popularity"))
    )
    group_keys = ["provider", "harvest_date"]
    ranked = top_per_group(
        trending_films, group_keys, [desc("growth"), asc("id")], limit
    )
    return ranked.select(
        *group_keys, "place", "id", "popularity", "previous_popularity", "growth"
    )


def _get_availability_changes(responses: DataFrame) -> DataFrame:
    """Emit an add event at each interval's start and a remove event one harvest after its end."""
    events_expr = "stack(2, first, true, last + 1, false) AS (harvest, arrives)"
    return build_availability_intervals(responses).selectExpr(
        "id", "provider", "spell", events_expr
    )
