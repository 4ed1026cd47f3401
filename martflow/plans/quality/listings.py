"""Data quality checks on the harvested and stored film lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from martflow.model.pages import LISTING_KEY, explode_page_results, parse_latest_pages
from martflow.operators.ranking import latest_value
from martflow.sources.inputs import read_input

# The film used for spot checks.
SPOT_CHECK_ID = "406563"

_CATALOGUE_KEY = ["harvest_date", "provider"]


def reconcile_counts(responses: DataFrame, page_rows: DataFrame) -> DataFrame:
    """Compare expected and actual film counts for each requested harvest and provider."""
    expected_counts = (
        page_rows.groupBy(*LISTING_KEY)
        .agg(latest_value("total_results").alias("announced"))
        .groupBy(_CATALOGUE_KEY)
        .agg(F.sum("announced").alias("announced"))
    )
    actual_counts = (
        explode_page_results(page_rows)
        .groupBy(_CATALOGUE_KEY)
        .agg(count("*").alias("landed"), count_distinct("id").alias("distinct_films"))
    )
    # Use a union: a join would add null filters to each side, so the pages would be parsed twice.
    counts = (
        responses.select(_CATALOGUE_KEY)
        .unionByName(expected_counts, allowMissingColumns=True)
        .unionByName(actual_counts, allowMissingColumns=True)
        .groupBy(_CATALOGUE_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("announced", "landed", "distinct_films")
            )
        )
        .fillna({"landed": 0, "distinct_films": 0})
    )
    gap = col("announced") - col("landed")
    return counts.withColumns({"gap": gap, "agrees": gap.eqNullSafe(0)})


def list_count_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the API's reported totals with ingested row counts per harvest and provider."""
    responses = read_input(spark, source, "list_responses")
    return reconcile_counts(responses, parse_latest_pages(responses, "total_results"))


def paging_repeats(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate films within a paginated listing.

    A duplicate means the ranking changed during pagination, so other films were probably skipped.
    """
    return (
        explode_page_results(
            parse_latest_pages(read_input(spark, source, "list_responses"))
        )
        .groupBy(*LISTING_KEY, "id")
        .agg(
            count("*").alias("occurrences"),
            F.min("page").alias("first_page"),
            F.max("page").alias("last_page"),
        )
        .filter("occurrences > 1")
    )


def film_list_lookup(
    spark: SparkSession, source: str, film_id: str = SPOT_CHECK_ID
) -> DataFrame:
    """Look up the providers and titles for a film id in the stored list."""
    film_list = read_input(spark, source, "film_list").toDF("id", "title", "streaming")
    return film_list.filter(col("id") == film_id)
