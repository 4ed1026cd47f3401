"""Plan page requests for the paginated provider listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    format_string,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    try_subtract,
    when,
)

from martflow.model.pages import (
    LISTING_KEY,
    PAGE_KEY,
    is_page,
    parse_latest_pages,
    parse_list_responses,
)
from martflow.operators.ranking import RECENCY_COLUMNS, latest_value, latest_value_where
from martflow.sources.inputs import read_input

# The catalogue service's listing endpoint template, the default region and the pagination limit.
LISTING_REQUEST = (
    "/discover/movie?page=%s&watch_region=%s&with_watch_providers=%s&segment=%s"
)
REGION = "BR"
MAX_PAGES = 500


def page_request_plan(
    spark: SparkSession, source: str, region: str = REGION
) -> DataFrame:
    """Generate all page requests for each listing from the page count on its first page.

    ``over_ceiling`` flags listings that exceed the pagination limit and need more segments.
    """
    responses = read_input(spark, source, "list_responses")
    listings = parse_latest_pages(responses.filter("page = 1"), "total_pages").filter(
        "total_pages >= 1"
    )
    page_numbers = sequence(lit(1), least("total_pages", lit(MAX_PAGES)))
    request = format_string(
        LISTING_REQUEST, "page", lit(region), "provider", "segment_id"
    )
    return listings.withColumn("page", explode(page_numbers)).select(
        *PAGE_KEY,
        request.alias("request"),
        (col("total_pages") > MAX_PAGES).alias("over_ceiling"),
    )


def oversized_listings(spark: SparkSession, source: str) -> DataFrame:
    """Find listings that exceed the pagination limit and the number of segments each needs."""
    pages = parse_latest_pages(
        read_input(spark, source, "list_responses"), "total_pages", "total_results"
    )
    return (
        pages.groupBy(*LISTING_KEY)
        .agg(*(F.max(name).alias(name) for name in ("total_pages", "total_results")))
        .withColumn("pages_out_of_reach", try_subtract("total_pages", lit(MAX_PAGES)))
        .withColumn("segments_needed", ceil(col("total_pages") / MAX_PAGES))
        .filter("pages_out_of_reach > 0")
    )


def list_harvest_resume(spark: SparkSession, source: str) -> DataFrame:
    """List the pages missing from an interrupted or failing harvest, with their previous attempts.

    A listing's expected page count is the maximum ``total_pages`` across its pages, and at least 1.
    """
    requests = _aggregate_request_outcomes(read_input(spark, source, "list_responses"))
    # Only pages within the pagination limit can be pending, which bounds both collected lists.
    within_limit = col("page").between(1, MAX_PAGES)
    failure_entry = struct("page", struct("attempts", "last_status"))
    listings = requests.groupBy(*LISTING_KEY).agg(
        F.max("total_pages").alias("announced"),
        collect_list(when(within_limit & col("fetched"), col("page"))).alias("fetched"),
        map_from_entries(
            collect_list(when(within_limit & ~col("fetched"), failure_entry))
        ).alias("failures"),
    )
    last_page = least(greatest("announced", lit(1)), lit(MAX_PAGES))
    missing_pages = array_except(sequence(lit(1), last_page), "fetched")
    attempt_summary = try_element_at("failures", "page")
    return listings.withColumn("page", explode(missing_pages)).select(
        *PAGE_KEY,
        coalesce(attempt_summary["attempts"], lit(0)).alias("attempts"),
        attempt_summary["last_status"].alias("last_status"),
    )


def _aggregate_request_outcomes(responses: DataFrame) -> DataFrame:
    attempts = parse_list_responses(responses, "total_pages").select(
        *PAGE_KEY,
        *RECENCY_COLUMNS,
        "http_status",
        "document.total_pages",
        is_page().alias("is_page"),
    )
    by_request = attempts.distinct().groupBy(*PAGE_KEY)
    return by_request.agg(
        count("*").alias("attempts"),
        latest_value("http_status").alias("last_status"),
        bool_or("is_page").alias("fetched"),
        latest_value_where("total_pages", col("is_page")).alias("total_pages"),
    )
