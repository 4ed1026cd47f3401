"""Pages and harvests, parsed and deduplicated from the collector's provider listing responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    inline,
    sort_array,
    when,
)

from martflow.operators.ranking import RECENCY_COLUMNS, latest_row_per_key
from martflow.sources.bodies import with_parsed_document
from martflow.sources.schemas import LIST_BODY, prune_schema

LISTING_KEY = ("harvest_date", "provider", "segment_id")
PAGE_KEY = (*LISTING_KEY, "page")


def parse_list_responses(responses: DataFrame, *fields: str) -> DataFrame:
    """Add ``document`` with the result ids and ``fields``, such as ``"results.title"``."""
    return with_parsed_document(
        responses, prune_schema(LIST_BODY, "results.id", *fields)
    )


def is_page() -> Column:
    """Return whether a parsed response has a results array. Errors can also have status 200."""
    return col("document.results").isNotNull()


def classify_responses(responses: DataFrame, *fields: str) -> DataFrame:
    """Parse responses and add their ``verdict``: no_answer, corrupt, error, empty or good.

    Only responses that aren't pages keep their raw ``body``, so the result is cheap to cache.
    """
    verdict = (
        when(col("body").isNull(), "no_answer")
        .when(col("document").isNull(), "corrupt")
        .when(~is_page(), "error")
        .when(array_size("document.results") == 0, "empty")
        .otherwise("good")
    )
    return parse_list_responses(responses, *fields).withColumns(
        {"verdict": verdict, "body": when(~is_page(), col("body"))}
    )


def get_rejected_responses(classified: DataFrame) -> DataFrame:
    """Return the distinct classified responses that aren't pages, with raw body and verdict."""
    return classified.filter(~is_page()).drop("document").distinct()


def get_latest_pages(parsed: DataFrame) -> DataFrame:
    """Return the latest page per request from parsed responses, with body fields as columns."""
    return latest_row_per_key(
        parsed.filter(is_page()).select(*PAGE_KEY, *RECENCY_COLUMNS, "document.*"),
        *PAGE_KEY,
    )


def parse_latest_pages(responses: DataFrame, *fields: str) -> DataFrame:
    """Parse responses and return the latest page per request, with result ids and ``fields``."""
    return get_latest_pages(parse_list_responses(responses, *fields))


def explode_page_results(pages: DataFrame) -> DataFrame:
    """Return one row per result with a non-null id: the page key and the result's fields."""
    return pages.select(*PAGE_KEY, inline("results")).filter("id IS NOT NULL")


def filter_latest_harvest(responses: DataFrame) -> DataFrame:
    """Keep responses from the latest harvest date. The filter is pushed down to the scan."""
    latest_date = responses.select(F.max("harvest_date")).scalar()
    return responses.filter(col("harvest_date") == latest_date)


def collect_harvest_dates(responses: DataFrame) -> Column:
    """Return all harvest dates as a sorted array, with at most one element per calendar day."""
    dates = responses.select("harvest_date").distinct()
    return dates.select(sort_array(collect_list("harvest_date"))).scalar()
