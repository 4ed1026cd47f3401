"""Land the paginated provider listings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit, posexplode, when

from martflow.functions.text import cast_if_matches
from martflow.model.pages import (
    PAGE_KEY,
    get_latest_pages,
    explode_page_results,
    filter_latest_harvest,
    parse_latest_pages,
    get_rejected_responses,
    classify_responses,
)
from martflow.sources.formats import CSV
from martflow.sources.inputs import read_input
from martflow.sources.lake import Lake, open_lake
from martflow.sources.scratch import cached, materialize
from martflow.sources.tables import Table

HARVEST_ARCHIVE = "harvest_pages"
HARVEST_QUARANTINE = "harvest_quarantine"
HARVESTED_LIST = "harvested_list"
PAGE_ARCHIVE = "page_archive"
PAGE_QUARANTINE = "page_quarantine"


def archive_by_provider(lake: Lake, table_name: str, responses: DataFrame) -> DataFrame:
    """Write responses with their raw bodies, partitioned by provider, and read them back.

    Each task writes its own files, because repartitioning by provider would put the largest
    catalogue in a single task. Non-numeric providers may not be valid directory names, so they
    share the ``other`` partition.
    """
    partition_value = coalesce(
        cast_if_matches(col("provider"), "[0-9]{1,18}", "string"), lit("other")
    )
    table = lake.table(table_name, partition_by=["catalogue"])
    return table.overwrite(responses.withColumn("catalogue", partition_value)).drop(
        "catalogue"
    )


def get_harvested_list_table(lake: Lake) -> Table:
    """Return the table holding the latest harvest's film-by-provider list."""
    return lake.table(HARVESTED_LIST, CSV)


def read_harvested_list(lake: Lake) -> DataFrame:
    """Read the harvested list from CSV, where empty and null titles are indistinguishable."""
    # Providers are never null, so a null read from CSV was originally an empty string.
    return get_harvested_list_table(lake).read().fillna({"streaming": ""})


def extract_listings(pages: DataFrame) -> DataFrame:
    """Explode page results into ``id``, ``title`` and ``streaming``, keeping duplicates."""
    return explode_page_results(pages).select(
        "id", "title", col("provider").alias("streaming")
    )


def land_pages(
    lake: Lake, responses: DataFrame, store: Callable[[DataFrame], object], *fields: str
) -> None:
    """Archive the latest harvest, quarantine failed responses and pass its pages to ``store``.

    Pages include the result ids and titles and the requested ``fields``. Each body is parsed once.
    """
    archived = archive_by_provider(
        lake, HARVEST_ARCHIVE, filter_latest_harvest(responses)
    )
    with cached(classify_responses(archived, "results.title", *fields)) as classified:
        lake.table(HARVEST_QUARANTINE).overwrite(get_rejected_responses(classified))
        store(get_latest_pages(classified))


def land_film_list(lake: Lake, responses: DataFrame) -> DataFrame:
    """Land the latest harvest, write its film list as CSV and read it back."""
    table = get_harvested_list_table(lake)
    land_pages(lake, responses, lambda pages: table.overwrite(extract_listings(pages)))
    return read_harvested_list(lake)


def film_list_harvest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the film-by-provider list from the latest harvest and write it as CSV with a header."""
    return land_film_list(
        open_lake(spark, target), read_input(spark, source, "list_responses")
    )


def page_results_expand(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Archive all list responses and explode each page's results into rows with all fields."""
    responses = read_input(spark, source, "list_responses")
    archived = archive_by_provider(open_lake(spark, target), PAGE_ARCHIVE, responses)
    indexed_result = posexplode("results").alias("index", "result")
    results = parse_latest_pages(archived, "results").select(*PAGE_KEY, indexed_result)
    return results.selectExpr(*PAGE_KEY, "index + 1 AS position", "result.*")


def page_response_triage(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Classify each list response and quarantine timeouts, errors and malformed bodies."""
    classified = materialize(
        classify_responses(
            read_input(spark, source, "list_responses"), "status_message"
        )
    )
    open_lake(spark, target).table(PAGE_QUARANTINE).overwrite(
        get_rejected_responses(classified)
    )
    error_message = when(col("verdict") == "error", col("document.status_message"))
    return classified.select(
        "landing_id",
        "provider",
        "page",
        "http_status",
        "verdict",
        array_size("document.results").alias("n_results"),
        error_message.alias("status_message"),
    ).distinct()
