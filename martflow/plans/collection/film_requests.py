"""Plan requests for missing or stale film documents and report failed requests."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    date_diff,
    format_string,
    lit,
    size,
)

from martflow.model.documents import (
    FILM_KINDS,
    RESPONSE_INPUTS,
    is_usable,
    is_not_found,
    read_responses_by_kind,
    get_usable_documents,
)
from martflow.model.offers import HEADER_ID
from martflow.model.pages import (
    explode_page_results,
    filter_latest_harvest,
    parse_latest_pages,
)
from martflow.operators.ranking import RECENCY_COLUMNS, latest_value_where
from martflow.plans.landing.list_pages import land_film_list
from martflow.sources.bodies import with_parsed_document
from martflow.sources.inputs import read_input
from martflow.sources.lake import open_lake
from martflow.sources.schemas import FILM_ID_BODY

# Per-film endpoint templates for the catalogue service.
FILM_REQUESTS = {"details": "/movie/%s", "credits": "/movie/%s/credits?language=en-US"}

MAX_AGE_DAYS = 30

CURRENT_LIST = "current_list"
REQUEST_TABLE = "film_requests"

_STORED_INPUTS = {"details": "film_details", "credits": "film_credits"}


def get_pending_requests(source: str, films: DataFrame) -> DataFrame:
    """Return a ``request`` for each film and ``kind`` that has no stored or fetched document.

    ``films`` must have one row per ``id_filme`` (numeric or string). Other columns are preserved.
    """
    read = partial(read_input, films.sparkSession, source)
    film_id = col("id").cast(films.schema["id_filme"].dataType).alias("id_filme")

    def get_pending_for_kind(kind: str) -> DataFrame:
        fetched = get_usable_documents(read(RESPONSE_INPUTS[kind]), FILM_ID_BODY)
        existing_ids = (
            read(_STORED_INPUTS[kind])
            .select(film_id)
            .union(fetched.select(film_id))
            .distinct()
        )
        return films.join(existing_ids, "id_filme", "left_anti").select(
            lit(kind).alias("kind"),
            "id_filme",
            format_string(FILM_REQUESTS[kind], "id_filme").alias("request"),
            *films.drop("id_filme").columns,
        )

    return reduce(DataFrame.union, map(get_pending_for_kind, FILM_KINDS))


def pending_film_requests(spark: SparkSession, source: str) -> DataFrame:
    """List pending details and credits requests so that an interrupted collection can resume.

    Ids are compared as raw strings, so malformed ids appear in the output instead of being dropped.
    """
    film_ids = read_input(spark, source, "film_list").select(
        col("_c0").alias("id_filme")
    )
    return get_pending_requests(
        source, film_ids.filter(col("id_filme") != HEADER_ID).distinct()
    )


def harvest_to_requests(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the film list from the latest harvest and derive its pending requests.

    The list is written as CSV and curated into the registered table ``current_list``. The requests
    are written to ``film_requests`` for the collector, along with each film's provider count.
    """
    lake = open_lake(spark, target)
    film_list = land_film_list(lake, read_input(spark, source, "list_responses"))
    lake.publish(CURRENT_LIST, film_list.hint("rebalance"))
    by_film = spark.table(CURRENT_LIST).groupBy(col("id").alias("id_filme"))
    provider_counts = by_film.agg(
        size(collect_set("streaming")).cast("bigint").alias("n_providers")
    )
    return lake.table(REQUEST_TABLE).overwrite(
        get_pending_requests(source, provider_counts)
    )


def detail_refresh_queue(
    spark: SparkSession, source: str, max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """List requests for available films whose details are missing or older than ``max_age_days``.

    Age is measured as of the latest harvest. A 404 counts as a check, so withdrawn films aren't
    requested on every run. A collector with a quota fetches the highest ``popularity`` first.
    """
    read = partial(read_input, spark, source)
    available_films = (
        explode_page_results(
            parse_latest_pages(
                filter_latest_harvest(read("list_responses")), "results.popularity"
            )
        )
        .groupBy("id")
        .agg(*(F.max(name).alias(name) for name in ("harvest_date", "popularity")))
    )
    latest_checks = (
        with_parsed_document(read("detail_responses"), FILM_ID_BODY)
        .filter(is_usable() | is_not_found())
        .select(col("film_id").alias("id"), "fetched_at")
        .unionByName(read("film_details").select("id", "fetched_at"))
        .groupBy("id")
        .agg(F.max("fetched_at").alias("checked_at"))
    )
    queue = available_films.join(latest_checks, "id", "left").select(
        "id",
        "popularity",
        "checked_at",
        date_diff("harvest_date", col("checked_at").cast("date")).alias("age_days"),
        format_string(FILM_REQUESTS["details"], "id").alias("request"),
    )
    return queue.filter(col("age_days").isNull() | (col("age_days") > max_age_days))


def failed_request_log(spark: SparkSession, source: str) -> DataFrame:
    """Report films with failed requests, their latest failure and whether a document arrived."""
    responses = read_responses_by_kind(partial(read_input, spark, source), FILM_KINDS)
    attempts = with_parsed_document(responses, FILM_ID_BODY).select(
        "kind",
        "film_id",
        *RECENCY_COLUMNS,
        "http_status",
        (~is_usable()).alias("failed"),
    )
    failed = col("failed")
    by_film = attempts.distinct().groupBy("kind", "film_id")
    return by_film.agg(
        count("*").alias("attempts"),
        count_if(failed).alias("failures"),
        latest_value_where("fetched_at", failed).alias("last_failed_at"),
        latest_value_where("http_status", failed).alias("last_status"),
        bool_or(~failed).alias("has_document"),
    ).filter("failures > 0")
