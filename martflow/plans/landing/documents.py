"""Land the per-film details and credits documents as JSON."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    explode_outer,
    from_json,
    get,
    inline,
    lit,
    pmod,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from martflow.functions.variants import json_type
from martflow.model.documents import is_usable
from martflow.operators.ranking import RECENCY_COLUMNS, latest_row_per_key
from martflow.sources.bodies import with_parsed_document
from martflow.sources.formats import JSON
from martflow.sources.inputs import read_input, get_source_folder
from martflow.sources.lake import Lake, open_lake
from martflow.sources.schemas import CREDITS_BODY, DETAILS_BODY, FILM_ID_BODY
from martflow.sources.scratch import cached
from martflow.sources.sizes import get_shuffle_partitions
from martflow.sources.tables import Table

DETAIL_DOCUMENTS = "detail_documents"
DETAIL_FAILURES = "detail_failures"
CREDIT_DOCUMENTS = "credit_documents"
CREDIT_FAILURES = "credit_failures"
COMPLETE_DETAILS = "whole_details"
DUMP_FOLDER = "credit_dumps"
DUMPED_CREDITS = "dumped_credits"

RESPONSES_PER_BUCKET = 250_000
MIN_BUCKETS, MAX_BUCKETS = 8, 20_000


def get_detail_documents_table(lake: Lake) -> Table:
    """Return the table of landed details, partitioned by a hash of the film id."""
    return lake.table(DETAIL_DOCUMENTS, JSON, partition_by=["id_bucket"])


def get_credit_documents_table(lake: Lake) -> Table:
    """Return the table of landed credits."""
    return lake.table(CREDIT_DOCUMENTS, JSON)


def land_details(lake: Lake, responses: DataFrame) -> DataFrame:
    """Write the latest usable details for each film and log all unusable responses.

    Partitioning by film would create billions of small files, so films are hashed into buckets
    whose count scales with the input. Buckets use Spark's shuffle hash, so the deduplication
    shuffle also clusters the documents by output partition.
    """
    target_buckets = min(
        max(math.ceil(responses.count() / RESPONSES_PER_BUCKET), MIN_BUCKETS),
        MAX_BUCKETS,
    )
    shuffle_partitions = get_shuffle_partitions(responses)
    num_buckets = next(
        n
        for n in count(target_buckets)
        if shuffle_partitions % n == 0 or n % shuffle_partitions == 0
    )
    with logging_failures(
        responses, DETAILS_BODY, lake.table(DETAIL_FAILURES)
    ) as documents:
        bucketed = latest_row_per_key(documents, "id").withColumn(
            "id_bucket", _bucket(col("id"), num_buckets)
        )
        return get_detail_documents_table(lake).overwrite(
            bucketed, notes={"hash_buckets": num_buckets}
        )


def find_details(lake: Lake, film_id: int) -> DataFrame:
    """Look up a film's landed details, using partition pruning to read only its bucket."""
    table = get_detail_documents_table(lake)
    version = table.current()
    documents = table.read(version)
    bucket = _bucket(lit(film_id), version.notes["hash_buckets"])
    return documents.filter((col("id_bucket") == bucket) & (col("id") == film_id))


def land_credits(lake: Lake, responses: DataFrame) -> DataFrame:
    """Write the latest usable credits for each film and log all unusable responses."""
    with logging_failures(
        responses, CREDITS_BODY, lake.table(CREDIT_FAILURES)
    ) as documents:
        return get_credit_documents_table(lake).overwrite(
            latest_row_per_key(documents, "id")
        )


def film_details_landing(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Land detail responses as one JSON document per film and return a summary of each."""
    stored = land_details(
        open_lake(spark, target), read_input(spark, source, "detail_responses")
    )
    return stored.select(
        "id",
        "fetched_at",
        "imdb_id",
        "original_title",
        "overview",
        "release_date",
        "runtime",
        "budget",
        "revenue",
        "popularity",
        "vote_average",
        array_size("genres").alias("n_genres"),
        array_size("production_companies").alias("n_companies"),
    )


def film_credits_landing(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Land credits responses as one JSON dataset and return a summary of each document.

    Fails if the dataset is already published. Partial output from an interrupted run is ignored.
    """
    lake = open_lake(spark, target)
    get_credit_documents_table(lake).refuse_if_published()
    stored = land_credits(lake, read_input(spark, source, "credit_responses"))
    first_crew_name = get("crew.name", 0).alias("first_crew_name")
    return stored.select(
        "id", "fetched_at", *_credits_summary_columns(), first_crew_name
    )


def undeclared_detail_fields(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store each film's latest raw details and list the fields not declared in the schema.

    ``whole_details`` keeps the raw response body, so fields added by the service (schema drift) are
    captured without code changes. Each value is returned as a JSON string with its JSON type.
    """
    lake = open_lake(spark, target)
    responses = read_input(spark, source, "detail_responses")
    with logging_failures(
        responses, FILM_ID_BODY, lake.table(DETAIL_FAILURES), "body"
    ) as bodies:
        stored = lake.table(COMPLETE_DETAILS).overwrite(
            latest_row_per_key(bodies, "id")
        )
    fields = explode_outer(from_json("body", "map<string, variant>")).alias(
        "field", "value"
    )
    return (
        stored.select("id", "fetched_at", fields)
        .filter(~col("field").isin(DETAILS_BODY.names))
        .select(
            "id",
            "field",
            "fetched_at",
            json_type(col("value")).alias("json_type"),
            coalesce(to_json("value"), lit("null")).alias("value_json"),
        )
    )


def credits_dump_split(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the files in ``credit_dumps``, each a JSON array of credits, as one row per document."""
    dumps = spark.read.text(
        f"{get_source_folder(source)}/{DUMP_FOLDER}", wholetext=True
    )
    return land_credit_dumps(open_lake(spark, target), dumps)


def land_credit_dumps(lake: Lake, dumps: DataFrame) -> DataFrame:
    """Explode the JSON arrays of credits in ``value``, write the documents and summarize each.

    A malformed dump fails the job, because skipping it would silently drop all of its films.
    """
    documents = from_json("value", ArrayType(CREDITS_BODY), {"mode": "FAILFAST"})
    stored = lake.table(DUMPED_CREDITS).overwrite(dumps.select(inline(documents)))
    return stored.select("id", *_credits_summary_columns())


@contextmanager
def logging_failures(
    responses: DataFrame, schema: StructType, log: Table, *carried: str
) -> Iterator[DataFrame]:
    """Write unusable responses to ``log`` and yield the usable documents, parsing each body once.

    The output has ``RECENCY_COLUMNS``, the ``carried`` pass-through columns and ``schema``'s fields.
    """
    document = when(is_usable(), struct(*carried, "document.*")).alias("document")
    parsed = with_parsed_document(responses, schema).select(
        *RECENCY_COLUMNS, "film_id", "http_status", document
    )
    with cached(parsed):
        log.overwrite(parsed.filter("document IS NULL").drop("document").distinct())
        yield parsed.filter("document IS NOT NULL").select(
            *RECENCY_COLUMNS, "document.*"
        )


def _bucket(film_id: Column, num_buckets: int) -> Column:
    return pmod(F.hash(film_id.cast("bigint")), lit(num_buckets))


def _credits_summary_columns() -> list[Column]:
    return [
        array_size("cast").alias("n_cast"),
        array_size("crew").alias("n_crew"),
        get("cast.name", 0).alias("first_cast_name"),
    ]
