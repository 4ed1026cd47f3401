"""Compact per-film responses into a date-partitioned archive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    every,
    expr,
    first,
    lit,
    octet_length,
    struct,
)

from martflow.model.documents import FILM_KINDS, read_responses_by_kind
from martflow.sources.inputs import read_input
from martflow.sources.lake import Lake, open_lake
from martflow.sources.tables import Table

RESPONSE_ARCHIVE = "response_archive"

RESPONSES_PER_BLOCK = 100_000

_DAY_KEY = ("kind", "fetch_date")
_RESPONSE_KEY = [*_DAY_KEY, "landing_id"]


def get_response_archive_table(lake: Lake) -> Table:
    """Return the response archive table, partitioned by kind and fetch date."""
    return lake.table(RESPONSE_ARCHIVE, partition_by=_DAY_KEY)


def archive_responses(archive: Table, responses: DataFrame) -> None:
    """Deduplicate responses and append those not yet archived, writing few files per partition.

    Large partitions are split across tasks and files by ``landing_id``. New files become visible
    only after their row count is validated. The collector's source files are not modified.
    """
    incoming = responses.withColumn("fetch_date", col("fetched_at").cast("date"))
    content = struct(*incoming.drop(*_RESPONSE_KEY).columns)
    records = incoming.select(
        *_RESPONSE_KEY, content.alias("content"), lit(True).alias("new")
    )
    if archive.exists():
        min_fetch_date = incoming.agg(F.min("fetch_date")).first()[0]
        archived = archive.read().filter(col("fetch_date") >= lit(min_fetch_date))
        records = records.union(archived.selectExpr(*_RESPONSE_KEY, "NULL", "false"))
    # A single shuffle deduplicates, matches archived keys and clusters rows by output file.
    new_responses = (
        records.withColumn("block", expr(f"landing_id div {RESPONSES_PER_BLOCK}"))
        .repartition(*_DAY_KEY, "block")
        .groupBy(*_RESPONSE_KEY, "block")
        .agg(first("content").alias("content"), every("new").alias("new"))
        .filter("new")
        .select(*_RESPONSE_KEY, "content.*")
        .select(incoming.columns)
    )
    archive.append(new_responses, expect_rows=new_responses.count())


def compact_responses(lake: Lake, responses: DataFrame) -> DataFrame:
    """Archive responses, which must have a ``kind`` column, and return daily archive statistics."""
    archive = get_response_archive_table(lake)
    archive_responses(archive, responses)
    by_day = archive.read().groupBy(*_DAY_KEY)
    return by_day.agg(
        count("*").alias("responses"),
        count_distinct("film_id").alias("films"),
        count_if(col("body").isNull()).alias("null_bodies"),
        coalesce(F.sum(octet_length("body")), lit(0)).alias("body_bytes"),
    )


def response_log_compaction(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compact the collector's small files into the archive and return daily statistics."""
    responses = read_responses_by_kind(partial(read_input, spark, source), FILM_KINDS)
    return compact_responses(open_lake(spark, target), responses)
