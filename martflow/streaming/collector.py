"""Collector monitoring: hourly request health and retry sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when

from martflow.functions.time import time_bucket_start
from martflow.model.documents import (
    HTTP_NOT_FOUND,
    HTTP_OK,
    HTTP_THROTTLED,
    RESPONSE_INPUTS,
)
from martflow.operators.ranking import RECENCY_COLUMNS
from martflow.operators.sessions import merge_sessions
from martflow.sources.lake import open_lake
from martflow.sources.scratch import cached
from martflow.sources.tables import KeyedTable, zone_by_day
from martflow.streaming.batches import (
    MicroBatch,
    TriggerConfig,
    read_response_stream,
    run_stream,
)

HEALTH_TABLE = "request_health"
HEALTH_LEDGER = "request_health_ledger"
SESSION_TABLE = "retry_sessions"
SESSION_LEDGER = "retry_sessions_ledger"

SESSION_GAP = timedelta(minutes=10)

_STATUS_COLUMNS = ("kind", *RECENCY_COLUMNS, "http_status")
_HOUR_KEY = ("kind", "hour_start")
_SESSION_COLUMNS = ("film_id", "first_at", "last_at", "attempts", "failures")


def stream_request_health(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Count responses by kind, clock hour and status to surface throttling and outages."""
    lake = open_lake(spark, target)
    output_columns = ("*", "(responses - ok) / responses AS failure_rate")
    table = lake.keyed_table(
        HEALTH_TABLE, *_HOUR_KEY, zone="year(hour_start)", shown=output_columns
    )
    ledger = lake.table(HEALTH_LEDGER)
    statuses_df = read_response_stream(spark, source, pace, *RESPONSE_INPUTS).select(
        *_STATUS_COLUMNS
    )

    def process_batch(batch: MicroBatch) -> None:
        with batch.first_deliveries(ledger, table) as new_df:
            batch.merge(table, _to_status_counts(new_df), _aggregate_hourly)

    run_stream(statuses_df, process_batch, lake, HEALTH_TABLE, pace)
    return table.read()


def stream_retry_sessions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Sessionize each film's detail requests with a maximum gap of ten minutes.

    A session is stored under every day it spans, but only the first day's row is visible. Each
    batch reads only the days around its requests and rewrites only the sessions they extend or merge.
    """
    lake = open_lake(spark, target)
    table = lake.keyed_table(
        SESSION_TABLE,
        *("film_id", "day", "first_at"),
        zone=zone_by_day("day"),
        shown=_SESSION_COLUMNS,
        shown_if="attempts > 0 AND day = date(first_at)",
    )
    ledger = lake.table(SESSION_LEDGER)
    requests_df = read_response_stream(spark, source, pace, "details").select(
        "film_id", *_STATUS_COLUMNS
    )

    def process_batch(batch: MicroBatch) -> None:
        with (
            batch.first_deliveries(ledger, table) as new_df,
            cached(
                _merge_retry_sessions(_to_single_event_sessions(new_df))
            ) as new_sessions_df,
        ):
            changes_df = (
                _get_changed_sessions(table, new_sessions_df)
                if table.exists()
                else new_sessions_df
            )
            batch.upsert(table, _explode_by_day(changes_df))

    run_stream(requests_df, process_batch, lake, SESSION_TABLE, pace)
    return table.read()


def _to_status_counts(responses_df: DataFrame) -> DataFrame:
    status = col("http_status")
    conditions = {
        "responses": lit(True),
        "ok": status == HTTP_OK,
        "not_found": status == HTTP_NOT_FOUND,
        "throttled": status == HTTP_THROTTLED,
        "timeouts": status.isNull(),
        "other_errors": ~status.isin(HTTP_OK, HTTP_NOT_FOUND, HTTP_THROTTLED),
    }
    indicators = (
        when(condition, 1).otherwise(0).alias(name)
        for name, condition in conditions.items()
    )
    hour_start = time_bucket_start("fetched_at", timedelta(hours=1))
    return responses_df.select("kind", hour_start.alias("hour_start"), *indicators)


def _aggregate_hourly(tallies: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name) for name in tallies.columns if name not in _HOUR_KEY
    )
    return tallies.groupBy(*_HOUR_KEY).agg(*sums)


def _to_single_event_sessions(responses_df: DataFrame) -> DataFrame:
    return responses_df.select(
        "film_id",
        col("fetched_at").alias("first_at"),
        col("fetched_at").alias("last_at"),
        lit(1).alias("attempts"),
        when(col("http_status") == HTTP_OK, 0).otherwise(1).alias("failures"),
    )


def _merge_retry_sessions(sessions_df: DataFrame) -> DataFrame:
    return merge_sessions(
        sessions_df, "film_id", SESSION_GAP, totals=["attempts", "failures"]
    )


def _explode_by_day(
    sessions_df: DataFrame, padding: timedelta = timedelta(0)
) -> DataFrame:
    """Return one row per ``day`` a session spans, after extending both ends by ``padding``."""
    bounds = col("first_at") - lit(padding), col("last_at") + lit(padding)
    return sessions_df.withColumn(
        "day", explode(sequence(*(bound.cast("date") for bound in bounds)))
    )


def _get_changed_sessions(table: KeyedTable, new_sessions_df: DataFrame) -> DataFrame:
    """Return new and updated sessions, plus zero-attempt tombstones for those merged into another."""
    nearby_df = table.read_matching(
        _explode_by_day(new_sessions_df, SESSION_GAP), "film_id", "day"
    )
    existing_df = nearby_df.filter("attempts > 0").select(*_SESSION_COLUMNS).distinct()
    merged_df = _merge_retry_sessions(new_sessions_df.union(existing_df))
    superseded_df = existing_df.join(merged_df, ["film_id", "first_at"], "left_anti")
    return merged_df.subtract(existing_df).unionByName(
        superseded_df.withColumn("attempts", lit(0))
    )
