"""Health metrics for the catalogue service: outages and late-arriving responses."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from martflow.functions.time import time_bucket_start
from martflow.model.documents import (
    HTTP_SERVER_ERROR,
    HTTP_THROTTLED,
    RESPONSE_INPUTS,
    read_responses_by_kind,
)
from martflow.operators.ranking import RECENCY_COLUMNS
from martflow.operators.running import with_running_max
from martflow.operators.sessions import merge_sessions
from martflow.sources.inputs import read_input

OUTAGE_WINDOW = timedelta(minutes=10)
OUTAGE_FAILURE_RATE = 0.75
MIN_OUTAGE_FAILURES = 5


def service_outages(
    spark: SparkSession, source: str, min_failures: int = MIN_OUTAGE_FAILURES
) -> DataFrame:
    """Detect service outages, whose requests are worth retrying.

    An outage is a run of consecutive ten-minute windows, in each of which at least 75% of a kind's
    responses were timeouts, throttled or server errors. A 404 does not count as a failure.
    """
    status = col("http_status")
    failed = (
        status.isNull() | (status == HTTP_THROTTLED) | (status >= HTTP_SERVER_ERROR)
    )
    failing_windows = (
        _read_response_metadata(spark, source, "http_status")
        .withColumn("first_at", time_bucket_start("fetched_at", OUTAGE_WINDOW))
        .groupBy("kind", "first_at")
        .agg(count("*").alias("responses"), count_if(failed).alias("failures"))
        .filter(col("failures") >= col("responses") * OUTAGE_FAILURE_RATE)
        .withColumn("last_at", col("first_at"))
    )
    outages = merge_sessions(
        failing_windows, "kind", OUTAGE_WINDOW, ["responses", "failures"]
    )
    return outages.filter(col("failures") >= min_failures).select(
        "kind",
        col("first_at").alias("starts_at"),
        (col("last_at") + lit(OUTAGE_WINDOW)).alias("ends_at"),
        "responses",
        "failures",
    )


def arrival_lateness(spark: SparkSession, source: str) -> DataFrame:
    """Measure late arrivals per fetch date, showing how long daily metrics can keep changing.

    A response's delay is how far its fetch time lags behind its table's high-water mark, the
    maximum fetch time seen when the response arrived.
    """
    arrivals = with_running_max(
        _read_response_metadata(spark, source), "kind", "landing_id", "fetched_at"
    )
    delay = col("running_max") - col("fetched_at")
    return arrivals.groupBy(
        "kind", col("fetched_at").cast("date").alias("fetch_date")
    ).agg(
        count("*").alias("responses"),
        count_if(delay > lit(timedelta(0))).alias("late"),
        count_if(delay > lit(timedelta(days=1))).alias("over_a_day_late"),
        F.max(delay).cast("bigint").alias("longest_delay_seconds"),
    )


def _read_response_metadata(
    spark: SparkSession, source: str, *columns: str
) -> DataFrame:
    """Read deduplicated responses of all kinds, without their bodies."""
    responses = read_responses_by_kind(
        partial(read_input, spark, source), RESPONSE_INPUTS
    )
    return responses.select("kind", *RECENCY_COLUMNS, *columns).distinct()
