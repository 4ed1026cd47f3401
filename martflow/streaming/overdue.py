"""Alerts for detail responses with no matching credits in the 24 hours before or after."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from martflow.model.documents import FILM_KINDS, is_usable
from martflow.operators.joins import skew_join_materialized
from martflow.operators.ranking import RECENCY_COLUMNS
from martflow.sources.bodies import with_parsed_document
from martflow.sources.lake import open_lake
from martflow.sources.schemas import FILM_ID_BODY
from martflow.sources.scratch import cached
from martflow.sources.tables import zone_by_day
from martflow.streaming.batches import (
    MicroBatch,
    TriggerConfig,
    read_response_stream,
    run_stream,
)

ALERT_TABLE = "overdue_alerts"
COVERAGE_TABLE = "credit_coverage"

_DAY_KEY = ["film_id", "day"]
_ALERT_COLUMNS = ("landing_id", "film_id", "fetched_at")


def build_credit_coverage(credits_df: DataFrame) -> DataFrame:
    """Split each credits response's 48-hour window across the three calendar days it overlaps.

    The previous day is covered from ``covered_from``; the same day and the next are covered until
    ``covered_until``. Two timestamps per film and day can therefore summarize any number of
    responses, which avoids join fan-out even for frequently polled films.
    """
    exploded_df = credits_df.withColumn("shift", explode(lit([-1, 0, 1])))
    return exploded_df.selectExpr(
        "film_id",
        "date_add(day, shift) AS day",
        "if(shift < 0, fetched_at - INTERVAL 24 HOURS, NULL) AS covered_from",
        "if(shift >= 0, fetched_at + INTERVAL 24 HOURS, NULL) AS covered_until",
    )


def merge_coverage(coverage: DataFrame) -> DataFrame:
    """Merge coverage intervals into one row per film and day."""
    return coverage.groupBy(_DAY_KEY).agg(
        F.min("covered_from").alias("covered_from"),
        F.max("covered_until").alias("covered_until"),
    )


def with_overdue_flag(details_df: DataFrame, coverage: DataFrame) -> DataFrame:
    """Flag detail responses that fall outside ``coverage`` as ``overdue``."""
    is_covered = "fetched_at >= covered_from OR fetched_at <= covered_until"
    joined_df = skew_join_materialized(
        details_df, coverage, _DAY_KEY, "left", spread_by=["landing_id"]
    )
    return joined_df.selectExpr(
        *RECENCY_COLUMNS, *_DAY_KEY, f"({is_covered}) IS NOT TRUE AS overdue"
    )


def stream_credits_overdue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain an alert for each usable detail response without usable credits within 24 hours.

    Alerts are raised immediately and cleared when matching credits arrive, however late.
    """
    lake = open_lake(spark, target)
    alert_table = lake.keyed_table(
        ALERT_TABLE,
        *_DAY_KEY,
        "landing_id",
        zone=zone_by_day("day"),
        shown=_ALERT_COLUMNS,
        shown_if="overdue",
    )
    coverage_table = lake.keyed_table(
        COVERAGE_TABLE, *_DAY_KEY, zone=zone_by_day("day")
    )
    usable_df = (
        with_parsed_document(
            read_response_stream(spark, source, pace, *FILM_KINDS), FILM_ID_BODY
        )
        .filter(is_usable())
        .selectExpr("kind", *RECENCY_COLUMNS, "film_id", "date(fetched_at) AS day")
    )

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows.distinct()) as responses_df:
            new_coverage_df = build_credit_coverage(
                responses_df.filter("kind = 'credits'")
            )
            batch.merge(coverage_table, new_coverage_df, merge_coverage)
            details_df = responses_df.filter("kind = 'details'")
            changes_df = with_overdue_flag(
                details_df, coverage_table.read_matching(details_df)
            ).filter("overdue")
            if alert_table.exists():
                open_alerts_df = alert_table.read_matching(
                    new_coverage_df, *_DAY_KEY
                ).filter("overdue")
                rechecked_df = with_overdue_flag(
                    open_alerts_df, merge_coverage(new_coverage_df)
                )
                changes_df = changes_df.unionByName(rechecked_df.filter("NOT overdue"))
            batch.upsert(alert_table, changes_df)

    run_stream(usable_df, process_batch, lake, ALERT_TABLE, pace)
    return alert_table.read()
