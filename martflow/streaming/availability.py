"""Film availability by provider, updated incrementally as list pages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, struct

from martflow.model.pages import get_rejected_responses, classify_responses
from martflow.operators.ranking import RECENCY_COLUMNS
from martflow.sources.lake import open_lake
from martflow.sources.tables import zone_by_id_range
from martflow.streaming.batches import (
    MicroBatch,
    TriggerConfig,
    read_response_stream,
    run_stream,
)

LIVE_LIST = "live_list"
LIVE_LIST_QUARANTINE = "live_list_quarantine"
LIVE_LIST_LEDGER = "live_list_ledger"

_OUTPUT_FIELDS = (
    "provider",
    "id",
    "first_harvest",
    "last_harvest",
    "sightings",
    "latest.title",
)


def extract_sightings(classified_df: DataFrame) -> DataFrame:
    """Return one row per response and distinct film, using the title of its first occurrence."""
    exploded_df = classified_df.withColumn("ids", col("document.results.id")).select(
        "*", posexplode("document.results").alias("index", "result")
    )
    return exploded_df.filter("array_position(ids, result.id) = index + 1").select(
        "provider",
        "result.id",
        col("harvest_date").alias("first_harvest"),
        col("harvest_date").alias("last_harvest"),
        lit(1).alias("sightings"),
        struct(*RECENCY_COLUMNS, "result.title").alias("latest"),
    )


def merge_sightings(rows: DataFrame) -> DataFrame:
    """Aggregate individual or pre-aggregated sightings by film and provider."""
    return rows.groupBy("id", "provider").agg(
        F.min("first_harvest").alias("first_harvest"),
        F.max("last_harvest").alias("last_harvest"),
        F.sum("sightings").alias("sightings"),
        F.max("latest").alias("latest"),
    )


def stream_availability(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the harvest date range, sighting count and latest title per film and provider."""
    lake = open_lake(spark, target)
    table = lake.keyed_table(
        LIVE_LIST, "id", "provider", zone=zone_by_id_range("id"), shown=_OUTPUT_FIELDS
    )
    ledger = lake.table(LIVE_LIST_LEDGER)
    quarantine = lake.keyed_table(LIVE_LIST_QUARANTINE, "landing_id")
    classified_df = classify_responses(
        read_response_stream(spark, source, pace, "list"), "results.title"
    )

    def process_batch(batch: MicroBatch) -> None:
        with batch.first_deliveries(ledger, table) as new_df:
            batch.merge(table, extract_sightings(new_df), merge_sightings)
            batch.upsert(quarantine, get_rejected_responses(new_df))

    run_stream(classified_df, process_batch, lake, LIVE_LIST, pace)
    return table.read()
