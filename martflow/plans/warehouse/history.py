"""History tables: SCD Type 2 film versions and per-harvest availability snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, get, lit, struct

from martflow.model.documents import get_usable_documents
from martflow.model.films import rename_to_model_columns
from martflow.model.offers import explode_providers
from martflow.model.pages import (
    collect_harvest_dates,
    explode_page_results,
    parse_latest_pages,
)
from martflow.operators.runs import build_version_history
from martflow.sources.inputs import read_input
from martflow.sources.lake import open_lake
from martflow.sources.schemas import DETAILS_BODY, prune_schema

HISTORY_TABLE = "d_filme_historico"
SNAPSHOT_TABLE = "f_disponibilidade_historico"

TRACKED_FIELDS = ("original_title", "imdb_id", "budget", "revenue", "runtime")
SNAPSHOT_FIELDS = ("original_title", "vote_average", "vote_count")


def film_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish ``d_filme_historico`` with every version of each film and its validity period.

    A new version starts whenever a tracked field changes, even back to an earlier value.
    """
    history = build_version_history(
        read_input(spark, source, "film_details"), "id", TRACKED_FIELDS
    )
    return open_lake(spark, target).publish(HISTORY_TABLE, history)


def build_snapshots(list_responses: DataFrame, detail_records: DataFrame) -> DataFrame:
    """Join each harvest's offers to the film's latest ``details`` as of the harvest date.

    Detail records are first aggregated to the maximum ``details`` per film and next harvest date.
    This limits a film's window to two rows per harvest, however often the film was fetched.
    """
    offers = (
        explode_page_results(parse_latest_pages(list_responses))
        .groupBy("id", "harvest_date")
        .agg(collect_set("provider").alias("providers"))
    )
    fetch_date = col("details.fetched_at").cast("date")
    next_harvest = get(
        F.filter("calendar", lambda harvest_date: harvest_date >= fetch_date), 0
    )
    detail_updates = (
        detail_records.withColumn("calendar", collect_harvest_dates(list_responses))
        .groupBy("id", next_harvest.alias("harvest_date"))
        .agg(F.max("details").alias("details"))
        .dropna()
    )
    as_of = F.max("details").over(Window.partitionBy("id").orderBy("harvest_date"))
    timeline = offers.unionByName(detail_updates, allowMissingColumns=True).withColumn(
        "details", as_of
    )
    detail_columns = (f"details.{name}" for name in ("fetched_at", *SNAPSHOT_FIELDS))
    snapshots = explode_providers(timeline).select(
        "harvest_date", "id_streaming", "id", *detail_columns
    )
    return rename_to_model_columns(snapshots)


def availability_snapshots(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish ``f_disponibilidade_historico``: offers per harvest with point-in-time film details.

    Later titles and ratings never leak into earlier harvests, so past reports are reproducible.
    When ``fetched_at`` ties, ``detail_responses`` takes precedence over ``film_details``.
    """
    body_schema = prune_schema(DETAILS_BODY, "id", *SNAPSHOT_FIELDS)
    detail_sources = (
        read_input(spark, source, "film_details"),
        get_usable_documents(
            read_input(spark, source, "detail_responses"), body_schema
        ),
    )
    details = struct("fetched_at", "origin", "landing_id", *SNAPSHOT_FIELDS).alias(
        "details"
    )
    stored_df, fetched_df = (
        df.withColumn("origin", lit(priority)).select("id", details)
        for priority, df in enumerate(detail_sources)
    )
    snapshots = build_snapshots(
        read_input(spark, source, "list_responses"), stored_df.union(fetched_df)
    )
    return open_lake(spark, target).publish(SNAPSHOT_TABLE, snapshots)
