"""Merge a harvest into the stored film list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from martflow.model.offers import get_valid_listings
from martflow.model.pages import filter_latest_harvest, parse_latest_pages
from martflow.plans.landing.list_pages import extract_listings
from martflow.sources.inputs import read_input
from martflow.sources.lake import open_lake

OFFER_TABLE = "merged_list"

_OFFER_KEY = ["id", "streaming"]


def deduplicate_offers(listings: DataFrame) -> DataFrame:
    """Return one row per film and provider, keeping the title that sorts first."""
    return listings.groupBy(_OFFER_KEY).agg(F.min("title").alias("title"))


def merge_offers(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Full outer join the offers and assign each an ``action``: insert, update, keep or absent."""
    before = existing.select(*_OFFER_KEY, struct("title").alias("before"))
    after = incoming.select(*_OFFER_KEY, struct("title").alias("after"))
    action = (
        when(col("before").isNull(), "insert")
        .when(col("after").isNull(), "absent")
        .when(col("before.title").eqNullSafe(col("after.title")), "keep")
        .otherwise("update")
    )
    title = coalesce("after", "before")["title"]
    return before.join(after, _OFFER_KEY, "full").select(
        *_OFFER_KEY, title.alias("title"), action.alias("action")
    )


def film_list_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the latest harvest into the stored list, keeping missing offers flagged as absent.

    The first run initialises the table from the input list. Each harvest is a full snapshot, so
    the table is overwritten rather than updated incrementally.
    """
    table = open_lake(spark, target).table(OFFER_TABLE)
    if not table.exists():
        table.overwrite(
            deduplicate_offers(
                get_valid_listings(read_input(spark, source, "film_list"))
            )
        )
    pages = parse_latest_pages(
        filter_latest_harvest(read_input(spark, source, "list_responses")),
        "results.title",
    )
    return table.overwrite(
        merge_offers(table.read(), deduplicate_offers(extract_listings(pages)))
    )
