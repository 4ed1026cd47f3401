"""Provider price history (SCD Type 2) and offers priced as of each harvest date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, explode, lag, lead, row_number, struct

from martflow.model.pages import (
    collect_harvest_dates,
    explode_page_results,
    parse_latest_pages,
)
from martflow.operators.joins import skew_join
from martflow.operators.ranking import max_row_per_key
from martflow.sources.inputs import read_input
from martflow.sources.lake import open_lake
from martflow.sources.scratch import materialize

PRICE_TABLE = "d_streaming_historico"
PRICED_OFFERS = "f_oferta_preco"

_TRACKED_FIELDS = ("nome_streaming", "valor_streaming")
_VERSION_KEY = ["id_streaming", "version"]


def build_price_versions(price_entries: DataFrame) -> DataFrame:
    """Build a version per provider name or price change. ``valid_to`` is exclusive, null if open.

    Entries without a provider, a ``valid_from`` date or a positive price are dropped. The rest are
    deduplicated by provider and date, keeping the highest ``entry_id`` as the latest correction.
    """
    dedup_keys = ["id_streaming", "valid_from"]
    valid_entries = price_entries.dropna(subset=dedup_keys).filter(
        "valor_streaming > 0"
    )
    latest_entries = max_row_per_key(valid_entries, dedup_keys, ["entry_id"])
    provider_window = Window.partitionBy("id_streaming").orderBy("valid_from")
    tracked_values = struct(*_TRACKED_FIELDS)
    flagged_entries = latest_entries.withColumn(
        "same", tracked_values.eqNullSafe(lag(tracked_values).over(provider_window))
    )
    return flagged_entries.filter("NOT same").select(
        "id_streaming",
        row_number().over(provider_window).alias("version"),
        "valid_from",
        lead("valid_from").over(provider_window).alias("valid_to"),
        *_TRACKED_FIELDS,
    )


def build_priced_offers(responses: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each harvest's distinct offers to the ``version`` and price then in effect, if any.

    Versions are first exploded by harvest date, which turns the range lookup into an equi-join.
    """
    join_keys = ["harvest_date", "id_streaming"]
    prices = materialize(
        versions.withColumn("calendar", collect_harvest_dates(responses))
        .withColumn("harvest_date", explode("calendar"))
        .filter(
            "harvest_date >= valid_from AND (valid_to IS NULL OR harvest_date < valid_to)"
        )
        .select(*join_keys, "version", "valor_streaming")
    )
    page_results = explode_page_results(parse_latest_pages(responses))
    offers = page_results.selectExpr(
        "harvest_date", "provider AS id_streaming", "id AS id_filme"
    )
    return skew_join(
        offers.distinct(), prices, join_keys, "left", spread_by=["id_filme"]
    )


def price_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish ``d_streaming_historico`` and ``f_oferta_preco``, and count offers per version."""
    lake = open_lake(spark, target)
    price_entries = read_input(spark, source, "provider_prices")
    responses = read_input(spark, source, "list_responses")
    versions = lake.publish(PRICE_TABLE, build_price_versions(price_entries))
    offers = lake.publish(PRICED_OFFERS, build_priced_offers(responses, versions))
    offer_counts = offers.groupBy(_VERSION_KEY).agg(count("*").alias("offers"))
    return versions.join(offer_counts, _VERSION_KEY, "left").fillna({"offers": 0})
