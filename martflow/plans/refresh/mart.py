"""Incrementally refresh a published film table from newly arrived documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from martflow.model.film_state import (
    FILM_COLUMNS,
    HAS_IMDB_ID,
    union_details_and_credits,
    merge_halves,
)
from martflow.model.films import identified
from martflow.sources import catalog
from martflow.sources.inputs import read_input, unapplied_rows
from martflow.sources.lake import open_lake
from martflow.sources.scratch import materialize
from martflow.sources.tables import KeyedTable, Version, zone_by_id_range

STATE_TABLE = "refreshed_films"
FILE_LEDGER = "refreshed_films_ledger"

INITIAL_LOAD_CUTOFF = "2024-03-01 00:00:00"


def refresh_films(table: KeyedTable, details: DataFrame, credits: DataFrame) -> None:
    """Merge documents, upserting only changed films. Idempotent and order-independent."""
    incoming = materialize(_build_film_states(details, credits))
    existing = table.read_matching(incoming)
    changed = materialize(merge_halves(incoming.union(existing)).subtract(existing))
    if not changed.isEmpty():
        table.upsert(changed)


def classify_changes_since(table: KeyedTable, version: Version) -> DataFrame:
    """Return the current films with an ``outcome`` against ``version``: new, changed or same."""
    current = table.read()
    row_struct = struct(*current.columns)
    previous = table.read(version).select("id_filme", row_struct.alias("before"))
    outcome = (
        when(col("before").isNull(), "new")
        .when(col("before") == row_struct, "same")
        .otherwise("changed")
    )
    return current.join(previous, "id_filme", "left").select(
        *current.columns, outcome.alias("outcome")
    )


def film_mart_incremental(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    initial_load_cutoff: str = INITIAL_LOAD_CUTOFF,
) -> DataFrame:
    """Refresh ``refreshed_films`` and classify each film's change since the initial load.

    If the table doesn't exist, it is initialised from documents fetched before the cutoff. A
    ledger tracks processed input files, so late-arriving files are always picked up.
    """
    lake = open_lake(spark, target)
    table = lake.keyed_table(
        STATE_TABLE,
        "id",
        zone=zone_by_id_range("id"),
        shown=FILM_COLUMNS,
        shown_if=HAS_IMDB_ID,
    )
    if not table.exists():
        before_cutoff = col("fetched_at") < lit(initial_load_cutoff).cast(
            "timestamp_ntz"
        )
        inputs = (
            read_input(spark, source, name) for name in ("film_details", "film_credits")
        )
        table.overwrite(
            _build_film_states(*(df.filter(before_cutoff) for df in inputs))
        )
        catalog.create_or_replace_view(STATE_TABLE, table)
    ledger = lake.table(FILE_LEDGER)
    with (
        unapplied_rows(ledger, source, "film_details") as details,
        unapplied_rows(ledger, source, "film_credits") as credits,
    ):
        refresh_films(table, details, credits)
    catalog.create_or_replace_view(STATE_TABLE, table)
    return classify_changes_since(table, table.version(1))


def _build_film_states(details: DataFrame, credits: DataFrame) -> DataFrame:
    return merge_halves(union_details_and_credits(identified(details), credits))
