"""Merge refetched credits into the film-to-person bridge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    first,
    inline_outer,
    lit,
    when,
)

from martflow.functions.lists import null_safe_concat, null_safe_zip
from martflow.model.documents import get_usable_documents
from martflow.model.films import get_latest_records
from martflow.session import run_concurrently
from martflow.sources.inputs import read_input
from martflow.sources.lake import open_lake
from martflow.sources.schemas import CREDITS_BODY, prune_schema
from martflow.sources.scratch import materialize
from martflow.sources.tables import KeyedTable, zone_by_id_range

ENTRY_TABLE = "stored_credits"

_ENTRY_KEY = ("id_filme", "person_id", "role", "job")
_ENTRY_SCHEMA = prune_schema(CREDITS_BODY, "id", "cast.id", "crew.id", "crew.job")


def extract_credit_entries(credits: DataFrame) -> DataFrame:
    """Return distinct (person, role, job) entries and fetch times from each film's latest credits.

    Rows with a null ``person_id`` are not credit entries. A film with no entries keeps one as a
    tombstone with its ``fetched_at``, so that stale credits can't restore deleted entries.
    """
    # Cast ids come after crew ids, so zipping pads the crew fields with nulls for cast entries.
    entries = null_safe_zip(
        person_id=null_safe_concat("crew.id", "cast.id"),
        crew_id="crew.id",
        job="crew.job",
    )
    role = when(col("crew_id").isNull(), "cast").otherwise("crew")
    return (
        get_latest_records(credits, entries.alias("entries"))
        .select(col("id").alias("id_filme"), "fetched_at", inline_outer("entries"))
        .select("id_filme", "fetched_at", "person_id", role.alias("role"), "job")
        .distinct()
    )


def replace_entries(table: KeyedTable, incoming: DataFrame) -> DataFrame:
    """Replace the entries of the films that are new or strictly newer in ``incoming``.

    Returns the inserted and deleted entries, each with its ``action``.
    """
    existing = table.read_matching(incoming).withColumn("incoming", lit(False))
    combined = existing.unionByName(incoming.withColumn("incoming", lit(True)))
    # Each window partition covers at most two documents. Timestamp ties go to the existing one.
    recency_window = Window.partitionBy("id_filme").orderBy(
        desc("fetched_at"), "incoming"
    )
    affected_entries = materialize(
        combined.withColumn("accepted", first("incoming").over(recency_window)).filter(
            "accepted"
        )
    )
    table.upsert(affected_entries.filter("incoming").select(incoming.columns))
    return (
        affected_entries.filter("person_id IS NOT NULL")
        .groupBy(*_ENTRY_KEY)
        .agg(count("*").alias("sides"), bool_or("incoming").alias("incoming"))
        .filter("sides = 1")
        .selectExpr(*_ENTRY_KEY, "if(incoming, 'insert', 'delete') AS action")
    )


def credit_bridge_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge refetched credits into the bridge table and return the inserts and deletes.

    The first run initialises the table from the stored credits.
    """
    lake = open_lake(spark, target)
    table = lake.keyed_table(ENTRY_TABLE, "id_filme", zone=zone_by_id_range("id_filme"))
    fetched = get_usable_documents(
        read_input(spark, source, "credit_responses"), _ENTRY_SCHEMA
    )

    def initialise_table() -> None:
        if not table.exists():
            table.overwrite(
                extract_credit_entries(read_input(spark, source, "film_credits"))
            )

    incoming, _ = run_concurrently(
        spark, lambda: materialize(extract_credit_entries(fetched)), initialise_table
    )
    return replace_entries(table, incoming)
