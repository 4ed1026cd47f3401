"""Film tables updated incrementally as details and credits arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from martflow.model.awards import count_wins_per_title
from martflow.model.documents import is_usable, is_not_found, get_usable_documents
from martflow.model.film_state import (
    FILM_COLUMNS,
    HAS_IMDB_ID,
    PRUNED_CREDITS_SCHEMA,
    PRUNED_DETAILS_SCHEMA,
    union_details_and_credits,
    merge_halves,
)
from martflow.operators.joins import skew_join_materialized
from martflow.operators.ranking import RECENCY_COLUMNS, latest_row_per_key
from martflow.sources.bodies import with_parsed_document
from martflow.sources.inputs import fingerprints, read_input
from martflow.sources.lake import open_lake
from martflow.sources.schemas import DETAILS_BODY
from martflow.sources.scratch import materialize
from martflow.sources.tables import zone_by_id_range
from martflow.streaming.batches import (
    MicroBatch,
    TriggerConfig,
    read_response_stream,
    run_stream,
)

LIVE_DETAILS = "live_details"
LIVE_MART = "live_mart"

_OUTPUT_FIELDS = (
    "imdb_id",
    "original_title",
    "popularity",
    "vote_average",
    "vote_count",
    "revenue",
)


def extract_detail_changes(responses_df: DataFrame) -> DataFrame:
    """Convert detail responses to change records, where a null ``document`` marks a delete."""
    changes_df = with_parsed_document(responses_df, DETAILS_BODY).filter(
        is_usable() | is_not_found()
    )
    document = when(~is_not_found(), col("document"))
    return changes_df.select(
        col("film_id").alias("id"), *RECENCY_COLUMNS, document.alias("document")
    )


def stream_current_details(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the latest details for each film and delete films removed upstream.

    A delete leaves a hidden tombstone, so a late-arriving older response can't restore the film.
    """
    lake = open_lake(spark, target)
    output_columns = (
        "id",
        "fetched_at",
        *(f"document.{name}" for name in _OUTPUT_FIELDS),
    )
    table = lake.keyed_table(
        LIVE_DETAILS,
        "id",
        zone=zone_by_id_range("id"),
        shown=output_columns,
        shown_if="document.id IS NOT NULL",
    )
    changes_df = extract_detail_changes(
        read_response_stream(spark, source, pace, "details")
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.merge(table, batch.rows, lambda df: latest_row_per_key(df, "id"))

    run_stream(changes_df, process_batch, lake, LIVE_DETAILS, pace)
    return table.read()


def stream_film_mart(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Build mart rows from details and credits, regardless of arrival order or delay.

    Award counts are stored with each row. If the awards file has changed when the job starts, they
    are recomputed for all films.
    """
    lake = open_lake(spark, target)
    output_columns = [
        *(column for column in FILM_COLUMNS if not column.endswith("receita")),
        "qtd_oscar",
    ]
    table = lake.keyed_table(
        LIVE_MART,
        "id",
        zone=zone_by_id_range("id"),
        shown=output_columns,
        shown_if=HAS_IMDB_ID,
    )
    award_fingerprints = fingerprints(spark, source, ["award_nominations"])
    wins_df = materialize(
        count_wins_per_title(read_input(spark, source, "award_nominations"))
    )
    if award_fingerprints != lake.last_report(LIVE_MART):
        if table.exists():
            table.overwrite(
                _with_award_count(table.read_stored(), wins_df), notes=table.notes()
            )
        lake.report(LIVE_MART, award_fingerprints)
    details_df = get_usable_documents(
        read_response_stream(spark, source, pace, "details"), PRUNED_DETAILS_SCHEMA
    )
    credits_df = get_usable_documents(
        read_response_stream(spark, source, pace, "credits"), PRUNED_CREDITS_SCHEMA
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.merge(
            table, batch.rows, merge_halves, lambda df: _with_award_count(df, wins_df)
        )

    run_stream(
        union_details_and_credits(details_df, credits_df),
        process_batch,
        lake,
        LIVE_MART,
        pace,
    )
    return table.read()


def _with_award_count(states_df: DataFrame, wins_df: DataFrame) -> DataFrame:
    """Add ``qtd_oscar``. Materializing exposes the batch size, so small batches don't shuffle ``wins_df``."""
    join_keys = ["original_title"]
    films_df = materialize(
        states_df.select("id", "details", "credits", "details.original_title")
    )
    matched_wins_df = wins_df.join(
        films_df.select(join_keys).distinct(), join_keys, "left_semi"
    )
    return skew_join_materialized(
        films_df, matched_wins_df, join_keys, "left", spread_by=["id"]
    ).drop(*join_keys)
