"""Append fetched documents to the registered raw tables and build the mart from them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from martflow.plans.landing.documents import (
    CREDIT_FAILURES,
    DETAIL_FAILURES,
    logging_failures,
)
from martflow.plans.warehouse.mart import publish_mart
from martflow.session import run_concurrently
from martflow.sources import catalog
from martflow.sources.inputs import read_input
from martflow.sources.lake import Lake, open_lake
from martflow.sources.schemas import CREDITS_BODY, DETAILS_BODY
from martflow.sources.tables import Table, open_table

# Maps each stored document input to its (response input, body schema, failure log table).
_RESPONSE_SOURCES = {
    "film_details": ("detail_responses", DETAILS_BODY, DETAIL_FAILURES),
    "film_credits": ("credit_responses", CREDITS_BODY, CREDIT_FAILURES),
}

_OUTPUT_FIELDS = ("nota", "receita", "estudio", "protagonista", "diretor", "qtd_oscar")


def registered_lake_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    details: str = "d_filmes",
    credits: str = "d_creditos",
    awards: str = "oscar",
    change_grain: bool = False,
) -> DataFrame:
    """Append fetched documents to the registered tables and publish the mart from the catalog.

    The first run seeds the three tables from the stored inputs. Each valid response is appended
    once and flagged as ``added``. Failed responses are logged.
    """
    lake = open_lake(spark, target)
    table_names = {
        "film_details": details,
        "film_credits": credits,
        "award_nominations": awards,
    }
    run_concurrently(
        spark,
        *(
            partial(_refresh_registered_table, lake, source, *pair)
            for pair in table_names.items()
        ),
    )
    mart = publish_mart_from_catalog(lake, details, credits, awards, change_grain)
    return mart.select("id_filme", "nome_filme", *_OUTPUT_FIELDS)


def publish_mart_from_catalog(
    lake: Lake, details: str, credits: str, awards: str, change_grain: bool = False
) -> DataFrame:
    """Publish the mart from three catalog tables, regardless of their location or format."""
    document_dfs = (
        _reassign_landing_ids(lake.spark.table(name)) for name in (details, credits)
    )
    return publish_mart(lake, *document_dfs, lake.spark.table(awards), change_grain)


def _refresh_registered_table(
    lake: Lake, source: str, input_name: str, name: str
) -> None:
    read = partial(read_input, lake.spark, source)
    if not lake.table(name).exists():
        lake.table(name).overwrite(read(input_name))
    table = open_table(lake.spark, lake.table(name).path)
    if input_name in _RESPONSE_SOURCES:
        response_input, schema, failure_log = _RESPONSE_SOURCES[input_name]
        with logging_failures(
            read(response_input), schema, lake.table(failure_log)
        ) as documents:
            _append_new_documents(table, documents)
    catalog.create_or_replace_view(name, table)


def _append_new_documents(table: Table, documents: DataFrame) -> None:
    """Append documents that have not been added yet, deduplicated by ``landing_id``.

    Responses and stored documents have separate id sequences, so only ``added`` rows are compared.
    """
    existing_ids = _with_added_flag(table.read()).filter("added").select("landing_id")
    new_df = documents.join(existing_ids, "landing_id", "left_anti").dropDuplicates(
        ["landing_id"]
    )
    table.append(new_df.withColumn("added", lit(True)))


def _reassign_landing_ids(documents: DataFrame) -> DataFrame:
    """Make ``landing_id`` a unique composite key that favours added documents on timestamp ties."""
    return _with_added_flag(documents).withColumn(
        "landing_id", struct("added", "landing_id")
    )


def _with_added_flag(documents: DataFrame) -> DataFrame:
    is_added = (
        col("added").eqNullSafe(True) if "added" in documents.columns else lit(False)
    )
    return documents.withColumn("added", is_added)
