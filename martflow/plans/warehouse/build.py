"""Restartable end-to-end pipeline from raw responses to the published model."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martflow.model.films import lead_and_director_columns, identified
from martflow.model.pages import filter_latest_harvest
from martflow.operators.ranking import RECENCY_COLUMNS, max_row_per_key
from martflow.plans.landing.documents import (
    CREDIT_DOCUMENTS,
    DETAIL_DOCUMENTS,
    get_credit_documents_table,
    get_detail_documents_table,
    land_credits,
    land_details,
)
from martflow.plans.landing.list_pages import (
    HARVESTED_LIST,
    get_harvested_list_table,
    extract_listings,
    land_pages,
)
from martflow.plans.quality.listings import reconcile_counts
from martflow.plans.warehouse.availability import (
    FACT_TABLE,
    PROVIDER_TABLE,
    build_fact,
    get_provider_table,
)
from martflow.plans.warehouse.genres import GENRE_TABLE, build_genre_bridge
from martflow.plans.warehouse.mart import (
    MART_TABLE,
    build_mart,
    enrich_films,
    build_grain_metadata,
)
from martflow.session import run_concurrently
from martflow.sources import catalog
from martflow.sources.inputs import fingerprints, read_input
from martflow.sources.lake import Lake, open_lake
from martflow.sources.tables import CommitMetadata, Table

LANDED_PAGES = "landed_pages"
RECONCILIATION_TABLE = "list_reconciliation"
RESOLVED_DETAILS = "settled_details"

# Maps each stage's table to the inputs and upstream tables it depends on.
_DEPENDENCIES = {
    LANDED_PAGES: ["list_responses"],
    HARVESTED_LIST: [LANDED_PAGES],
    RECONCILIATION_TABLE: [LANDED_PAGES],
    DETAIL_DOCUMENTS: ["detail_responses"],
    RESOLVED_DETAILS: [DETAIL_DOCUMENTS, "film_details"],
    CREDIT_DOCUMENTS: ["credit_responses"],
    FACT_TABLE: [LANDED_PAGES, RESOLVED_DETAILS, "providers", "award_nominations"],
    MART_TABLE: [
        RESOLVED_DETAILS,
        CREDIT_DOCUMENTS,
        "film_credits",
        "award_nominations",
    ],
    GENRE_TABLE: [RESOLVED_DETAILS],
    PROVIDER_TABLE: ["providers"],
}
_BUILD_INPUTS = sorted(
    {name for deps in _DEPENDENCIES.values() for name in deps} - _DEPENDENCIES.keys()
)


@dataclass(frozen=True)
class Build:
    """A single lake build over a set of fingerprinted inputs."""

    lake: Lake
    inputs: dict[str, DataFrame]
    fingerprints: dict[str, int]

    def stage(self, table: Table, write: Callable[[], object]) -> DataFrame:
        """Populate ``table`` by calling ``write``, unless it is up to date with its dependencies.

        A completed stage is recorded with its row count in the ``build/<table>`` report.
        """
        if not self._finished(table):
            write()
            record = {**self._stamp(table), "rows": table.read().count()}
            self.lake.report(f"build/{table.name}", record)
        return table.read()

    def store(
        self, table: Table, rows: Callable[[], DataFrame], **options: object
    ) -> DataFrame:
        """Run a stage that overwrites ``table``. ``rows`` is not called if the stage is skipped."""
        return self.stage(table, lambda: table.overwrite(rows(), **options))

    def publish(
        self, table: Table, rows: Callable[[], DataFrame], **options: object
    ) -> DataFrame:
        """Store a table and register it in the catalog.

        The table is registered even if the write is skipped, because a previous run may have
        stopped between the two steps.
        """
        published = self.store(table, rows, **options)
        catalog.create_or_replace_view(table.name, table)
        return published

    def _finished(self, table: Table) -> bool:
        record = self.lake.last_report(f"build/{table.name}")
        return (
            bool(record)
            and table.exists()
            and self._stamp(table).items() <= record.items()
        )

    def _stamp(self, table: Table) -> CommitMetadata:
        upstream_state = {name: self._state(name) for name in _DEPENDENCIES[table.name]}
        return {"made_from": upstream_state, "version": table.published().number}

    def _state(self, name: str) -> int:
        """Return the version of an upstream table or the fingerprint of an input."""
        if name in _DEPENDENCIES:
            return self.lake.table(name).published().number
        return self.fingerprints[name]


def lake_full_build(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    change_grain: bool = False,
) -> DataFrame:
    """Land the list pages and documents, then publish the provider, genre, film and fact tables.

    A rerun executes only the stages that are incomplete or whose dependencies have changed.
    Returns the offers that have a matching film, read back from the published tables.
    """
    lake = open_lake(spark, target)
    mart_metadata = build_grain_metadata(lake, ["id_filme"], change_grain)
    # Fingerprint before listing the input files, so a file arriving in between triggers a rebuild.
    input_fingerprints = fingerprints(spark, source, _BUILD_INPUTS)
    build = Build(
        lake,
        {name: read_input(spark, source, name) for name in _BUILD_INPUTS},
        input_fingerprints,
    )
    staged_dfs = run_concurrently(
        spark,
        *(
            partial(step, build)
            for step in (_stage_pages, _stage_details, _build_billings)
        ),
    )
    fact, mart = _publish_model(build, *staged_dfs, mart_metadata)
    films = mart.select(
        "id_filme", "nome_filme", "estudio", "protagonista", "diretor", "qtd_oscar"
    )
    return fact.select("id_filme", "id_streaming", "valor_streaming").join(
        films, "id_filme"
    )


def _stage_pages(build: Build) -> DataFrame:
    table = build.lake.table(LANDED_PAGES)
    responses = build.inputs["list_responses"]
    land = partial(land_pages, build.lake, responses, table.overwrite, "total_results")
    return build.stage(table, land)


def _stage_details(build: Build) -> DataFrame:
    land = partial(land_details, build.lake, build.inputs["detail_responses"])
    landed_df = build.stage(get_detail_documents_table(build.lake), land)
    resolved_df = _prefer_landed(landed_df, build.inputs["film_details"])
    return build.store(
        build.lake.table(RESOLVED_DETAILS), partial(identified, resolved_df)
    )


def _build_billings(build: Build) -> DataFrame:
    land = partial(land_credits, build.lake, build.inputs["credit_responses"])
    credit_dfs = (
        build.stage(get_credit_documents_table(build.lake), land),
        build.inputs["film_credits"],
    )
    landed_df, stored_df = (
        df.select("id", *RECENCY_COLUMNS, *lead_and_director_columns())
        for df in credit_dfs
    )
    return _prefer_landed(landed_df, stored_df).drop(*RECENCY_COLUMNS)


def _prefer_landed(landed_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Deduplicate by film id, preferring the landed document over the latest stored one."""
    combined_df = landed_df.select(
        *stored_df.columns, lit(True).alias("landed")
    ).unionByName(stored_df.filter("id IS NOT NULL").withColumn("landed", lit(False)))
    return max_row_per_key(combined_df, ["id"], ["landed", *RECENCY_COLUMNS]).drop(
        "landed"
    )


def _publish_model(
    build: Build,
    page_rows: DataFrame,
    details: DataFrame,
    billings: DataFrame,
    mart_metadata: CommitMetadata,
) -> tuple[DataFrame, DataFrame]:
    lake = build.lake
    providers = build.inputs["providers"]
    nominations = build.inputs["award_nominations"]
    listings = extract_listings(page_rows)

    def build_films() -> DataFrame:
        enriched = enrich_films(
            details.select("id", "original_title"), billings, nominations
        )
        return build_mart(enriched, details, key="id")

    build_offers = partial(build_fact, listings, providers, details, nominations)
    build_reconciliation = partial(
        reconcile_counts,
        filter_latest_harvest(build.inputs["list_responses"]),
        page_rows,
    )
    mart_options = {"expect_rows": details.count(), "notes": mart_metadata}
    fact, mart, *_ = run_concurrently(
        lake.spark,
        lambda: build.publish(lake.table(FACT_TABLE), build_offers),
        lambda: build.publish(lake.table(MART_TABLE), build_films, **mart_options),
        lambda: build.publish(
            lake.table(GENRE_TABLE), partial(build_genre_bridge, details)
        ),
        lambda: build.publish(get_provider_table(lake), lambda: providers),
        lambda: build.store(get_harvested_list_table(lake), lambda: listings),
        lambda: build.store(lake.table(RECONCILIATION_TABLE), build_reconciliation),
    )
    return fact, mart
