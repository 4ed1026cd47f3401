"""The film mart: one row per film with its studio, lead actor, director and awards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, explode, lit

from martflow.functions.films import lead_names, primary_studio
from martflow.model.awards import with_award_counts
from martflow.model.films import (
    lead_and_director_columns,
    current_credits,
    identified,
    rename_to_model_columns,
    get_latest_by_id_and_title,
)
from martflow.operators.joins import KeySkewStats, skew_join, skew_join_materialized
from martflow.sources.inputs import read_input
from martflow.sources.lake import Lake, open_lake
from martflow.sources.scratch import materialize
from martflow.sources.tables import CommitMetadata

MART_TABLE = "detalhe_filme"

_PASSTHROUGH_FIELDS = (
    "imdb_id",
    "title",
    "original_language",
    "overview",
    "release_date",
    "runtime",
    "budget",
    "revenue",
    "popularity",
    "vote_average",
    "vote_count",
    "poster_path",
)


def with_billing(films: DataFrame, credit_names: DataFrame) -> DataFrame:
    """Left join ``protagonista`` and ``diretor`` onto films from a lookup with one row per id."""
    return skew_join_materialized(
        films, credit_names, ["id"], "left", spread_by=["original_title"]
    )


def enrich_films(
    films: DataFrame, credit_names: DataFrame, nominations: DataFrame
) -> DataFrame:
    """Add lead, director and awards to materialized films with ``id`` and ``original_title``."""
    title_stats = KeySkewStats(films, "original_title")
    return with_award_counts(
        with_billing(films, credit_names), nominations, title_stats
    )


def build_mart(enriched_films: DataFrame, details: DataFrame, key: str) -> DataFrame:
    """Build the mart by joining each enriched film to its single detail record on ``key``.

    Enrichment only needs ids and titles. Wide columns, especially ``overview``, are joined last
    so that they are shuffled only once, on a unique key.
    """
    wide_df = identified(details).select(
        key, *_PASSTHROUGH_FIELDS, primary_studio().alias("estudio")
    )
    mart = wide_df.join(enriched_films, key).select(
        "original_title",
        "id",
        *_PASSTHROUGH_FIELDS,
        "estudio",
        "protagonista",
        "diretor",
        "qtd_oscar",
    )
    return rename_to_model_columns(mart)


def build_grain_metadata(
    lake: Lake, grain: list[str], change_grain: bool
) -> CommitMetadata:
    """Return commit metadata recording the mart's grain. Changing it requires ``change_grain``."""
    published_grain = lake.table(MART_TABLE).notes().get("grain", grain)
    if published_grain != grain and not change_grain:
        raise ValueError(
            f"{MART_TABLE} has one row per {published_grain}, and would get one per {grain}. "
            "Pass change_grain if that is intended."
        )
    return {"grain": grain}


def publish_mart(
    lake: Lake,
    details: DataFrame,
    credits: DataFrame,
    nominations: DataFrame,
    change_grain: bool,
) -> DataFrame:
    """Publish the mart from stored detail records, with one row per film id and title."""
    metadata = build_grain_metadata(lake, ["id_filme", "nome_filme"], change_grain)
    latest_films = materialize(get_latest_by_id_and_title(details).drop("fetched_at"))
    enriched_films = enrich_films(
        latest_films,
        current_credits(credits, *lead_and_director_columns()),
        nominations,
    )
    mart = build_mart(enriched_films, details, key="landing_id")
    return lake.publish(
        MART_TABLE, mart, expect_rows=latest_films.count(), notes=metadata
    )


def film_mart(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    change_grain: bool = False,
) -> DataFrame:
    """Build the film mart and publish it as ``detalhe_filme``.

    The new mart replaces the old one, schema included, only if it has exactly one row for each
    deduplicated film. Until the commit, and after any failure, readers see the previous mart.
    """
    input_names = ("film_details", "film_credits", "award_nominations")
    inputs = (read_input(spark, source, name) for name in input_names)
    return publish_mart(open_lake(spark, target), *inputs, change_grain)


def mart_step_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows after each step of a mart build to show where films are dropped.

    ``enriched`` is counted after the same join the mart uses, so it exposes any join fan-out.
    """
    details = read_input(spark, source, "film_details")
    credit_names = current_credits(
        read_input(spark, source, "film_credits"), *lead_and_director_columns()
    )
    films = materialize(
        details.groupBy("id", "original_title").agg(
            count("*").alias("copies"), (count("imdb_id") > 0).alias("identified")
        )
    )
    cleaning_counts = films.agg(
        coalesce(F.sum("copies"), lit(0)).alias("read"),
        count("*").alias("deduplicated"),
        count_if("identified").alias("filtered"),
    )
    enrichment_counts = with_billing(films.filter("identified"), credit_names).agg(
        count("*").alias("enriched"),
        count("protagonista").alias("with_lead"),
        count("diretor").alias("with_director"),
    )
    cleaning_steps, enrichment_steps = (
        df.unpivot([], None, "step", "row_count")
        for df in (cleaning_counts, enrichment_counts)
    )
    return cleaning_steps.unionByName(enrichment_steps)


def film_leads_all(spark: SparkSession, source: str) -> DataFrame:
    """List every top-billed actor of each film across all of its stored credit records.

    Unlike the mart, which picks one lead, this keeps co-leads and duplicates; ``lead_rows`` is
    their count per film. A film with no leads produces one row with a null name.
    """
    details = read_input(spark, source, "film_details")
    credits = read_input(spark, source, "film_credits").filter("id IS NOT NULL")
    leads = materialize(
        credits.select("id", "landing_id", explode(lead_names()).alias("protagonista"))
    )
    lead_counts = skew_join(
        identified(details).select("id", "original_title").distinct(),
        leads.groupBy("id").agg(count("*").alias("lead_rows")),
        ["id"],
        "left",
        spread_by=["original_title"],
        census=KeySkewStats(details, "id"),
    )
    lead_counts = materialize(lead_counts.fillna({"lead_rows": 0}))
    # Frequently fetched films skew the leads side of the join, so salt that side.
    films_with_leads = skew_join_materialized(
        leads, lead_counts, ["id"], "inner", spread_by=["landing_id"]
    )
    result_df = films_with_leads.unionByName(
        lead_counts.filter("lead_rows = 0"), allowMissingColumns=True
    )
    return rename_to_model_columns(
        result_df.select("id", "original_title", "protagonista", "lead_rows")
    )
