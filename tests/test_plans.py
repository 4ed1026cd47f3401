"""Test physical plan properties that affect performance on large inputs."""

from __future__ import annotations

import re

import pytest

from martflow.model.films import lead_and_director_columns, current_credits
from martflow.plans import collection, quality, reports, warehouse
from martflow.sources.inputs import read_input
from martflow.sources.sizes import repartition_if_needed
from tests.probes import get_physical_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_lookup_uses_predicate_pushdown(spark, tiny_source):
    plan = get_physical_plan(quality.film_list_lookup(spark, tiny_source, "17"))
    assert "EqualTo(_c0,17)" in plan
    assert count_shuffles(plan) == 0


def test_lead_and_director_use_nested_schema_pruning_and_partial_aggregation(
    spark, tiny_source
):
    credits = read_input(spark, tiny_source, "film_credits")
    plan = get_physical_plan(current_credits(credits, *lead_and_director_columns()))
    assert "cast:array<struct<name:string,order:int>>" in plan
    assert "partial_max_by" in plan
    assert count_shuffles(plan) == 1


@pytest.mark.parametrize(
    "job",
    [
        collection.page_request_plan,
        collection.list_harvest_resume,
        quality.paging_repeats,
        reports.availability_spells,
        reports.popularity_movers,
    ],
)
def test_json_bodies_are_parsed_once(spark, tiny_source, job):
    assert get_physical_plan(job(spark, tiny_source)).count("from_json(") == 1


def test_reconciliation_reuses_exchange_for_parsed_pages(spark, tiny_source):
    counts = quality.list_count_reconciliation(spark, tiny_source)
    counts.collect()
    final_plan = get_physical_plan(counts).partition("== Initial Plan ==")[0]
    assert (
        final_plan.count("ReusedExchange") == 1
        and final_plan.count("Scan parquet") == 2
    )


def test_film_leads_all_joins_materialized_rows_without_rescanning_source(
    spark, tiny_source
):
    files = warehouse.film_leads_all(spark, tiny_source).inputFiles()
    assert files and not any(tiny_source in file for file in files)


@pytest.mark.parametrize(
    ("job", "most"),
    [
        (warehouse.principal_studio_view, 1),
        (quality.source_coverage, 3),
        (reports.catalogue_cube, 3),
        (reports.provider_top_films, 3),
    ],
)
def test_joins_reuse_partitioning_by_film(spark, tiny_source, as_if_large, job, most):
    assert count_shuffles(get_physical_plan(job(spark, tiny_source))) <= most


@pytest.mark.parametrize("job", [reports.provider_top_films, reports.popularity_movers])
def test_top_n_rankings_apply_partial_limit_before_shuffle(spark, tiny_source, job):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(job(spark, tiny_source))
    )


@pytest.mark.parametrize(
    "job",
    [
        reports.provider_overlap,
        reports.subscription_bundles,
        reports.catalogue_churn,
        reports.genre_affinity,
        reports.award_match_by_year,
    ],
)
def test_pairwise_reports_avoid_cross_joins_and_forced_broadcasts(
    spark, tiny_source, as_if_large, job
):
    assert not re.search(
        "Cartesian|Broadcast", get_physical_plan(job(spark, tiny_source))
    )


def test_only_inputs_with_too_few_files_are_repartitioned(spark, tiny_source, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    single_file_df = read_input(spark, tiny_source, "list_responses")
    assert repartition_if_needed(single_file_df) is single_file_df
    assert (
        repartition_if_needed(single_file_df, from_bytes=0).rdd.getNumPartitions()
        == cores
    )

    spark.range(0, cores, 1, cores).write.parquet(str(tmp_path / "enough"))
    multi_file_df = spark.read.parquet(str(tmp_path / "enough"))
    assert repartition_if_needed(multi_file_df, from_bytes=0) is multi_file_df
