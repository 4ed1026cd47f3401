"""Tests for landing job outputs and quarantined records. Malformed bodies and rows are synthetic."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from martflow.plans import landing
from martflow.plans.landing import csv_tables, documents, list_pages, response_log
from tests.comparison import collect_sorted
from tests.inputs import (
    make_actor,
    at_minute,
    make_failed_response,
    make_df,
    list_response,
    make_named_entities,
    make_page_body,
    response,
)
from tests.probes import get_physical_plan, settings, stopped_before_publishing

TRUNCATED_JSON = '{"results": [{"id": 9}, {"i'
API_ERROR_BODY = '{"success": false, "status_message": "Slow down"}'


def test_harvest_writes_latest_list_as_csv_and_quarantines_failures(
    spark, source, lake
):
    title = ' A "quoted",\r\ntwo-line title '
    valid_response = list_response(
        make_page_body({"id": 1, "title": title}, {"id": 2, "title": ""}), harvest=1
    )
    other_responses = [
        list_response(make_page_body(7), harvest=0),
        list_response(TRUNCATED_JSON, harvest=1),
        list_response(API_ERROR_BODY, provider="007", harvest=1),
        list_response(
            make_page_body(3, None, 3), provider="007", harvest=1, status=500
        ),
    ]
    path = source.add(list_responses=[valid_response, valid_response, *other_responses])
    expected = [
        (1, title, "14"),
        (2, None, "14"),
        (3, "Film 3", "007"),
        (3, "Film 3", "007"),
    ]
    for _ in range(2):
        assert (
            collect_sorted(landing.film_list_harvest(spark, path, lake.root))
            == expected
        )

    quarantined = collect_sorted(
        lake.table(list_pages.HARVEST_QUARANTINE).read(), "verdict", "body"
    )
    assert quarantined == [("corrupt", TRUNCATED_JSON), ("error", API_ERROR_BODY)]
    archive_dir = Path(lake.table(list_pages.HARVEST_ARCHIVE).location())
    assert {partition.name for partition in archive_dir.glob("*=*")} == {
        "catalogue=14",
        "catalogue=007",
    }
    (csv_file,) = Path(list_pages.get_harvested_list_table(lake).location()).glob(
        "*.csv"
    )
    assert csv_file.read_text().startswith("id,title,streaming\n")


def test_bodies_are_archived_unchanged_and_invalid_bodies_are_quarantined(
    spark, source, lake
):
    bodies = [
        None,
        "",
        TRUNCATED_JSON,
        API_ERROR_BODY,
        make_page_body(),
        f"\r\n {make_page_body(1)}\n",
    ]
    path = source.add(list_responses=[list_response(body) for body in bodies])
    landing.page_results_expand(spark, path, lake.root)
    triaged_df = landing.page_response_triage(spark, path, lake.root)
    verdicts = collect_sorted(triaged_df, "landing_id", "verdict")
    archived, quarantined = (
        [
            body
            for _, body in collect_sorted(lake.table(name).read(), "landing_id", "body")
        ]
        for name in (list_pages.PAGE_ARCHIVE, list_pages.PAGE_QUARANTINE)
    )
    assert (archived, quarantined) == (bodies, bodies[:4])
    assert [v for _, v in verdicts] == [
        "no_answer",
        "corrupt",
        "corrupt",
        "error",
        "empty",
        "good",
    ]


def test_unsafe_provider_names_are_preserved_and_share_fallback_partition(
    spark, source, lake
):
    names = ["", "../up", "__HIVE_DEFAULT_PARTITION__", "x" * 300, "夜"]
    path = source.add(
        list_responses=[list_response(make_page_body(1), name) for name in names]
    )
    film_list_df = landing.film_list_harvest(spark, path, lake.root)
    assert collect_sorted(film_list_df, "streaming") == list(zip(names))
    archive_dir = Path(lake.table(list_pages.HARVEST_ARCHIVE).location())
    assert [partition.name for partition in archive_dir.glob("*=*")] == [
        "catalogue=other"
    ]


def test_film_list_and_awards_load_as_headerless_csv(spark, tmp_path, lake):
    (tmp_path / "film_list.csv").write_text(
        'id,original_title,streaming\n0,,\n5," Up, ""Away"" ",14\n5,Again,14\n6,Split\nrow,14\n'
    )
    (tmp_path / "award_nominations.csv").write_text(
        "year,ceremony,edition,category,name,film,winner\n"
        "1999/00,2000,72,PICTURE,Ana,null,False\n"
        "2001,2002,74,ACTOR,Bo, Jr.,Night Train\n"
    )
    curated_df = landing.film_list_curation(spark, str(tmp_path), lake.root)
    assert collect_sorted(curated_df) == [(5, ' Up, "Away" ', "14"), (5, "Again", "14")]
    quarantine_df = lake.table(csv_tables.LIST_QUARANTINE).read()
    assert collect_sorted(quarantine_df, "_c0") == [("0",), ("6",), ("id",), ("row",)]

    landing.award_table_load(spark, str(tmp_path), lake.root)
    assert collect_sorted(spark.table(csv_tables.AWARD_TABLE)) == [
        (None, 2000, 72, "PICTURE", "Ana", None, False, False),
        (2001, 2002, 74, "ACTOR", "Bo", " Jr.", True, True),
    ]


def test_details_landing_recovers_from_interruption_and_id_lookup_prunes_partitions(
    spark, source, lake
):
    successes = [
        response(film_id, genres=make_named_entities("Drama", None))
        for film_id in range(1, 30)
    ]
    failures = [
        make_failed_response(1, 5, None),
        make_failed_response(2, 5, 200, '{"id": 3}'),
        make_failed_response(99, 5, 404),
    ]
    path = source.add(detail_responses=[*successes, *successes, *failures, *failures])
    with stopped_before_publishing(documents.DETAIL_DOCUMENTS):
        landing.film_details_landing(spark, path, lake.root)
    landed_df = landing.film_details_landing(spark, path, lake.root)
    assert collect_sorted(landed_df, "id", "n_genres") == [
        (film_id, 2) for film_id in range(1, 30)
    ]

    failure_log_df = lake.table(documents.DETAIL_FAILURES).read()
    assert collect_sorted(failure_log_df, "film_id", "http_status") == [
        (1, None),
        (2, 200),
        (99, 404),
    ]
    details_df = documents.find_details(lake, 7)
    assert collect_sorted(details_df, "id", "genres.name") == [(7, ["Drama", None])]
    assert "PartitionFilters: [isnotnull(id_bucket" in get_physical_plan(details_df)


def test_single_shuffle_clusters_details_by_output_partition(spark, source, lake):
    path = source.add(detail_responses=[response(film_id) for film_id in range(900)])
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        files = landing.film_details_landing(spark, path, lake.root).inputFiles()
    assert (len(files), len({Path(file).parent for file in files})) == (20, 10)


def test_credits_landing_allows_restart_but_rejects_overwrite(spark, source, lake):
    cast = [make_actor(2, "Zed"), None, make_actor(1, "Ann")]
    path = source.add(
        credit_responses=[response(1, cast=cast), make_failed_response(1, 5, 429)]
    )
    with stopped_before_publishing(documents.CREDIT_DOCUMENTS):
        landing.film_credits_landing(spark, path, lake.root)
    landed_df = landing.film_credits_landing(spark, path, lake.root)
    assert collect_sorted(landed_df) == [(1, at_minute(0), 3, None, "Zed", None)]
    with pytest.raises(FileExistsError):
        landing.film_credits_landing(spark, path, lake.root)
    assert collect_sorted(
        documents.get_credit_documents_table(lake).read(), "cast.id"
    ) == [([2, None, 1],)]
    assert collect_sorted(
        lake.table(documents.CREDIT_FAILURES).read(), "http_status"
    ) == [(429,)]


def test_dump_is_split_into_one_row_per_document(spark, tmp_path, lake):
    film = {"id": 1, "cast": [make_actor(1, "Ann")], "crew": []}
    dump_dir = tmp_path / "credit_dumps"
    dump_dir.mkdir()
    (dump_dir / "first.json").write_text(json.dumps([film, film, {}], indent=2))
    (dump_dir / "second.json").write_text("[]")
    summary_df = landing.credits_dump_split(spark, str(tmp_path), lake.root)
    assert collect_sorted(summary_df) == [
        (None, None, None, None),
        (1, 1, 0, "Ann"),
        (1, 1, 0, "Ann"),
    ]
    assert lake.read(documents.DUMPED_CREDITS).columns == ["id", "cast", "crew"]


def test_malformed_dump_raises_error(spark, lake):
    dumps_df = make_df(spark, "value string", [('[{"id": 1}, {"i',)])
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        documents.land_credit_dumps(lake, dumps_df)


def test_undeclared_fields_of_latest_document_are_fully_preserved(spark, source, lake):
    extra_fields = {
        "ID": "7",
        "é": None,
        "nested": {"a": [None, {"b": None}], "c": 1.5},
    }
    latest = response(1, 5, runtime=90, **extra_fields)
    responses = [
        response(1, 0, dropped=True),
        latest,
        latest,
        make_failed_response(1, 9, 500),
        response(2),
    ]
    path = source.add(detail_responses=responses)
    fields = collect_sorted(landing.undeclared_detail_fields(spark, path, lake.root))
    assert {
        field: json.loads(value) for _, field, _, _, value in fields
    } == extra_fields
    assert [json_type for *_, json_type, _ in fields] == ["string", "object", "null"]
    assert collect_sorted(lake.read(documents.COMPLETE_DETAILS), "id", "body")[0] == (
        1,
        latest["body"],
    )
    assert collect_sorted(
        lake.read(documents.DETAIL_FAILURES), "film_id", "http_status"
    ) == [(1, 500)]


def test_compaction_deduplicates_responses_into_one_file_per_day(spark, source, lake):
    bodies = ["é", "", None] * 2
    responses = [
        make_failed_response(film_id, film_id * 600, 500, body)
        for film_id, body in enumerate(bodies)
    ]
    for response_row in responses[1:] * 2:
        source.add(detail_responses=[response_row])
    landing.response_log_compaction(spark, source.path, lake.root)
    archive_table = response_log.get_response_archive_table(lake)
    assert len(archive_table.read().inputFiles()) == 3

    source.add(detail_responses=responses[:2])
    with stopped_before_publishing(response_log.RESPONSE_ARCHIVE, version=2):
        landing.response_log_compaction(spark, source.path, lake.root)
    assert archive_table.read().count() == 5
    daily_stats_df = landing.response_log_compaction(spark, source.path, lake.root)
    assert [row[2:] for row in collect_sorted(daily_stats_df)] == [
        (3, 3, 1, 2),
        (2, 2, 0, 2),
        (1, 1, 1, 0),
    ]
