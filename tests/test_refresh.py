"""Test that refreshes recover from interruptions, are idempotent and write only affected rows."""

from __future__ import annotations

import pytest

from martflow.plans import landing, refresh
from martflow.plans.refresh.credits import ENTRY_TABLE
from martflow.plans.refresh.details import FILM_TABLE
from martflow.plans.refresh.film_list import OFFER_TABLE
from martflow.plans.refresh.mart import FILE_LEDGER, STATE_TABLE
from martflow.plans.refresh.registered import publish_mart_from_catalog
from martflow.sources.tables import Table
from tests.comparison import collect_sorted
from tests.inputs import (
    make_actor,
    at_minute,
    cast_of,
    credits,
    details,
    make_director,
    make_failed_response,
    list_response,
    listing,
    make_named_entities,
    nomination,
    make_page_body,
    response,
)
from tests.probes import read_latest_part, stopped_before_publishing

MARCH_OFFSET_MINUTES = 29 * 24 * 60


def last_written_ids(table: Table) -> list[int]:
    return [film_id for (film_id,) in collect_sorted(read_latest_part(table), "id")]


def test_list_merge_flags_missing_offers_without_deleting_them(spark, source, lake):
    path = source.add(
        film_list=[
            listing(1, title="Film 1"),
            listing(2, title="Old"),
            listing(3, title="Gone"),
        ],
        list_responses=[list_response(make_page_body(1, {"id": 2}, 4))],
    )
    with stopped_before_publishing(OFFER_TABLE, version=2):
        refresh.film_list_merge(spark, path, lake.root)
    assert collect_sorted(lake.table(OFFER_TABLE).read(), "title") == [
        ("Film 1",),
        ("Gone",),
        ("Old",),
    ]

    first_run, second_run = (
        collect_sorted(refresh.film_list_merge(spark, path, lake.root))
        for _ in range(2)
    )
    assert [row[2:] for row in first_run] == [
        ("Film 1", "keep"),
        (None, "update"),
        ("Gone", "absent"),
        ("Film 4", "insert"),
    ]
    assert [row[:3] for row in second_run] == [row[:3] for row in first_run]
    assert [row[3] for row in second_run] == ["keep", "keep", "absent", "keep"]


def test_upsert_replaces_whole_documents_only_with_newer_versions(spark, source, lake):
    fetched = [
        response(1, 6, genres=make_named_entities("New")),
        response(2, 5),
        make_failed_response(3, 9, 404),
        response(4),
    ]
    stored = [
        details(film_id, 5, budget=10, genres=make_named_entities("Old"))
        for film_id in (1, 2, 3)
    ]
    path = source.add(film_details=stored, detail_responses=fetched)
    table = lake.keyed_table(FILM_TABLE, "id")
    with stopped_before_publishing(FILM_TABLE, version=2):
        refresh.film_details_upsert(spark, path, lake.root)
    assert collect_sorted(table.read(), "budget") == [(10,)] * 3

    actions = collect_sorted(
        refresh.film_details_upsert(spark, path, lake.root), "id", "action", "budget"
    )
    assert actions == [
        (1, "update", None),
        (2, "stale", 10),
        (3, "keep", 10),
        (4, "insert", None),
    ]
    assert last_written_ids(table) == [1, 4]
    refresh.film_details_upsert(spark, path, lake.root)
    assert last_written_ids(table) == []
    genres = collect_sorted(table.read(), "id", "genres.name")
    assert genres == [(1, ["New"]), (2, ["Old"]), (3, ["Old"]), (4, None)]


def test_credit_merge_can_delete_all_credits_of_a_film_and_ignores_stale_updates(
    spark, source, lake
):
    path = source.add(
        film_credits=[cast_of(1, [10, 11]), cast_of(2, [20]), cast_of(3, [30])],
        credit_responses=[
            response(1, 5, cast=[make_actor(11)], crew=[make_director(11)]),
            response(2, 5),
            response(3, 0),
        ],
    )
    assert collect_sorted(refresh.credit_bridge_merge(spark, path, lake.root)) == [
        (1, 10, "cast", None, "delete"),
        (1, 11, "crew", "Director", "insert"),
        (2, 20, "cast", None, "delete"),
    ]
    source.add(credit_responses=[response(2, 3, cast=[make_actor(20)])])
    assert refresh.credit_bridge_merge(spark, path, lake.root).isEmpty()
    entries = (
        lake.keyed_table(ENTRY_TABLE, "id_filme").read().dropna(subset="person_id")
    )
    assert collect_sorted(entries, "id_filme", "person_id") == [
        (1, 11),
        (1, 11),
        (3, 30),
    ]


def test_incremental_mart_ingests_late_data_and_rewrites_only_affected_films(
    spark, source, lake
):
    late_record = details(1, 1, vote_average=7.0)
    initial_records = [details(film_id, vote_average=5.0) for film_id in (1, 2, 3)]
    path = source.add(
        film_details=[
            *initial_records,
            details(2, MARCH_OFFSET_MINUTES, vote_average=6.0),
            details(4, MARCH_OFFSET_MINUTES),
        ]
    )
    table = lake.keyed_table(STATE_TABLE, "id")
    with stopped_before_publishing(STATE_TABLE, version=2):
        refresh.film_mart_incremental(spark, path, lake.root)
    for _ in range(2):
        films = refresh.film_mart_incremental(spark, path, lake.root)
        outcomes = collect_sorted(films, "id_filme", "outcome")
        assert outcomes == [(1, "same"), (2, "changed"), (3, "same"), (4, "new")]
        assert (table.current().number, last_written_ids(table)) == (2, [2, 4])

    # This file arrives last, despite having the lowest landing ID and an old timestamp.
    source.add(
        film_details=[late_record],
        film_credits=[credits(3, crew=[make_director(9, "Di")])],
    )
    films = refresh.film_mart_incremental(spark, path, lake.root)
    assert last_written_ids(table) == [1, 3]
    assert lake.read(FILE_LEDGER).count() == 3
    for published_df in (lake.read(STATE_TABLE), spark.table(STATE_TABLE)):
        assert collect_sorted(published_df) == collect_sorted(films.drop("outcome"))
    assert collect_sorted(films, "id_filme", "nota", "diretor") == [
        (1, 7.0, None),
        (2, 6.0, None),
        (3, 5.0, "Di"),
        (4, None, None),
    ]


@pytest.mark.parametrize("registered_as_json", [False, True])
def test_registered_tables_ingest_each_response_exactly_once(
    spark, source, lake, registered_as_json
):
    fetched = response(1, 5, imdb_id="tt1", original_title="Film 1", revenue=2)
    # The stored record has the same timestamp and landing ID, but its ID is from a separate sequence.
    stored = details(1, 5, revenue=1) | {"landing_id": fetched["landing_id"]}
    path = source.add(
        film_details=[stored, details(2)],
        detail_responses=[fetched, fetched, make_failed_response(2, 9, 404)],
        credit_responses=[response(2, crew=[make_director(9, "Di")])],
        award_nominations=[nomination("Film 1")],
    )
    if registered_as_json:
        landing.catalog_registration(spark, path, lake.root)
    with stopped_before_publishing("d_creditos", version=2):
        refresh.registered_lake_refresh(spark, path, lake.root)
    for _ in range(2):
        films = refresh.registered_lake_refresh(spark, path, lake.root)
        actual = collect_sorted(films, "id_filme", "receita", "diretor", "qtd_oscar")
        assert actual == [(1, 2, None, 1), (2, None, "Di", None)]
        assert (spark.table("d_filmes").count(), spark.table("d_creditos").count()) == (
            3,
            1,
        )
    assert collect_sorted(lake.read("detail_failures"), "film_id", "http_status") == [
        (2, 404)
    ]

    spark.table("d_filmes").filter("id = 2").createOrReplaceTempView("other_films")
    publish_mart_from_catalog(lake, "other_films", "d_creditos", "oscar")
    assert collect_sorted(spark.table("detalhe_filme"), "id_filme") == [(2,)]


def test_purge_archives_full_rows_once_and_retains_other_rows(spark, source, lake):
    not_found_responses = [
        make_failed_response(film_id, 5, 404) for film_id in (1, 2, 3, 4)
    ]
    path = source.add(
        detail_responses=[
            *not_found_responses,
            make_failed_response(1, 6, 500),
            response(2, 6),
            make_failed_response(5, 5, 500),
        ],
        film_details=[details(1, 5), details(2), details(3, 6), details(None)],
        film_credits=[credits(1), credits(5)],
        film_list=[listing(1), listing(1), listing("01"), listing(None), listing(2)],
    )
    with stopped_before_publishing("kept_film_list", version=2):
        refresh.withdrawn_film_purge(spark, path, lake.root)
    for _ in range(2):
        purged_df = refresh.withdrawn_film_purge(spark, path, lake.root)
        assert collect_sorted(purged_df) == [
            (1, at_minute(5), 2, 1, 1),
            (4, at_minute(5), 0, 0, 0),
        ]
        for name in ("film_list", "film_details", "film_credits"):
            combined_df = lake.read(f"kept_{name}").union(
                lake.read(f"withdrawn_{name}")
            )
            assert collect_sorted(combined_df) == collect_sorted(
                spark.read.parquet(f"{path}/{name}.parquet")
            )
