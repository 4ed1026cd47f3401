"""Test the published warehouse tables on a synthetic dataset small enough to verify by hand."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from martflow.plans import landing, quality, warehouse
from martflow.plans.quality.details import DETAILS_QUARANTINE, VALID_DETAILS
from martflow.plans.warehouse import mart
from martflow.plans.warehouse.export import EXPORT_TABLE
from martflow.sources.inputs import with_table_overrides
from martflow.sources.tables import RowCountError
from tests.comparison import assert_matches_sql, collect_sorted
from tests.inputs import (
    make_actor,
    credits,
    details,
    make_director,
    list_response,
    listing,
    make_named_entities,
    nomination,
    make_page_body,
    make_provider,
    response,
    week_date,
)
from tests.probes import stopped_before_publishing

ENRICHMENT_COLUMNS = (
    "id_filme",
    "nome_filme",
    "estudio",
    "protagonista",
    "diretor",
    "qtd_oscar",
)


@pytest.fixture
def catalogue(source) -> str:
    """Two films sharing a title, a renamed film, one with a null ID and one with no IMDb ID."""
    shared_fields = {
        "original_title": "Twin",
        "genres": make_named_entities("War", "Drama", "War"),
    }
    winner_flags = ["True", "true", "False", "winner", None]
    return source.add(
        film_details=[
            details(
                1,
                5,
                **shared_fields,
                production_companies=make_named_entities("Zenith", "Apex"),
            ),
            details(
                1,
                1,
                **shared_fields,
                production_companies=make_named_entities("Outdated"),
            ),
            details(1, 9, **shared_fields, imdb_id=None),
            details(
                2,
                original_title="Twin",
                imdb_id="",
                production_companies=make_named_entities(None, "Apex"),
            ),
            details(3, 1, original_title="twin"),
            details(3, 2, original_title="null"),
            details(None),
            details(4, imdb_id=None),
        ],
        film_credits=[
            credits(
                1,
                2,
                cast=[make_actor(1, "Bo"), make_actor(2, "Ann", 0)],
                crew=[make_director(3, "Di")],
            ),
            credits(1, 1, cast=[make_actor(4, "Outdated", 0)]),
            credits(None, cast=[make_actor(5, "Nobody's", 0)]),
        ],
        award_nominations=[
            *(nomination("Twin", flag) for flag in winner_flags),
            nomination("null"),
        ],
        film_list=[
            listing(1),
            listing(1),
            listing(1, "99"),
            listing(4),
            listing("id"),
            listing(0),
        ],
        list_responses=[list_response(make_page_body(1, 4, 5))],
        detail_responses=[response(5, imdb_id="tt5", original_title="Fresh")],
        providers=[make_provider("14", 9.9)],
    )


def test_mart_overwrites_old_schema_and_is_registered(spark, catalogue, lake):
    lake.publish(mart.MART_TABLE, spark.range(3))
    warehouse.film_mart(spark, catalogue, lake.root)
    assert collect_sorted(spark.table("detalhe_filme"), *ENRICHMENT_COLUMNS) == [
        (None, "Film None", None, None, None, None),
        (1, "Twin", "Zenith", "Ann", "Di", 2),
        (2, "Twin", None, None, None, 2),
        (3, "null", None, None, None, None),
        (3, "twin", None, None, None, None),
    ]


def test_previous_mart_is_preserved_on_interruption_or_row_count_mismatch(
    spark, catalogue, lake, monkeypatch
):
    lake.publish(mart.MART_TABLE, spark.range(3))
    with stopped_before_publishing(mart.MART_TABLE, version=2):
        warehouse.film_mart(spark, catalogue, lake.root)
    monkeypatch.setattr(
        mart, "current_credits", lambda df, *columns: df.select("id", *columns)
    )
    with pytest.raises(RowCountError, match="expected 5 rows, found 6"):
        warehouse.film_mart(spark, catalogue, lake.root)
    for previous_df in (
        spark.table("detalhe_filme"),
        lake.table(mart.MART_TABLE).read(),
    ):
        assert collect_sorted(previous_df) == [(0,), (1,), (2,)]


def test_fact_keeps_and_reports_offers_without_film_or_provider(spark, catalogue, lake):
    warehouse.availability_fact(spark, catalogue, lake.root)
    fact_df = spark.table("f_disponibilidade")
    assert collect_sorted(
        fact_df, "id_filme", "id_streaming", "valor_streaming", "has_film"
    ) == [
        (1, "14", 9.9, True),
        (1, "99", None, True),
        (4, "14", 9.9, False),
    ]
    report = lake.last_report("f_disponibilidade")
    assert report == {"rows": 3, "without_film": 1, "without_provider": 1}


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (warehouse.genre_bridge, "d_genero"),
        (warehouse.credit_bridge, "filme_pessoa"),
        (warehouse.person_dimension, "d_pessoa"),
        (warehouse.film_history, "d_filme_historico"),
    ],
)
def test_tables_can_be_queried_by_name(spark, catalogue, job, name):
    published_rows = collect_sorted(job(spark, catalogue))
    assert (
        published_rows
        and collect_sorted(spark.sql(f"SELECT * FROM {name}")) == published_rows
    )


def test_provider_dimension_is_not_overwritten(spark, catalogue, lake):
    published_df = warehouse.provider_dimension(spark, catalogue, lake.root)
    with pytest.raises(FileExistsError):
        warehouse.provider_dimension(spark, catalogue, lake.root)
    assert collect_sorted(published_df) == [("14", "Canal 14", 9.9)]


def test_studio_view_exposes_array_positions_in_sql(spark, catalogue):
    principal_studio_df = warehouse.principal_studio_view(spark, catalogue)
    assert collect_sorted(principal_studio_df) == [(1, "Zenith", 2), (2, None, 2)]
    second_studio_df = spark.sql(
        "SELECT id_filme, estudio FROM film_studios WHERE position = 2"
    )
    assert collect_sorted(second_studio_df) == [(1, "Apex"), (2, "Apex")]


def test_export_has_one_document_per_line(spark, catalogue, lake):
    warehouse.film_document_export(spark, catalogue, lake.root)
    files = Path(lake.table(EXPORT_TABLE).location()).glob("*.txt")
    lines = sorted(line for file in files for line in file.read_text().splitlines())
    offers = [make_provider("14", 9.9), {"id_streaming": "99"}]
    assert list(map(json.loads, lines)) == [
        {
            "id_filme": 1,
            "nome_filme": "Twin",
            "generos": ["Drama", "War"],
            "streamings": offers,
        },
        {"id_filme": 2, "nome_filme": "Twin", "generos": [], "streamings": []},
        {"id_filme": 3, "nome_filme": "null", "generos": [], "streamings": []},
    ]


def test_snapshots_are_point_in_time_correct(spark, source):
    minutes_per_day = 24 * 60
    path = source.add(
        list_responses=[
            list_response(make_page_body(1), harvest=week) for week in range(4)
        ],
        film_details=[
            details(1, 8 * minutes_per_day - 1, vote_average=5.0),
            details(1, 30 * minutes_per_day),
        ],
        detail_responses=[response(1, 15 * minutes_per_day, vote_average=6.0)],
    )
    actual = collect_sorted(
        warehouse.availability_snapshots(spark, path), "harvest_date", "nota"
    )
    assert actual == [
        (week_date(0), None),
        (week_date(1), 5.0),
        (week_date(2), 5.0),
        (week_date(3), 6.0),
    ]


def test_validation_casts_valid_rows_and_quarantines_invalid_rows_raw(
    spark, source, lake
):
    valid_row = details(1, release_date="2024-02-01", budget=0)
    invalid_row = details(None, release_date="2001-02-29", budget=-1, vote_average=11.0)
    quality.film_details_validation(
        spark, source.add(film_details=[valid_row, invalid_row]), lake.root
    )
    assert collect_sorted(
        lake.table(VALID_DETAILS).read(), "release_day", "budget"
    ) == [(week_date(0), None)]
    assert collect_sorted(
        lake.table(DETAILS_QUARANTINE).read(), "release_date", "budget", "problems"
    ) == [("2001-02-29", -1, "no_id,bad_date,negative_figure,bad_rating")]


def test_full_build_resumes_after_interruption_and_detects_new_input(
    spark, source, catalogue, lake
):
    def count_versions() -> dict[str, int]:
        version_dirs = Path(lake.root).glob("*/_versions")
        return {
            path.parent.name: len(list(path.glob("*.json"))) for path in version_dirs
        }

    with stopped_before_publishing(mart.MART_TABLE):
        warehouse.lake_full_build(spark, catalogue, lake.root)
    counts_before_restart = count_versions()
    offers_df = warehouse.lake_full_build(spark, catalogue, lake.root)
    assert count_versions() == counts_before_restart | {mart.MART_TABLE: 1}
    assert collect_sorted(offers_df, *ENRICHMENT_COLUMNS) == [
        (5, "Fresh", None, None, None, None)
    ]
    for name in ("d_streaming", "d_genero", "detalhe_filme", "f_disponibilidade"):
        assert lake.last_report(f"build/{name}")["rows"] == spark.table(name).count()

    counts_after_restart = count_versions()
    warehouse.lake_full_build(
        spark, source.add(providers=[make_provider("15")]), lake.root
    )
    assert count_versions() == counts_after_restart | {
        "d_streaming": 2,
        "f_disponibilidade": 2,
    }

    source.add(detail_responses=[response(1, imdb_id="tt1", original_title="Twin")])
    offers_df = warehouse.lake_full_build(spark, catalogue, lake.root)
    assert_matches_sql(offers_df, warehouse.lake_full_build, catalogue)
    assert collect_sorted(offers_df, *ENRICHMENT_COLUMNS)[0] == (
        1,
        "Twin",
        None,
        "Ann",
        "Di",
        2,
    )


def test_mart_grain_change_requires_explicit_flag(spark, catalogue, lake):
    warehouse.lake_full_build(spark, catalogue, lake.root)
    with pytest.raises(ValueError, match="change_grain"):
        warehouse.film_mart(spark, catalogue, lake.root)
    assert (
        warehouse.film_mart(spark, catalogue, lake.root, change_grain=True).count() == 5
    )


def test_jobs_read_registered_tables_by_name(spark, catalogue, lake):
    landing.catalog_registration(spark, catalogue, lake.root)
    overrides = {
        "film_details": "d_filmes",
        "film_credits": "d_creditos",
        "award_nominations": "oscar",
    }
    mart_df = warehouse.film_mart(spark, with_table_overrides("/nowhere", **overrides))
    assert_matches_sql(mart_df, warehouse.film_mart, catalogue)
    offers_df = warehouse.lake_full_build(
        spark, with_table_overrides(catalogue, **overrides)
    )
    assert_matches_sql(offers_df, warehouse.lake_full_build, catalogue)


def test_offers_use_corrected_price_as_of_harvest_date(spark, source, lake):
    price_log = [(1, 99.0), (1, 10.0), (2, 10.0), (3, 12.0), (3, 0.0), (9, 10.0)]
    path = source.add(
        provider_prices=[
            {
                "entry_id": entry_id,
                "valid_from": week_date(week),
                **make_provider("14", price),
            }
            for entry_id, (week, price) in enumerate(price_log)
        ],
        list_responses=[
            list_response(make_page_body(1, 1), harvest=week) for week in range(4)
        ],
    )
    assert [
        row[1:]
        for row in collect_sorted(warehouse.price_history(spark, path, lake.root))
    ] == [
        (1, week_date(1), week_date(3), "Canal 14", 10.0, 2),
        (2, week_date(3), week_date(9), "Canal 14", 12.0, 1),
        (3, week_date(9), None, "Canal 14", 10.0, 0),
    ]
    offers = collect_sorted(
        spark.table("f_oferta_preco"), "harvest_date", "valor_streaming"
    )
    assert offers == [
        (week_date(0), None),
        (week_date(1), 10.0),
        (week_date(2), 10.0),
        (week_date(3), 12.0),
    ]
