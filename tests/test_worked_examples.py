"""Test audits and reports on a synthetic catalogue against hand-computed expected rows."""

from __future__ import annotations

import pytest

from martflow.plans import quality, reports, warehouse
from tests.comparison import collect_sorted
from tests.inputs import (
    SourceFolder,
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
    week_date,
)


def make_film(
    number: int, title: str, rating: float, votes: int, **fields: object
) -> dict:
    base_fields = {"original_title": title, "vote_average": rating, "vote_count": votes}
    return details(
        number, 5, release_date=f"200{number}-01-01", **base_fields, **fields
    )


def make_production_companies(*companies: tuple[int | None, str]) -> dict:
    return {
        "production_companies": [
            {"id": company_id, "name": name} for company_id, name in companies
        ]
    }


@pytest.fixture(scope="module")
def catalogue(tmp_path_factory) -> str:
    """Films 1 and 2 share a title, 1 was renamed, 4 has no IMDb ID, and one film has a null ID."""
    co_leads = [make_actor(10, "Ann", 0), make_actor(11, "Bo", 0)]
    return SourceFolder(tmp_path_factory.mktemp("catalogue")).add(
        film_details=[
            details(
                1, 0, original_title="Old", genres=make_named_entities("War"), budget=0
            ),
            make_film(
                1,
                "Twin",
                8.0,
                50,
                genres=make_named_entities("War", "Drama", "War", None),
                revenue=100,
            ),
            make_film(
                2,
                "Twin",
                8.0,
                150,
                genres=make_named_entities("Drama"),
                **make_production_companies((7, "Zed"), (8, "Ace")),
            ),
            make_film(
                3,
                "twin",
                2.0,
                0,
                genres=[],
                revenue=-5,
                **make_production_companies((8, "ACE"), (None, "Who")),
            ),
            details(
                4,
                original_title="Twin",
                imdb_id=None,
                genres=make_named_entities("War"),
            ),
            details(None, genres=make_named_entities("Noir")),
        ],
        film_credits=[
            credits(
                1, 0, cast=[make_actor(10, "Ann", 0)], crew=[make_director(22, "Ex")]
            ),
            credits(1, 1, cast=co_leads, crew=[make_director(20, "Di")]),
            credits(
                2,
                cast=[make_actor(12, None, 0), make_actor(13, "Bo")],
                crew=[make_director(20)] * 2,
            ),
            credits(3, crew=[make_director(21, "Cy"), make_director(20, "Dee")]),
            credits(None, cast=[make_actor(14, "Nobody's", 0)]),
        ],
        film_list=[
            *(listing(1, "14", title) for title in ("Twin", "Old", "Old")),
            listing(2, "14", "Tw1n"),
            listing(2, "99", None),
            listing(5, "14"),
            listing(0),
        ],
        award_nominations=[
            *({**nomination("Twin"), "_c4": name} for name in ("Di", "Bo", "Ex")),
            {**nomination("twin", None), "_c4": "Dee"},
            {**nomination("Twin", "False"), "_c4": "Ann"},
        ],
        providers=[make_provider("14", 9.0), make_provider("15")],
    )


EXPECTED_ROWS = {
    warehouse.mart_step_counts: [
        ("deduplicated", 6),
        ("enriched", 5),
        ("filtered", 5),
        ("read", 6),
        ("with_director", 3),
        ("with_lead", 2),
    ],
    warehouse.genres_per_film: [(None, 1), (1, 5), (2, 1)],
    warehouse.film_leads_all: [
        (None, "Film None", None, 0),
        *(
            (1, title, lead, 3)
            for title in ("Old", "Twin")
            for lead in ("Ann", "Ann", "Bo")
        ),
        (2, "Twin", None, 1),
        (3, "twin", None, 0),
    ],
    warehouse.studio_dimension: [
        (7, "Zed", None, 1, 1, 2002, 2002),
        (8, "ACE", None, 2, 1, 2002, 2003),
    ],
    quality.detail_completeness_profile: [(6, 5, 5, 6, 6, 1, 3)],
    quality.source_coverage: [(3, 0, 1, 1), (4, 0, 1, 0), (5, 1, 0, 0)],
    quality.listed_title_mismatches: [
        (1, "Old", 2, None, "Twin", True),
        (2, "Tw1n", 1, None, "Twin", False),
    ],
    reports.ambiguous_award_titles: [("Twin", 3, 2, 1, 2, 3)],
    reports.provider_scorecard: [
        ("14", "Canal 14", 3, 2, 2, 8.0, 3.0),
        ("15", "Canal 15", 0, 0, 0, None, None),
    ],
    reports.provider_top_films: [
        ("14", "Drama", 1, 2, "Twin", 8.0, 150),
        ("14", "Drama", 2, 1, "Twin", 8.0, 50),
        ("14", "War", 1, 1, "Twin", 8.0, 50),
        ("99", "Drama", 1, 2, "Twin", 8.0, 150),
    ],
    reports.director_records: [(20, 3, 8.0, 100, 2), (21, 1, None, 0, 0)],
    reports.genre_affinity: [
        ("Drama", "War", 1, 0.5, 1.0),
        ("War", "Drama", 1, 1.0, 1.0),
    ],
    reports.person_awards: [(10, "Ann", 1, 0), (20, "Dee", 2, 1)],
}


@pytest.mark.parametrize("job", EXPECTED_ROWS)
def test_job_returns_expected_rows(spark, catalogue, job):
    assert collect_sorted(job(spark, catalogue)) == EXPECTED_ROWS[job]


def test_popularity_movers_require_increase_from_previous_harvest_and_break_ties_by_id(
    spark, source
):
    harvests = [
        [(1, 2.0), (2, 1.0), (3, 0.0), (4, 1.0), (5, 3.0), (6, 1.0)],
        [(2, 2.0), (1, 3.0), (1, 4.0), (3, 9.0), (4, None), (5, 3.0), (6, 1.5)],
        [(4, 9.0)],
    ]
    pages = (
        make_page_body(
            *({"id": film_id, "popularity": score} for film_id, score in films)
        )
        for films in harvests
    )
    responses = [list_response(body, harvest=week) for week, body in enumerate(pages)]
    movers_df = reports.popularity_movers(
        spark, source.add(list_responses=responses), limit=2
    )
    expected = [
        (week_date(1), 1, 1, 4.0, 2.0, 2.0),
        (week_date(1), 2, 2, 2.0, 1.0, 2.0),
    ]
    assert [row[1:] for row in collect_sorted(movers_df)] == expected


def test_provider_moves_count_each_new_provider_in_next_harvest(spark, source):
    catalogues = {
        (0, "1"): [7, 8, 9],
        (0, "2"): [8],
        (1, "2"): [7, 8],
        (1, "3"): [7, 7, 8],
    }
    catalogues[2, "3"] = [7, 8, 9]
    responses = [
        list_response(make_page_body(*film_ids), provider=provider_id, harvest=week)
        for (week, provider_id), film_ids in catalogues.items()
    ]
    moves_df = reports.provider_moves(spark, source.add(list_responses=responses))
    assert collect_sorted(moves_df) == [
        (week_date(1), week_date(0), "1", "2", 1),
        (week_date(1), week_date(0), "1", "3", 2),
    ]
