"""Test reports on synthetic film datasets small enough to verify by hand."""

from __future__ import annotations

from decimal import Decimal

from martflow.plans import reports
from tests.comparison import collect_sorted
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
    week_date,
)


def make_released_film(film_id: int, title: str, year: int) -> dict:
    return details(film_id, original_title=title, release_date=f"{year}-06-01")


def make_rated_film(film_id: int, rating: float, **fields: object) -> dict:
    return details(film_id, vote_average=rating, vote_count=60, **fields)


def test_failed_harvest_splits_availability_periods_and_counts_films_as_returning(
    spark, source
):
    bodies = [make_page_body(1, 2), make_page_body(1), None, make_page_body(1, 3)]
    path = source.add(
        list_responses=[list_response(b, harvest=n) for n, b in enumerate(bodies)]
    )
    assert collect_sorted(
        reports.availability_spells(spark, path).drop("provider")
    ) == [
        (1, week_date(0), week_date(1), 2, False),
        (1, week_date(3), week_date(3), 1, True),
        (2, week_date(0), week_date(0), 1, False),
        (3, week_date(3), week_date(3), 1, True),
    ]
    churn = [row[2:] for row in collect_sorted(reports.catalogue_churn(spark, path))]
    assert churn == [(2, 2, 0, 0), (1, 0, 1, 0), (0, 0, 1, 0), (2, 2, 0, 1)]


def test_award_match_prefers_nearest_year_then_lowest_film_id(spark, source):
    films = [
        make_released_film(1, "été", 2000),
        make_released_film(2, " ÉTÉ", 2002),
        make_released_film(3, "Été", 2002),
    ]
    wins = [
        nomination("Été ", year=year)
        for year in ("2001", "2002", "2003", "2004", "2001/02")
    ]
    path = source.add(film_details=films, award_nominations=[*wins, nomination("Ete")])
    assert collect_sorted(reports.award_match_by_year(spark, path)) == [
        (1, "été", 1),
        (2, " ÉTÉ", 2),
    ]


def test_fuzzy_title_match_uses_code_point_distance_and_blocks_by_year(spark, source):
    films = [make_released_film(1, "Été", 2001), make_released_film(2, "Winter", 1999)]
    wins = [nomination(title) for title in ("Ete", "Ete", "ÉTÉ", "Wintr", "Winter")]
    path = source.add(
        film_details=films, award_nominations=[*wins, nomination("Ete", year=None)]
    )
    assert collect_sorted(reports.award_title_near_match(spark, path)) == [
        ("Ete", None, 1, None, None, None),
        ("Ete", "2001", 2, 1, "Été", 2),
        ("Wintr", "2001", 1, None, None, None),
        ("ÉTÉ", "2001", 1, 1, "Été", 0),
    ]


def test_tied_bundles_do_not_dominate_each_other(spark, source):
    offers = {"10": [1, 2], "9": [2, 3], "77": [4]}
    path = source.add(
        providers=[
            make_provider("10", 0.1),
            make_provider("9", 0.1),
            make_provider("5", 0.2),
        ],
        film_list=[
            listing(film_id, provider)
            for provider, film_ids in offers.items()
            for film_id in film_ids
        ],
    )
    bundles = reports.subscription_bundles(spark, path)
    assert bundles.count() == 7
    assert collect_sorted(bundles.filter("best_buy"), "bundle", "price", "films") == [
        ("10", Decimal("0.10"), 2),
        ("10+9", Decimal("0.20"), 3),
        ("9", Decimal("0.10"), 2),
    ]
    assert collect_sorted(reports.provider_overlap(spark, path)) == [
        ("10", "77", 2, 1, 0, 0.0),
        ("10", "9", 2, 2, 1, 1 / 3),
        ("77", "9", 1, 2, 0, 0.0),
    ]


def test_cube_counts_each_film_once_per_subtotal(spark, source):
    films = [
        make_rated_film(
            1, 8.0, genres=make_named_entities("A", "B", "A"), release_date="1994"
        ),
        make_rated_film(2, 5.0),
    ]
    path = source.add(
        film_details=films, film_list=[listing(1), listing(1, "20"), listing(2)]
    )
    cube = {
        row[:3]: row[3:] for row in collect_sorted(reports.catalogue_cube(spark, path))
    }
    assert cube[None, None, None] == cube["14", None, None] == (2, 6.5)
    assert (cube[None, "A", "1990"], cube[None, "unknown", "unknown"]) == (
        (1, 8.0),
        (1, 5.0),
    )


def test_moving_rating_uses_calendar_year_window_and_weights_films_equally(
    spark, source
):
    year_ratings = [(2000, 2.0), (2000, 5.0), (2004, 8.0), (2005, 6.0)]
    films = [
        make_rated_film(
            film_id, rating, genres=make_named_entities("A"), release_date=str(year)
        )
        for film_id, (year, rating) in enumerate(year_ratings)
    ]
    path = source.add(film_details=[*films, make_released_film(9, "No genre", 2005)])
    trends = reports.genre_year_trends(spark, path).select(
        "release_year", "share", "moving_rating"
    )
    assert collect_sorted(trends) == [
        (2000, 1.0, 3.5),
        (2004, 1.0, 5.0),
        (2005, 0.5, 7.0),
    ]


def test_films_without_studio_form_one_group_with_interpolated_median(spark, source):
    financials = {1: (10, 40), 2: (20, 40), 3: (0, 999)}
    films = [
        details(film_id, budget=budget, revenue=revenue)
        for film_id, (budget, revenue) in financials.items()
    ]
    path = source.add(
        film_details=[
            *films,
            details(4, production_companies=make_named_entities("Apex")),
        ]
    )
    assert collect_sorted(reports.studio_returns(spark, path)) == [
        (None, 3, 2, 30, 80, 80 / 30, 3.0, 1),
        ("Apex", 1, 0, None, None, None, None, None),
    ]


def test_partnership_baseline_includes_director_films_without_lead_actor(spark, source):
    casts = {
        1: [make_actor(7, order=0)],
        2: [make_actor(7, order=0)],
        3: [make_actor(8, order=0)],
        4: None,
    }
    path = source.add(
        film_details=[make_rated_film(film_id, 2.0 * film_id) for film_id in casts],
        film_credits=[
            credits(film_id, cast=cast, crew=[make_director(7)])
            for film_id, cast in casts.items()
        ],
    )
    assert collect_sorted(reports.director_lead_partnerships(spark, path)) == [
        (7, 7, 2, 3.0, 7.0)
    ]
