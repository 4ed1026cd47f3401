"""Check that sketch-based reports match exact results within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from martflow.plans import reports
from tests.comparison import query_model, collect_sorted

SOURCES = ["medium_source", "unruly_source", "empty_source"]

EXACT_PEOPLE_SQL = """
    SELECT id_streaming, role, count(*) AS entries, count(DISTINCT person) AS people
    FROM offers
    JOIN (
        SELECT id, 'cast' AS role, unnest("cast").id AS person FROM credits
        UNION ALL
        SELECT id, 'crew', unnest(crew).id FROM credits
    ) USING (id)
    WHERE person IS NOT NULL
    GROUP BY CUBE (id_streaming, role)
    HAVING count(*) > 0
"""

SORTED_MEASURES_SQL = """
    SELECT genre, measure, list(figure ORDER BY figure) AS figures
    FROM (SELECT unnest(genre_names) AS genre, budget, revenue, runtime FROM films)
    UNPIVOT (figure FOR measure IN (budget, revenue, runtime))
    WHERE figure > 0
    GROUP BY ALL
"""


@pytest.mark.parametrize("source_name", SOURCES)
def test_approx_distinct_people_per_provider_within_five_percent(
    spark, request, source_name
):
    source = request.getfixturevalue(source_name)
    exact = {
        (row["id_streaming"], row["role"]): row
        for row in query_model(source, EXACT_PEOPLE_SQL)
    }
    estimates = collect_sorted(reports.approx_provider_people(spark, source))
    assert len(estimates) == len(exact)
    for provider, role, entry_count, people_count in estimates:
        assert entry_count == exact[provider, role]["entries"]
        assert people_count == pytest.approx(
            exact[provider, role]["people"], rel=0.05, abs=2
        )


@pytest.mark.parametrize("source_name", SOURCES)
def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, request, source_name
):
    source = request.getfixturevalue(source_name)
    exact = {
        (row["genre"], row["measure"]): row["figures"]
        for row in query_model(source, SORTED_MEASURES_SQL)
    }
    estimates = collect_sorted(reports.approx_genre_quantiles(spark, source))
    assert len(estimates) == len(exact)
    for genre, measure, count, *quantiles in estimates:
        sorted_values = exact[genre, measure]
        tolerance = 0.01 * count + 1
        assert count == len(sorted_values)
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            min_rank = bisect_left(sorted_values, value) + 1
            max_rank = bisect_right(sorted_values, value)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance
