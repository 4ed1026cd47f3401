"""Hand-written test cases for request planning and data quality checks. Malformed bodies are synthetic."""

from __future__ import annotations

from martflow.plans import collection, landing, quality
from martflow.sources.inputs import with_table_overrides
from tests.comparison import assert_matches_sql, collect_sorted
from tests.inputs import (
    at_minute,
    credits,
    details,
    make_failed_response,
    list_response,
    listing,
    make_page_body,
    response,
    week_date,
)

MINUTES_PER_DAY = 24 * 60


def test_request_plan_is_capped_at_api_page_limit(spark, source):
    pages_by_segment = {1: 2, 2: 500, 3: 1001, 4: 0, 5: None}
    pages = [
        list_response(make_page_body(total_pages=n), segment=segment)
        for segment, n in pages_by_segment.items()
    ]
    path = source.add(
        list_responses=[*pages, list_response(make_page_body(), segment=6, page=2)]
    )
    plan_df = collection.page_request_plan(spark, path)
    request_counts = collect_sorted(
        plan_df.groupBy("segment_id", "over_ceiling").count()
    )
    assert request_counts == [(1, False, 2), (2, False, 500), (3, True, 500)]
    second_page_request = plan_df.filter("segment_id = 1 AND page = 2").first().request
    assert (
        second_page_request
        == "/discover/movie?page=2&watch_region=BR&with_watch_providers=14&segment=1"
    )
    oversized = collect_sorted(collection.oversized_listings(spark, path))
    assert oversized == [(week_date(0), "14", 3, 1001, 0, 501, 3)]


def test_resumed_harvest_requests_failed_and_unattempted_pages_but_skips_empty_pages(
    spark, source
):
    throttled = list_response("{}", page=2, status=429)
    attempts = [throttled, throttled, list_response(None, page=2, status=None)]
    bad_gateway = list_response("<html>", segment=1, status=502)
    first_page = list_response(make_page_body(total_pages=3))
    path = source.add(list_responses=[first_page, *attempts, bad_gateway])
    pending = collect_sorted(collection.list_harvest_resume(spark, path))
    assert [row[2:] for row in pending] == [
        (0, 2, 2, None),
        (0, 3, 0, None),
        (1, 1, 1, 502),
    ]


def test_mismatched_film_id_is_logged_as_failure_and_request_stays_pending(
    spark, source
):
    mismatched = make_failed_response(2, 5, 200, '{"id": 1}')
    path = source.add(
        film_list=[listing(film_id) for film_id in (1, 2, 2, "01", "id", None)],
        detail_responses=[
            response(1),
            make_failed_response(1, 9, None),
            mismatched,
            mismatched,
        ],
        film_credits=[credits(1), credits(2)],
    )
    assert collect_sorted(collection.pending_film_requests(spark, path)) == [
        ("credits", "01", "/movie/01/credits?language=en-US"),
        ("details", "01", "/movie/01"),
        ("details", "2", "/movie/2"),
    ]
    assert collect_sorted(collection.failed_request_log(spark, path)) == [
        ("details", 1, 2, 1, at_minute(9), None, True),
        ("details", 2, 1, 1, at_minute(5), 200, False),
    ]


def test_only_stale_and_missing_details_are_queued(spark, source):
    path = source.add(
        list_responses=[list_response(make_page_body(1, 2, 3, 4))],
        film_details=[
            details(1, -30 * MINUTES_PER_DAY),
            details(2, -31 * MINUTES_PER_DAY),
            details(9, -99 * MINUTES_PER_DAY),
        ],
        detail_responses=[
            make_failed_response(2, 0, 500),
            make_failed_response(3, 0, 404),
        ],
    )
    queue_df = collection.detail_refresh_queue(spark, path)
    assert collect_sorted(queue_df, "request", "age_days") == [
        ("/movie/2", 31),
        ("/movie/4", None),
    ]


def test_outage_ends_at_first_idle_or_healthy_time_bucket(spark, source):
    outage_errors = [
        make_failed_response(1, minute, status)
        for minute in (1, 11)
        for status in (None, 429, 503)
    ]
    transient_errors = [make_failed_response(1, 31, 500)] * 9
    not_found_errors = [make_failed_response(film_id, 51, 404) for film_id in range(9)]
    path = source.add(
        detail_responses=[
            *outage_errors,
            response(1, 12),
            *transient_errors,
            *not_found_errors,
        ]
    )
    outages_df = collection.service_outages(spark, path)
    assert collect_sorted(outages_df) == [
        ("details", at_minute(0), at_minute(20), 7, 6)
    ]
    assert_matches_sql(outages_df, collection.service_outages, path)


def test_lateness_is_relative_to_earlier_arrivals(spark, source):
    path = source.add(
        credit_responses=[
            response(1, minute) for minute in (5, 2, 2 * MINUTES_PER_DAY, 0)
        ]
    )
    first_day, later_day = collect_sorted(collection.arrival_lateness(spark, path))
    assert first_day == ("credits", week_date(0), 3, 2, 1, 2 * MINUTES_PER_DAY * 60)
    assert later_day[2:] == (1, 0, 0, 0)


def test_counts_are_reconciled_with_latest_reported_total_per_segment(spark, source):
    pages = [
        list_response(make_page_body(1, 2, total_results=9)),
        list_response(make_page_body(2, None, total_results=4), page=2),
        list_response(make_page_body(2), segment=1),
        list_response(make_page_body(5), provider="20"),
        list_response("", provider="30"),
    ]
    path = source.add(list_responses=pages * 2)
    assert [
        row[1:]
        for row in collect_sorted(quality.list_count_reconciliation(spark, path))
    ] == [
        ("14", 5, 4, 2, 1, False),
        ("20", 1, 1, 1, 0, True),
        ("30", None, 0, 0, None, False),
    ]
    assert collect_sorted(quality.paging_repeats(spark, path)) == [
        (week_date(0), "14", 0, 2, 2, 1, 2)
    ]


def test_field_inventory_reports_json_types_without_coercion(spark, source):
    body = '{"\\u0061": "1", "b": 1e400, "c": "[]", "d": [], "e": {"f": 1}, "g": null, "": true}'
    path = source.add(
        detail_responses=[
            make_failed_response(1, 0, 500, body),
            make_failed_response(1, 0, 200, '{"cut": 1'),
        ]
    )
    actual = collect_sorted(
        quality.response_field_inventory(spark, path), "field", "json_type"
    )
    expected_types = [
        "boolean",
        "string",
        "number",
        "string",
        "array",
        "object",
        "null",
    ]
    assert actual == list(zip(["", *"abcdeg"], expected_types))


def test_zero_conflicts_with_null_but_not_with_negative_zero(spark, source):
    duplicates = [details(1, budget=0, vote_average=0.0), details(1, vote_average=-0.0)]
    path = source.add(film_details=[*duplicates, details(2), details(2)])
    assert collect_sorted(quality.detail_copy_conflicts(spark, path)) == [
        (1, "budget", 2, 2, 1)
    ]


def test_harvested_film_propagates_to_pending_requests_via_lake_tables(
    spark, source, lake
):
    path = source.add(
        list_responses=[list_response(make_page_body(7))], film_details=[details(7)]
    )
    landing.film_list_harvest(spark, path, lake.root)
    harvested_source = with_table_overrides(
        path, film_list=f"{lake.root}/harvested_list"
    )
    landing.film_list_curation(spark, harvested_source, lake.root)
    curated_source = with_table_overrides(path, film_list=f"{lake.root}/curated_list")
    pending = collect_sorted(collection.pending_film_requests(spark, curated_source))
    assert pending == [("credits", "7", "/movie/7/credits?language=en-US")]


def test_newer_harvest_overwrites_stored_requests(spark, source, lake):
    def harvest_and_collect_requests(**tables: list[dict]) -> list[tuple]:
        collection.harvest_to_requests(spark, source.add(**tables), lake.root)
        return collect_sorted(
            lake.read("film_requests"), "kind", "id_filme", "n_providers"
        )

    first_harvest = [
        list_response(make_page_body(1, 1)),
        list_response(make_page_body(1), provider="9"),
    ]
    assert harvest_and_collect_requests(
        list_responses=first_harvest, film_details=[details(1)]
    ) == [("credits", 1, 2)]
    second_harvest = [list_response(make_page_body(2), harvest=1)]
    pending = harvest_and_collect_requests(
        list_responses=second_harvest, credit_responses=[response(2)]
    )
    assert pending == [("details", 2, 1)]
