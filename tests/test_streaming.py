"""Test that streaming results are independent of arrival order, batch boundaries and restarts."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from martflow import streaming
from martflow.model.documents import RESPONSE_INPUTS
from martflow.streaming import availability, collector, films, overdue
from martflow.streaming.batches import TriggerConfig
from tests.comparison import assert_matches_sql, collect_sorted
from tests.inputs import (
    at_minute,
    make_director,
    make_failed_response,
    nomination,
    response,
)
from tests.probes import read_latest_part, settings, stopped_before_publishing
from tests.unruly import generate_edge_case_tables

MINUTES_PER_DAY = 24 * 60

# The last table each job writes per micro-batch. Interrupting that write leaves the others ahead.
LAST_WRITTEN_TABLES = {
    streaming.stream_availability: availability.LIVE_LIST_LEDGER,
    streaming.stream_current_details: films.LIVE_DETAILS,
    streaming.stream_film_mart: films.LIVE_MART,
    streaming.stream_request_health: collector.HEALTH_LEDGER,
    streaming.stream_retry_sessions: collector.SESSION_LEDGER,
    streaming.stream_credits_overdue: overdue.ALERT_TABLE,
}
RESULT_TABLES = LAST_WRITTEN_TABLES | {
    streaming.stream_availability: availability.LIVE_LIST,
    streaming.stream_request_health: collector.HEALTH_TABLE,
    streaming.stream_retry_sessions: collector.SESSION_TABLE,
}


@pytest.mark.parametrize("job", LAST_WRITTEN_TABLES)
def test_stream_matches_sql_after_out_of_order_input_and_mid_batch_restart(
    spark, source, lake, job
):
    tables = generate_edge_case_tables(seed=2)
    source.add(award_nominations=tables["award_nominations"])
    for name in RESPONSE_INPUTS.values():
        Random(0).shuffle(tables[name])
        for file_index in range(3):
            source.add(**{name: tables[name][file_index::3]})
    trigger = TriggerConfig(files_per_batch=1)
    with stopped_before_publishing(LAST_WRITTEN_TABLES[job], version=2):
        job(spark, source.path, lake.root, trigger)
    assert_matches_sql(job(spark, source.path, lake.root, trigger), job, source.path)
    assert_matches_sql(lake.read(RESULT_TABLES[job]), job, source.path)


@pytest.mark.parametrize(
    "job", [streaming.stream_current_details, streaming.stream_request_health]
)
def test_new_checkpoint_does_not_drop_or_duplicate_records(spark, source, lake, job):
    job(spark, source.add(detail_responses=[response(1)]), lake.root)
    path = source.add(detail_responses=[response(2)])
    assert_matches_sql(
        job(spark, path, lake.root, TriggerConfig(position="new")), job, path
    )


def test_stream_fails_when_checkpoint_is_lost_mid_batch(spark, source, lake):
    path = source.add(detail_responses=[response(1)])
    with stopped_before_publishing(collector.HEALTH_LEDGER):
        streaming.stream_request_health(spark, path, lake.root)
    with pytest.raises(StreamingQueryException, match="unfinished batch"):
        streaming.stream_request_health(
            spark, path, lake.root, TriggerConfig(position="new")
        )


def test_mart_is_readable_between_batches_and_reflects_new_awards(spark, source, lake):
    source.add(
        detail_responses=[response(1, imdb_id="tt1", original_title="Won")],
        credit_responses=[response(2, crew=[make_director(9, "Di")])],
        award_nominations=[nomination("Won")],
    )
    path = source.add(
        detail_responses=[response(2, imdb_id="tt2", original_title="Lost")]
    )
    trigger = TriggerConfig(files_per_batch=1)
    with stopped_before_publishing(films.LIVE_MART, version=2):
        streaming.stream_film_mart(spark, path, lake.root, trigger)
    assert collect_sorted(lake.read(films.LIVE_MART)) == [
        (1, "Won", None, None, None, None, 1)
    ]
    source.add(award_nominations=[nomination("Won")])
    mart = streaming.stream_film_mart(spark, path, lake.root, trigger)
    assert collect_sorted(mart, "id_filme", "diretor", "qtd_oscar") == [
        (1, None, 2),
        (2, "Di", None),
    ]


def test_late_response_does_not_restore_withdrawn_film(spark, source, lake):
    def ingest_and_get_film_ids(*responses: dict) -> list[tuple]:
        path = source.add(detail_responses=list(responses))
        return collect_sorted(
            streaming.stream_current_details(spark, path, lake.root), "id"
        )

    assert ingest_and_get_film_ids(
        response(1),
        make_failed_response(1, 9, 404),
        response(2),
        make_failed_response(2, 9, 500),
    ) == [(2,)]
    assert ingest_and_get_film_ids(response(1, 5)) == [(2,)]
    assert ingest_and_get_film_ids(
        response(1, 12), make_failed_response(2, 12, 404)
    ) == [(1,)]


def test_late_response_merges_two_sessions(spark, source, lake):
    def ingest_and_get_sessions(*responses: dict) -> list[tuple]:
        path = source.add(detail_responses=list(responses))
        return collect_sorted(streaming.stream_retry_sessions(spark, path, lake.root))

    first_attempt = make_failed_response(1, 0, None)
    assert len(ingest_and_get_sessions(first_attempt, response(1, 20))) == 2
    assert ingest_and_get_sessions(first_attempt, make_failed_response(1, 10, 429)) == [
        (1, at_minute(0), at_minute(20), 3, 2)
    ]


def test_response_rewrites_only_adjacent_sessions_across_midnight(spark, source, lake):
    polls = [response(1, minute) for minute in range(-10, 5 * MINUTES_PER_DAY, 20)]
    streaming.stream_retry_sessions(
        spark, source.add(detail_responses=polls), lake.root
    )
    path = source.add(detail_responses=[response(1, 2 * MINUTES_PER_DAY)])
    sessions = streaming.stream_retry_sessions(spark, path, lake.root)
    assert_matches_sql(sessions, streaming.stream_retry_sessions, path)
    written_rows = collect_sorted(
        read_latest_part(lake.table(collector.SESSION_TABLE)), "first_at", "attempts"
    )
    assert written_rows == [
        *[(at_minute(2 * MINUTES_PER_DAY - 10), 3)] * 2,
        (at_minute(2 * MINUTES_PER_DAY + 10), 0),
    ]


def test_small_batch_writes_one_file_per_table_despite_many_shuffle_partitions(
    spark, source, lake
):
    path = source.add(detail_responses=[response(film_id) for film_id in range(300)])
    with settings(spark, {"spark.sql.shuffle.partitions": "100"}):
        streaming.stream_retry_sessions(spark, path, lake.root)
    for name in (collector.SESSION_TABLE, collector.SESSION_LEDGER):
        assert len(lake.table(name).read().inputFiles()) == 1


@pytest.mark.parametrize(
    "job", [streaming.stream_request_health, streaming.stream_retry_sessions]
)
def test_status_streams_prune_body_column(spark, source, job):
    path = source.add(detail_responses=[response(1)])
    # Replace the body with an integer so that any scan reading that column fails.
    (file,) = Path(path).glob("detail_responses.parquet/*.parquet")
    pq.write_table(
        pq.read_table(file).drop_columns("body").append_column("body", [[1]]), file
    )
    assert job(spark, path).count() == 1


def test_late_credits_clear_alerts_within_one_day_inclusive(spark, source, lake):
    def ingest_and_get_alerts(**responses: list[dict]) -> list[tuple]:
        alerts = streaming.stream_credits_overdue(
            spark, source.add(**responses), lake.root
        )
        return collect_sorted(alerts, "fetched_at")

    minutes = [
        100 - MINUTES_PER_DAY - 1,
        100 - MINUTES_PER_DAY,
        100 + MINUTES_PER_DAY,
        100 + MINUTES_PER_DAY + 1,
    ]
    assert ingest_and_get_alerts() == []
    assert (
        len(
            ingest_and_get_alerts(
                detail_responses=[response(1, minute) for minute in minutes]
            )
        )
        == 4
    )
    remaining_alerts = ingest_and_get_alerts(credit_responses=[response(1, 100)])
    assert remaining_alerts == [(at_minute(minutes[0]),), (at_minute(minutes[-1]),)]
