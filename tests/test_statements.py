"""Test that every job with equivalent SQL matches it on small, edge-case and empty inputs."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from martflow.jobs import JOBS
from martflow.statements import get_equivalent_sql
from tests.comparison import assert_matches_sql
from tests.probes import NO_BROADCASTS, create_isolated_session

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_equivalent_sql(job)]

# Disable broadcasts so edge-case rows exercise the shuffle and salted joins used for large inputs.
SOURCE_CONFIGS = {
    "small_source": {},
    "unruly_source": NO_BROADCASTS,
    "empty_source": {},
}
MAX_CONCURRENT_JOBS = 5


@pytest.fixture(scope="module", params=SOURCE_CONFIGS)
def comparisons(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[str, Future]]:
    """Run the selected jobs' SQL comparisons concurrently, since a small job uses only one core."""
    source = request.getfixturevalue(request.param)

    def compare(name: str) -> None:
        session = create_isolated_session(spark, SOURCE_CONFIGS[request.param])
        assert_matches_sql(JOBS[name](session, source), JOBS[name], source)

    tests = (test for test in request.session.items if test.module is request.module)
    selected_jobs = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {name: pool.submit(compare, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(comparisons, name):
    comparisons[name].result()
