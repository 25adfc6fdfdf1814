"""Check that every job with a reference SQL query returns the same rows as that query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from seatwise import crosscheck
from seatwise.catalog import discover_jobs
from seatwise.operators.ordering import MAX_GROUP_ROWS_SETTING
from tests.support import assert_same_rows, run_crosscheck_query, write_inputs

CROSSCHECKED_JOBS = sorted(
    set(discover_jobs()) & set(crosscheck.list_statement_names())
)

# The edge-case dataset also exercises the large-data code paths, in a session with other non-default settings.
NON_DEFAULT_SETTINGS = {
    MAX_GROUP_ROWS_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def results(
    request, spark, tmp_path_factory
) -> Iterator[tuple[str, dict[str, Future]]]:
    """Yield a data directory and a future per selected job. Jobs run concurrently because each mostly waits."""
    session = spark.newSession()
    if request.param == "empty":
        data_dir = write_inputs(tmp_path_factory.mktemp("empty"))
    else:
        data_dir = request.getfixturevalue(f"{request.param}_data")
    if request.param == "odd":
        for key, value in NON_DEFAULT_SETTINGS.items():
            session.conf.set(key, value)
    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    job_names = [case["name"] for case in cases if case["results"] == request.param]
    pool = ThreadPoolExecutor(4)
    yield data_dir, {
        name: pool.submit(
            lambda job: job(session, data_dir).toArrow(), discover_jobs()[name]
        )
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CROSSCHECKED_JOBS)
def test_job_matches_reference_query(results, name):
    data_dir, futures = results
    assert_same_rows(futures[name].result(), run_crosscheck_query(name, data_dir))
