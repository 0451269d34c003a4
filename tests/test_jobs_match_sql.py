"""Tests that every job with an exact result matches its independent DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from feedmart.cross_check import load_job_statements
from feedmart.jobs import discover_jobs
from tests.compare import assert_matches_reference

JOBS = discover_jobs()
STATEMENTS = load_job_statements()


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the comparisons for all selected tests concurrently, since one small job leaves most cores idle."""

    def compare(job: str, data_dir: str) -> None:
        assert_matches_reference(JOBS[job](spark, data_dir), job, data_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["tables"]): pool.submit(
            compare, case["job"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_query(comparisons, job, tables):
    comparisons[job, tables].result()


@pytest.mark.parametrize("job", [name for name in JOBS if name not in STATEMENTS])
def test_job_without_reference_query_handles_empty_tables(spark, empty, job):
    assert JOBS[job](spark, empty).dropna(subset="system_id").isEmpty()
