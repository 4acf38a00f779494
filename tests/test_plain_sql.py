"""Test each job expressible in SQL against its reference query on sample, messy and empty data."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from shiftledger.catalog import JOBS, reference_queries
from tests.support.exports import run_sql, write_export

SQL = reference_queries()
# The output schemas that downstream consumers rely on, one line per job.
_RESULT_COLUMNS_PATH = Path(__file__).parent / "support" / "result_columns.txt"
EXPECTED_COLUMNS = dict(
    line.split(": ") for line in _RESULT_COLUMNS_PATH.read_text().splitlines()
)


def ddl(dtypes):
    return ", ".join(f"{name} {sql_type}" for name, sql_type in dtypes)


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def results(request, spark, scattered_session, samples, messy, tmp_path_factory):
    """Yield a database path and a future per selected job. Jobs run concurrently to save time."""
    source, session_factory = {
        "sample": (samples / "sf0.001", spark.newSession),
        "messy": (messy, scattered_session),
        "empty": (write_export(tmp_path_factory.mktemp("empty"), {}), spark.newSession),
    }[request.param]

    def run_job(name):
        result_df = JOBS[name](session_factory(), source)
        return result_df.dtypes, result_df.collect()

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
        and item.callspec.params["results"] == request.param
    ]
    with ThreadPoolExecutor(4) as pool:
        yield source, {name: pool.submit(run_job, name) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL)
def test_job_matches_reference_sql(results, messy, name):
    source, futures = results
    dtypes, rows = futures[name].result()
    expected_columns, expected_rows = run_sql(source, SQL[name])
    assert expected_rows or source != messy
    assert [column for column, _ in dtypes] == expected_columns
    if name in EXPECTED_COLUMNS:
        assert ddl(dtypes) == EXPECTED_COLUMNS[name]
    assert Counter(map(tuple, rows)) == Counter(expected_rows)


@pytest.mark.parametrize("name", sorted(EXPECTED_COLUMNS.keys() - SQL.keys()))
def test_job_without_reference_sql_has_expected_schema(spark, samples, name):
    assert ddl(JOBS[name](spark, samples / "sf0.001").dtypes) == EXPECTED_COLUMNS[name]
