"""Tests that each query matches its reference SQL on a month of trips, edge cases and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from curbline.queries.catalogue import QUERIES
from curbline.queries.statements import list_statement_names
from tests.comparing import assert_tables_equal, run_reference_query

STATEMENT_NAMES = list_statement_names()


@pytest.fixture(scope="module")
def folders(data_root, awkward_folder, empty_folder) -> dict:
    return {
        "month": data_root / "sf0.01",
        "awkward": awkward_folder,
        "empty": empty_folder,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected tests' queries in a thread pool, as each mostly waits on small Spark jobs."""

    def run_query(name: str, dataset: str):
        return QUERIES[name](spark, str(folders[dataset])).toArrow()

    module_tests = (test for test in request.session.items if test.path == request.path)
    selected_tests = (test for test in module_tests if "results" in test.fixturenames)
    cases = [
        (test.callspec.params["name"], test.callspec.params["rows"])
        for test in selected_tests
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def test_every_sql_statement_has_registered_query():
    assert set(STATEMENT_NAMES) <= set(QUERIES)


@pytest.mark.parametrize("name", STATEMENT_NAMES)
@pytest.mark.parametrize("rows", ["month", "awkward", "empty"])
def test_query_matches_reference_sql(results, folders, name, rows):
    expected = run_reference_query(name, folders[rows])
    assert expected.num_rows > 0 or rows == "empty"
    assert_tables_equal(results[name, rows].result(), expected)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(STATEMENT_NAMES)))
@pytest.mark.parametrize("rows", ["empty"])
def test_queries_without_reference_sql_handle_empty_input(results, name, rows):
    summary_row_counts = {
        "approx_distinct_keys": 1,
        "log_quality_runs": 2,
        "describe_layers": 70,
    }
    assert results[name, rows].result().num_rows == summary_row_counts.get(name, 0)
