"""Check that every query with a SQL definition returns the same rows as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from queuelens.catalog import all_queries, sql_definition
from tests.helpers import assert_matches_definition, assert_same_rows

QUERIES_WITH_SQL = [name for name in all_queries() if sql_definition(name)]
QUERIES_WITHOUT_SQL = [name for name in all_queries() if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def folders(awkward_dir, sample_dir, empty_dir):
    return {"awkward": awkward_dir, "sample": sample_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield result futures for the selected tests. Queries run concurrently, as a small one leaves most cores idle."""

    def run_query(name, data):
        return all_queries()[name].run(spark, folders[data]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["awkward", "sample", "empty"])
def test_result_matches_sql_definition(results, folders, name, data):
    row_count = assert_matches_definition(
        results[name, data].result(), name, folders[data]
    )
    assert row_count > 0 or data == "empty"


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("data", ["empty"])
def test_queries_without_sql_return_no_rows_on_empty_input(results, name, data):
    assert results[name, data].result().num_rows == 0


@pytest.mark.parametrize(
    "other",
    [[], [{"a": 1, "b": 0.5}] * 2, [{"a": 2, "b": 0.5}], [{"a": 1, "b": 0.500001}]],
)
def test_assert_same_rows_raises_on_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows([{"a": 1, "b": 0.5}], other)
