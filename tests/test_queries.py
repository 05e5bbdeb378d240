"""Tests comparing each query that has a SQL equivalent with DuckDB, on sample, dirty and near-empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.queries.catalog import QUERIES, has_sql
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, folders):
    """Run the selected comparisons concurrently, since a single small query leaves most cores idle."""

    def compare(data, name):
        assert_matches_sql(QUERIES[name](spark, folders[data]), folders[data], name)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {(case["data"], case["name"]): pool.submit(compare, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
