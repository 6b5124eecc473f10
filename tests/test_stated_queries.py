"""Test that every query with a SQL equivalent matches DuckDB's result on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tests.stated_queries import SQL_BY_QUERY


@pytest.fixture(scope="module")
def results(request, spark, data_root):
    """Yield a future per selected query. Planning dominates runtime, so four run concurrently."""

    def run_query(query):
        return query(spark, str(data_root / "sf0.01")).toArrow()

    items = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(4)
    yield {
        query: pool.submit(run_query, query)
        for query in (i.callspec.params["query"] for i in items)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, data_root, query):
    result = results[query].result()
    assert result.num_rows > 0
    assert_matches_sql(result, SQL_BY_QUERY[query], data_root / "sf0.01")
