"""Check every query with an exact result against its SQL definition, run in DuckDB.

On small data, runtime is dominated by the overhead of many small jobs, so queries run concurrently.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from quire.queries.definitions import list_sql_queries, load_query_sql
from quire.queries.index import all_queries
from tests.support import CLUSTER_LIKE_SETTINGS, assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, messy_dir):
    """Submit a comparison per selected test and yield the futures, keyed by dataset and query."""
    cluster_like_session = spark.newSession()
    for key, value in CLUSTER_LIKE_SETTINGS.items():
        cluster_like_session.conf.set(key, value)
    setups = {
        "sample": (spark, f"{data_root}/sf0.01"),
        "messy": (cluster_like_session, messy_dir),
    }

    def compare_with_sql(dataset: str, query_name: str) -> None:
        session, data_dir = setups[dataset]
        assert_matches_sql(
            all_queries()[query_name](session, data_dir),
            data_dir,
            load_query_sql(query_name),
        )

    callspecs = [
        item.callspec for item in request.session.items if item.module is request.module
    ]
    cases = [
        (callspec.params["data"], callspec.params["name"]) for callspec in callspecs
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(compare_with_sql, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_sql_queries())
@pytest.mark.parametrize("data", ["sample", "messy"])
def test_query_matches_sql_definition(comparisons, data, name):
    comparisons[data, name].result()
