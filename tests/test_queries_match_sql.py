"""Check that each query expressible in SQL matches its DuckDB reference query."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from tripflow.catalog import all_queries


def get_reference_sql(query) -> str | None:
    """Return the SQL constant named after the query from its sibling ``_sql`` module, if any."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def results(request, spark, generated, awkward, empty):
    """Run the selected cases concurrently, since one small query cannot saturate the cores."""
    data_dirs = {"generated": generated, "awkward": awkward, "empty": empty}

    def run_query(name: str, tables: str):
        return (
            data_dirs[tables],
            QUERIES_WITH_SQL[name](spark, data_dirs[tables]).toArrow(),
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    thread_pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): thread_pool.submit(run_query, **case)
        for case in cases
    }
    thread_pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["generated", "awkward", "empty"])
def test_query_matches_reference_sql(results, tables, name):
    data_dir, actual = results[name, tables].result()
    assert_matches_sql(actual, get_reference_sql(QUERIES_WITH_SQL[name]), data_dir)
