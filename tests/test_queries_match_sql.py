"""Tests that each query with reference SQL matches DuckDB's result on the same tables."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from riskframe.plans.catalogue import discover_queries
from tests.support import assert_same_rows, run_sql


def get_reference_sql(query):
    module_name = f"{query.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), query.__name__.upper(), None
    )


QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since a single small query leaves most cores idle."""
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == "test_query"
    }
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES_WITH_SQL[name]
            )
            for name in selected_names
        }
    return futures


def test_all_reference_sql_is_discovered():
    assert len(QUERIES_WITH_SQL) == 64


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query(results, data_dir, name):
    expected = run_sql(data_dir, get_reference_sql(QUERIES_WITH_SQL[name]))
    assert expected.num_rows
    assert_same_rows(results[name].result(), expected)
