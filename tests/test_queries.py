"""Tests for every built-in query on realistic, edge-case and degenerate datasets.

A query with reference SQL must return the same result as that SQL. Because the SQL shares constants with the
library, results are also checked against :mod:`tests.expected`, which is fully independent.
"""

from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from starfit.queries import all_queries, get_query_sql
from starfit.sources.scratch import scratch_scope
from tests.by_hand import Tables
from tests.expected import CHECKS
from tests.support import assert_tables_equal, run_sql

QUERIES = all_queries()
get_reference_tables = cache(Tables)


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future for each selected (query, dataset) case. The Spark jobs are small, so they run concurrently."""

    def run_query(name: str, data_dir: str):
        with scratch_scope(spark):
            return QUERIES[name](spark, data_dir).toArrow()

    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        item.callspec.params for item in module_tests if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(8)
    distinct_cases = dict.fromkeys((case["name"], case["tables"]) for case in cases)
    yield {
        (name, tables): pool.submit(run_query, name, request.getfixturevalue(tables))
        for name, tables in distinct_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["standard", "awkward", "strangers", "unusable"])
def test_query_matches_reference_sql(request, results, tables, name):
    actual = results[name, tables].result()
    if statement := get_query_sql(QUERIES[name]):
        assert_tables_equal(actual, run_sql(statement, request.getfixturevalue(tables)))


@pytest.mark.parametrize("name", CHECKS)
@pytest.mark.parametrize("tables", ["standard", "awkward"])
def test_query_matches_pandas_reference(request, results, tables, name):
    CHECKS[name](
        results[name, tables].result(),
        get_reference_tables(request.getfixturevalue(tables)),
    )


def test_every_query_has_sql_or_pandas_reference():
    assert [
        name
        for name, query in QUERIES.items()
        if name not in CHECKS and not get_query_sql(query)
    ] == []


def test_every_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in docs_text] == []
