"""Tests that every exact (non-approximate) query returns the same rows as its equivalent SQL."""

import pytest

from plumbline.queries.catalogue import all_queries
from plumbline.queries.equivalent_sql import has_sql, sql
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    create_duckdb_connection,
    run_queries_concurrently,
    write_tables,
)

EXACT_QUERIES = [name for name in all_queries() if has_sql(name)]


@pytest.fixture(scope="module", params=["given", "odd"])
def tables(request, data_dir, tmp_path_factory) -> str:
    return (
        data_dir
        if request.param == "given"
        else write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.TABLES)
    )


@pytest.fixture(scope="module")
def results(request, spark, tables):
    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_query_matches_sql
    ]
    return run_queries_concurrently(spark, tables, dict.fromkeys(selected_queries))


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_sql(results, tables, name):
    expected = create_duckdb_connection(tables).sql(sql(name)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)
