"""Tests that each catalog query with reference SQL matches DuckDB's result for that SQL."""

import pytest

from stakemap.queries.catalog import catalog
from tests.support import assert_same_rows, run_sql

SQL = {name: query.sql for name, query in catalog().items() if query.sql}


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(request, query_results, name, data):
    expected = run_sql(SQL[name], request.getfixturevalue(data))
    assert expected
    assert_same_rows(query_results[name, data].result(), expected)
