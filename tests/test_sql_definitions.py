"""Test that each query with a SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from beatbook.cli import get_named_queries
from beatbook.queries.definitions import load_sql_definition, load_sql_definitions
from tests.support import assert_tables_equal, run_sql


@pytest.mark.parametrize("query", load_sql_definitions())
def test_query_matches_sql_definition(data_dir, result_of, query):
    assert_tables_equal(
        result_of(get_named_queries()[query]),
        run_sql(data_dir, load_sql_definition(query)),
    )
