"""Test that every query with a SQL equivalent returns the same columns, types and rows as that statement."""

import pytest

from forecourt.plans import sql
from forecourt.plans.registry import QUERIES
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_sql_equivalent(spark, data_dir, name):
    actual = QUERIES[name](spark, data_dir).toArrow()
    expected = run_sql(data_dir, sql.load_statement(name))

    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
