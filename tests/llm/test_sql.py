"""Tests that queries with a SQL equivalent return the same schema and rows as that SQL in DuckDB."""

import duckdb
import pyarrow.parquet as pq
import pytest

from forecourt.llm import queries, sql
from tests.support import assert_same_rows

STATEMENTS = {
    queries.exact_duplicates: sql.EXACT_DUPLICATES,
    queries.repeated_passages: sql.REPEATED_PASSAGES,
    queries.benchmark_contamination: sql.BENCHMARK_CONTAMINATION,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, larger_sample_dir, query):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.register(
                table_name, pq.read_table(f"{larger_sample_dir}/{table_name}.parquet")
            )
        expected = connection.sql(STATEMENTS[query]).to_arrow_table()
    actual = query(spark, larger_sample_dir).toArrow()

    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
