"""Every query with a DuckDB statement returns the statement's rows."""

import pytest

from millrace.plans import queries
from millrace.plans.oracle import oracle_queries
from tests.compare import assert_same_rows, duck_rows, duckdb_with_tables, rows_of_spark

TABLES = [
    "log_lines", "price_lines", "dividend_lines", "county_lines",
    "population_lines", "tag_lines", "corpus_files",
]
ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_query_matches_sql(spark, small_tables, odd_tables, name, which):
    tables = small_tables if which == "small" else odd_tables
    con = duckdb_with_tables(tables, TABLES)
    expected = duck_rows(con, ORACLES[name])
    actual = rows_of_spark(getattr(queries, name)(spark, tables))
    assert_same_rows(actual, expected)
