"""Test that each report with a reference SQL query matches that query's result."""

import duckdb
import pytest

from tests.support import assert_same_rows
from tillcast.llm import queries, queries_sql


@pytest.mark.parametrize("name", ["exact_copies", "near_copies", "archived_pages"])
def test_report_matches_sql_on_sample_tables(spark, small_data_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{small_data_dir}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(getattr(queries_sql, name.upper()))
        actual = connection.from_arrow(
            getattr(queries, name)(spark, small_data_dir).toArrow()
        )
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        assert_same_rows(actual.fetchall(), expected.fetchall())
