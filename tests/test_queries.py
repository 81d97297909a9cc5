"""Test each built-in query against its reference SQL, if it has one."""

import pytest

from tallyweave.queries import discover_queries
from tests.support import assert_matches_sql, get_reference_sql

QUERIES_WITH_SQL = [
    pytest.param(query, sql, id=name)
    for name, query in discover_queries().items()
    if (sql := get_reference_sql(query))
]

pytestmark = pytest.mark.parametrize("query, sql", QUERIES_WITH_SQL)


def test_matches_sql_on_sample_tables(spark, data_root, query, sql):
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_matches_sql_on_edge_case_tables_with_large_table_plans(
    spark, awkward_dir, as_if_large, query, sql
):
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)


def test_matches_sql_on_empty_tables(spark, empty_dir, query, sql):
    assert_matches_sql(query(spark, empty_dir), sql, empty_dir)
