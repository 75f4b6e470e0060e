"""Tests that compare named queries with their reference SQL."""

import pytest

from tallyhouse.registry import load_reference_sql, discover_queries
from tests.compare import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(
    name for name, query in QUERIES.items() if load_reference_sql(query)
)


def assert_query_matches_sql(spark, name, data_dir):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), load_reference_sql(QUERIES[name]), data_dir
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_on_typical_data(spark, small_data, name):
    assert_query_matches_sql(spark, name, small_data)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_on_edge_case_data_with_hot_keys(spark, hostile_data, hot_keys, name):
    assert_query_matches_sql(spark, name, hostile_data)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_on_empty_tables(spark, empty_data, name):
    if name in QUERIES_WITH_SQL:
        assert_query_matches_sql(spark, name, empty_data)
    else:
        assert QUERIES[name](spark, empty_data).collect() == []
