"""Tests that queries return the same columns and rows as their equivalent SQL, where defined."""

import pytest

from cohortlake.equivalent_sql import get_equivalent_sql
from cohortlake.queries import get_query_registry
from tests.support import assert_matches_sql

QUERIES = {
    name: query
    for name, query in get_query_registry().items()
    if get_equivalent_sql(query)
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_equivalent_sql(spark, name, data_dir):
    assert_matches_sql(spark, QUERIES[name], data_dir)
