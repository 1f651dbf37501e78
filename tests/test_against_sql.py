"""Compare each query that has a SQL equivalent with DuckDB's result on the same tables."""

import pytest

from tests.support import assert_df_equal, submit_selected_tests, get_queries_with_sql

QUERIES_WITH_SQL = get_queries_with_sql(
    "stowline.plans", ["shop", "storage", "accounts", "inventory", "lineage", "quality"]
)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    return submit_selected_tests(
        request, lambda name: QUERIES_WITH_SQL[name][0](spark, data_dir).toArrow()
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, duck, name):
    actual = results[name].result()
    expected = duck(QUERIES_WITH_SQL[name][1])
    assert actual.column_names == expected.column_names
    assert_df_equal(actual, expected)
