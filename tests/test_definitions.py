"""Check that exact queries match their SQL definitions and avoid Cartesian joins."""

import re

import pytest

from airtally.catalog import discover_queries
from airtally.sql import get_sql_definition, has_sql_definition
from tests.compare import assert_results_equal, get_query_plan, run_sql

QUERIES = discover_queries()
EXACT_QUERIES = [name for name, query in QUERIES.items() if has_sql_definition(query)]
UNSCALABLE_OPERATOR_PATTERN = "CartesianProduct|NestedLoopJoin|EvalPython"


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_sql_definition(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    expected = run_sql(get_sql_definition(QUERIES[name]), data_dir)
    assert expected.num_rows > 0
    result_df = QUERIES[name](spark, data_dir)
    assert not re.search(UNSCALABLE_OPERATOR_PATTERN, get_query_plan(result_df))
    assert_results_equal(result_df, expected)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_empty_result(spark, empty_data, name):
    assert QUERIES[name](spark, empty_data).collect() == []
