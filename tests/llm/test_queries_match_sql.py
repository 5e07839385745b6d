"""Test the text queries against their reference SQL implementations."""

import re

import pytest

from tastemill.llm import queries, queries_sql
from tests.support.compare import assert_matches_sql, get_physical_plan

SQL_BY_QUERY = {
    queries.repeated_passages: queries_sql.SUBSTRING_DEDUP_SQL,
    queries.texts_without_boilerplate: queries_sql.LINE_DEDUP_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    assert_matches_sql(result_df, SQL_BY_QUERY[query], sample_dir)
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython", get_physical_plan(result_df)
    )
