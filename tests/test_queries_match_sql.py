"""Test that each built-in query with reference SQL returns the same results as that SQL on all three datasets."""

from importlib import import_module

import pytest

from tests.support import assert_matches_sql, get_public_functions


def _queries_with_sql():
    for package in ("plans", "customers", "quality", "releases", "examples"):
        statements = vars(import_module(f"smeltwork.{package}.sql"))
        for name, query in get_public_functions(
            import_module(f"smeltwork.{package}.queries")
        ).items():
            if name.upper() in statements:
                yield pytest.param(query, statements[name.upper()], id=name)


@pytest.mark.parametrize(("query", "sql"), list(_queries_with_sql()))
def test_query_matches_reference_sql(spark, any_data_dir, query, sql):
    result_df = query(spark, any_data_dir)
    assert_matches_sql(result_df, sql, any_data_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        slow_operator in plan
        for slow_operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )
