"""Check that every query with reference SQL returns the same rows as that SQL does in DuckDB.

Each query runs on regular tables, and on skewed tables with settings that force the large-data code paths.
"""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import claimsift.queries
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    configured,
    get_physical_plan,
    run_sql,
)

MODULES = [
    importlib.import_module(f"claimsift.queries.{module_info.name}")
    for module_info in pkgutil.iter_modules(claimsift.queries.__path__)
]
QUERIES = {
    name: (query, getattr(module, f"{name.upper()}_SQL"))
    for module in MODULES
    for name, query in vars(module).items()
    if hasattr(module, f"{name.upper()}_SQL")
}
FORBIDDEN_PLAN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module", params=["ordinary", "lopsided"])
def runs(request, spark, data_dir, lopsided_dir):
    """Return the input directory and a future per selected query. Queries run concurrently as each needs few cores."""
    input_dir, settings = (
        (data_dir, {})
        if request.param == "ordinary"
        else (lopsided_dir, LARGE_DATA_SETTINGS)
    )
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_query(name):
        result_df = QUERIES[name][0](spark, input_dir)
        return get_physical_plan(result_df), result_df.toArrow()

    with configured(spark, settings), ThreadPoolExecutor(6) as pool:
        return input_dir, {
            name: pool.submit(run_query, name)
            for name in QUERIES
            if name in selected_names
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql_without_cross_joins_or_python_udfs(runs, name):
    input_dir, futures = runs
    plan, actual = futures[name].result()
    assert_same_rows(actual, run_sql(input_dir, QUERIES[name][1]))
    assert not [operator for operator in FORBIDDEN_PLAN_OPERATORS if operator in plan]
