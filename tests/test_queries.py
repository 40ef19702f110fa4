"""Compare each query with its reference SQL on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetlake.queries.catalog import all_queries
from tests.compare import assert_same_table, get_physical_plan, run_sql

QUERIES = all_queries()


@pytest.fixture(scope="module")
def results(request, spark):
    """Map each selected test case to a future of its result and physical plan.

    Small Spark jobs spend most of their time waiting, so several run concurrently.
    """

    def run_query(name: str, data_dir: str):
        result_df = QUERIES[name].run(spark.newSession(), data_dir)
        return result_df.toArrow(), get_physical_plan(result_df)

    selected_items = request.session.items
    cases = [
        item.callspec.params for item in selected_items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(request, results, name, tables):
    actual, plan = results.pop((name, tables)).result()
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    if QUERIES[name].sql:
        assert_same_table(
            actual, run_sql(QUERIES[name].sql, request.getfixturevalue(tables))
        )
