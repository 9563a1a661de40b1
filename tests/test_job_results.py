"""Tests that each job with a reference SQL query matches it exactly and uses a scalable plan."""

import re
from operator import itemgetter

import pytest

from tableferry import jobs
from tableferry.session import workers
from tests.support import assert_matches_sql, plan_text


def compare(spark, name, data_dir):
    result_df = jobs.get_available_jobs()[name](spark, data_dir)
    assert_matches_sql(result_df, data_dir, jobs.result_sql()[name])
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", plan_text(result_df)
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, tables_at):
    """Run the selected test cases concurrently, since one small job leaves most cores idle."""
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = (
        itemgetter("name", "tables")(item.callspec.params) for item in selected_tests
    )
    with workers(spark, 6) as submit:
        yield {
            (name, dataset): submit(compare, spark, name, tables_at(dataset))
            for name, dataset in cases
        }


@pytest.mark.parametrize("name", sorted(jobs.result_sql()))
@pytest.mark.parametrize("tables", ["sf0.01", "awkward", "empty"])
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
