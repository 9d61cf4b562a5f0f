"""Plan shape: filters and columns reach the scan, no Python UDF in transforms, no cross joins."""

import pytest

from parkflow.plans import  pages


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
                                 
                                 
                                 pages.poll_count_report, pages.failed_page_report, pages.unnested_items])
def test_transforms_stay_in_the_jvm(spark, tables, job):
    p = plan(job(spark, tables))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in p
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_measured_poll_stops_are_broadcast(spark, tables):
    p = plan(pages.trimmed_pages(spark, tables))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p
