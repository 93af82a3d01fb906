"""Plans of the report tables: no cartesian product or Python UDF; small sides broadcast."""

from __future__ import annotations

import pytest

from linklag.operators.outdatedness import analyse
from linklag.plans import report
from linklag.sources.tables import Tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["page_metadata", "link_outdatedness", "page_outdatedness", "category_pages", "category_report"])
def test_report_plans(spark, sf001, name):
    plan = plan_text(getattr(analyse(Tables(spark, sf001)), name))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_categories_are_broadcast_and_scans_pruned(spark, sf001):
    df = analyse(Tables(spark, sf001)).page_metadata
    plan = plan_text(df)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    explained = df._jdf.queryExecution().executedPlan().toString()
    # The categorylinks scan reads only the two columns the join needs.
    assert "ReadSchema: struct<cl_from:bigint,cl_to:string>" in explained


def test_months_of_linked_titles_are_unpacked_where_the_links_of_a_page_are_together(spark, sf0001):
    """The most linked title would otherwise have a row for each link and month in one task."""
    plan = plan_text(report.category_lag_history(spark, sf0001))
    unpacked = plan.index("explode(linked")
    assert "REPARTITION_BY_NUM" in plan[unpacked : plan.index("Union", unpacked)]


def test_links_are_not_sorted_to_find_gaps(spark, sf0001):
    """Both joins keep pages or titles in memory, never links, also when no side is small enough to broadcast."""
    plan = plan_text(analyse(Tables(spark, sf0001)).page_outdatedness)
    assert plan.count("ShuffledHashJoin") == 2
