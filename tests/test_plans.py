"""Physical plans: no Python in the inbox, filters reach the scan, no pair products,
top-k for shallow pages and partial limits before the shuffle."""

import pytest

from taskscope.jobs import events, inbox, inbox_views, inventory
from taskscope.operators.inbox import page_rows
from taskscope.sources.tables import read_table


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_inbox_has_no_python_and_no_nested_loops(spark, sf001):
    plan = plan_of(inbox.task_inbox(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_variable_name_filters_reach_the_scan(spark, sf001):
    plan = plan_of(inbox.task_with_variables(spark, sf001))
    assert "PushedFilters: [In(name" in plan or "PushedFilters: [IsNotNull(name), In(name" in plan


def test_shallow_page_is_a_top_k(spark, sf001):
    tables = {n: read_table(spark, sf001, n) for n in inbox.INBOX_TABLES}
    df = page_rows(tables, inbox.SAMPLE_INBOX_SPEC, inbox.inbox_page_order())
    df.explain()  # plans build lazily; the adaptive plan shows the final top-k
    assert "TakeOrderedAndProject" in plan_of(df)


def test_per_user_top_rows_limit_before_the_shuffle(spark, sf001):
    text = plan_of(events.latest_events_by_user(spark, sf001))
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("job", [inventory.container_drift, inventory.release_plan,
                                 inbox_views.filter_nested_groups])
def test_no_pair_products(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
