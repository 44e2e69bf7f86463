"""Inbox pages are found on narrow rows; wide columns are built for the page only."""

from taskscope.jobs.inbox import INBOX_TABLES, inbox_page_order, load_inbox
from taskscope.operators import filters as flt
from taskscope.operators.inbox import inbox_page, task_inbox
from taskscope.operators.ordering import page
from taskscope.sources.tables import read_table
from tests.helpers import multiset

SPECS = [
    {},
    {"query-params": [flt.group("OR", flt.in_list("status", ["Ready"]), flt.in_list("stage", ["review", "intake"]))]},
    {"query-params": [{"cond-column": "potentialOwners", "cond-operator": "LIKE", "cond-values": ["%grp%"]}]},
    {"query-params": [flt.in_list("requestId", ["no such request"])]},
]


def test_pages_equal_those_of_the_whole_inbox(spark, odd_dir):
    tables = {n: read_table(spark, odd_dir, n) for n in INBOX_TABLES}
    inbox = load_inbox(spark, odd_dir)
    for spec in SPECS:
        for number in (0, 3):
            got = inbox_page(tables, spec, inbox_page_order(), number, 7)
            want = page(flt.where(inbox, spec), inbox_page_order(), number, 7)
            assert got.columns == want.columns
            assert multiset(map(tuple, got.collect())) == multiset(map(tuple, want.collect()))


def test_wide_texts_are_read_for_the_tasks_on_the_page_only(spark, sf001):
    tables = {n: read_table(spark, sf001, n) for n in INBOX_TABLES}
    narrow = task_inbox(*tables.values(), columns=["task_id", "request_id"])
    plan = narrow._jdf.queryExecution().executedPlan().toString()
    assert "overview" not in plan and "entity_id" not in plan and "description" not in plan
    details = inbox_page(tables, SPECS[0], inbox_page_order(), 0, 3)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in details.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 4 and all("In(" in scan or "EqualTo(" in scan for scan in scans)
