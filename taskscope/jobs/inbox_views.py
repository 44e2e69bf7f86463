"""Filtered, sorted, paged and typed views of the task inbox."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskscope.functions.declared import declare
from taskscope.jobs.inbox import TASK_INBOX_SQL, inbox_page_order, inbox_sql_where, load_inbox
from taskscope.operators import filters as flt
from taskscope.operators import ordering as od

UTC = dt.timezone.utc
OPEN_STATUSES = ["Ready", "Reserved", "InProgress"]


def filter_equals_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbox rows whose status is exactly ``Ready``."""
    return flt.where(load_inbox(spark, data_dir), [flt.leaf("status", "EQUALS_TO", "Ready")])


FILTER_EQUALS_STATUS_SQL = inbox_sql_where("status = 'Ready'")


def filter_in_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbox rows whose facility id is F1, F2 or F3."""
    return flt.where(load_inbox(spark, data_dir), [flt.in_list("facilityId", ["F1", "F2", "F3"])])


FILTER_IN_FACILITY_SQL = inbox_sql_where("facility_id IN ('F1', 'F2', 'F3')")


def filter_like_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbox rows whose description matches ``Verify party%`` (case-sensitive)."""
    return flt.where(load_inbox(spark, data_dir),
                     [flt.leaf("description", "LIKE_TO", "Verify party%")])


FILTER_LIKE_DESCRIPTION_SQL = inbox_sql_where("description LIKE 'Verify party%'")


def filter_greater_than_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbox rows due strictly after 2026-07-01T00:00:00Z."""
    cut = dt.datetime(2026, 7, 1, tzinfo=UTC)
    return flt.where(load_inbox(spark, data_dir), [flt.leaf("dueDate", "GREATER_THAN", cut)])


FILTER_GREATER_THAN_DUE_SQL = inbox_sql_where("due_date > TIMESTAMPTZ '2026-07-01 00:00:00+00'")

# Five leaves, ANDed: not equal, BETWEEN, NOT IN, IS NULL and NOT.
COMMON_OPERATORS_SPEC = [
    flt.leaf("status", "NOT_EQUALS_TO", "Completed"),
    flt.leaf("due_date", "BETWEEN", dt.datetime(2026, 3, 1, tzinfo=UTC),
             dt.datetime(2026, 3, 31, 23, 59, 59, tzinfo=UTC)),
    flt.leaf("task_type", "NOT_IN", "OPS", "LEGAL"),
    flt.leaf("actual_owner", "IS_NULL"),
    flt.group("NOT", flt.leaf("stage", "EQUALS_TO", "closed")),
]


def filter_common_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbox rows meeting five leaves under three-valued logic."""
    return flt.where(load_inbox(spark, data_dir), COMMON_OPERATORS_SPEC)


FILTER_COMMON_OPERATORS_SQL = inbox_sql_where(
    "status <> 'Completed' "
    "AND due_date BETWEEN TIMESTAMPTZ '2026-03-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59+00' "
    "AND task_type NOT IN ('OPS', 'LEGAL') AND actual_owner IS NULL AND NOT (stage = 'closed')")

# The nested example exactly as its JSON is written: the OR repeats the request test.
NESTED_EXAMPLE_SPEC = {
    "order-by": "lastModificationDate",
    "order-asc": False,
    "query-params": [flt.group(
        "AND",
        flt.in_list("requestId", ["R1", "R2"]),
        flt.group("OR",
                  flt.in_list("requestId", ["R1", "R2"]),
                  flt.in_list("facilityId", ["F1", "F2"]),
                  flt.in_list("partyId", ["P1", "P2"])),
    )],
}

# The same example in the form its prose states.
NESTED_STATED_SPEC = [flt.group(
    "AND",
    flt.in_list("requestId", ["R1", "R2"]),
    flt.group("OR",
              flt.in_list("facilityId", ["F1", "F2"]),
              flt.in_list("partyId", ["P1", "P2"])),
)]


def filter_nested_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbox rows meeting the nested AND/OR example as written."""
    return flt.where(load_inbox(spark, data_dir), NESTED_EXAMPLE_SPEC)


FILTER_NESTED_GROUPS_SQL = inbox_sql_where(
    "request_id IN ('R1', 'R2') AND (request_id IN ('R1', 'R2') OR facility_id IN ('F1', 'F2') "
    "OR party_id IN ('P1', 'P2'))")


def filter_nested_groups_stated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbox rows meeting the nested example in its stated form."""
    return flt.where(load_inbox(spark, data_dir), NESTED_STATED_SPEC)


FILTER_NESTED_GROUPS_STATED_SQL = inbox_sql_where(
    "request_id IN ('R1', 'R2') AND (facility_id IN ('F1', 'F2') OR party_id IN ('P1', 'P2'))")


def active_tasks_for_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open inbox rows of the administrator, as actual or potential owner."""
    return flt.active_tasks(load_inbox(spark, data_dir), OPEN_STATUSES, owner="ops_admin")


ACTIVE_TASKS_FOR_OWNER_SQL = inbox_sql_where(
    "status IN ('Ready', 'Reserved', 'InProgress') AND (actual_owner = 'ops_admin' "
    "OR list_contains(string_split(potential_owners, ', '), 'ops_admin'))")


def sort_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole inbox with its place when sorted on due date ascending, nulls last."""
    keys = [od.sort_key("due_date"), od.sort_key("task_id"), od.sort_key("sla_due_date")]
    placed = od.with_position(load_inbox(spark, data_dir), keys)
    return placed.select("position", "task_id", "due_date", "sla_due_date", "status",
                         "last_modification_date")


SORT_BY_COLUMN_SQL = f"""
SELECT row_number() OVER (ORDER BY due_date ASC NULLS LAST, task_id ASC,
                          sla_due_date ASC NULLS LAST) AS position,
       task_id, due_date, sla_due_date, status, last_modification_date
FROM ({TASK_INBOX_SQL}) inbox
"""


def paginate_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page 2 of size 1000 of the inbox, newest modification first."""
    rows = od.page(load_inbox(spark, data_dir), inbox_page_order(), 2, 1000, position="position")
    return rows.select("position", "task_id", "last_modification_date", "sla_due_date",
                       "status", "request_id")


PAGINATE_INBOX_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY last_modification_date DESC, task_id ASC,
                            sla_due_date ASC NULLS LAST) AS position,
         task_id, last_modification_date, sla_due_date, status, request_id
  FROM ({TASK_INBOX_SQL}) inbox) WHERE position BETWEEN 2001 AND 3000
"""

# The inbox query's declared column types; DESCRIPTION is not declared and ID is
# declared but not selected.
INBOX_DECLARED_TYPES = {
    "ID": "NUMBER", "TASKID": "NUMBER", "TASKTYPE": "LABEL", "REQUESTID": "LABEL",
    "FACILITYID": "LABEL", "PARTYID": "LABEL", "STAGE": "LABEL", "OVERVIEW": "LABEL",
    "COUNTER": "NUMBER", "SLADUEDATE": "DATE", "DUEDATE": "DATE",
    "LASTMODIFICATIONDATE": "DATE", "STATUS": "LABEL", "ACTUALOWNER": "LABEL",
    "POTENTIALOWNERS": "LABEL",
}


def declared_type_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbox rows with the declared types applied; the counter becomes a number."""
    inbox = load_inbox(spark, data_dir).withColumn("counter_text", F.col("counter"))
    typed = declare(inbox, INBOX_DECLARED_TYPES)
    return typed.select("task_id", "status", F.col("counter_text").alias("counter"),
                        F.col("counter").alias("counter_number"), "due_date",
                        "last_modification_date")

DECLARED_TYPE_PROJECTION_SQL = f"""
SELECT task_id, status, counter,
       CASE WHEN regexp_full_match(regexp_replace(counter, '^\\s+|\\s+$', '', 'g'),
                                   '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
            THEN CAST(regexp_replace(counter, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END
         AS counter_number,
       due_date, last_modification_date
FROM ({TASK_INBOX_SQL}) inbox
"""
