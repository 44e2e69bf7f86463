"""The task inbox: tasks with their audit dates, SLA date, latest variables and owners.

The inbox is one row per (task, audit row, node-log row of the task's work
item). Task variables, process variables and potential owners are first
reduced to one row per task or per process instance, so each is scanned and
shuffled once, and the joins that fan out (node-log rows) come last.

Shuffle plan: task, audit_task, the wide task variables and the owner lists are
all keyed by task id and join on the same hash partitioning, so the wide text
columns move once. Only task ids with their process instance and work item
are shuffled by those keys: the process variables join on the process instance
id, where adaptive execution splits the partition of a hot instance (one
looping instance owns many tasks), and the node log joins on the work item id.
No side is forced to broadcast: a join becomes a broadcast only when the
planner or adaptive execution measures that side as small.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskscope.operators.filters import normalise_name, spec_columns, where
from taskscope.operators.ordering import page
from taskscope.operators.variables import (
    INBOX_PROCESS_VARIABLES,
    INBOX_TASK_VARIABLES,
    only_names,
    variables_wide,
)

# The 15 inbox columns in the order the registered inbox query returns them.
INBOX_COLUMNS = [
    "task_id", "description", "task_type", "request_id", "facility_id", "party_id",
    "stage", "overview", "counter", "sla_due_date", "due_date", "last_modification_date",
    "status", "actual_owner", "potential_owners",
]

OWNER_SEPARATOR = ", "


def with_audit(task: DataFrame, audit_task: DataFrame) -> DataFrame:
    """Tasks with their audit due date and last modification date (inner join)."""
    audit = audit_task.select(F.col("task_id").alias("id"), "due_date", "last_modification_date")
    return task.join(audit, "id", "inner")


def with_sla(task: DataFrame, node_log: DataFrame, latest_only: bool = False) -> DataFrame:
    """Every (task, node-log row) pair on the work item id, with that row's SLA date;
    with ``latest_only``, one row per task from its newest node-log row.

    Node rows without a work item id match nothing; the filter is pushed to the
    scan.
    """
    if latest_only:
        return latest_sla(task, node_log)
    nodes = node_log.where(F.col("work_item_id").isNotNull()).select(
        "work_item_id", F.col("id").alias("node_log_id"), "node_type",
        F.col("type").alias("node_log_type"), "sla_due_date")
    return task.join(nodes, "work_item_id", "inner")


def latest_sla(task: DataFrame, node_log: DataFrame) -> DataFrame:
    """One row per task with the SLA date of its newest node-log row (greatest id),
    even when that date is NULL and an older row has one.

    The node log is reduced to one row per work item before the join, so the
    task side is not fanned out.
    """
    newest = (node_log.where(F.col("work_item_id").isNotNull())
              .groupBy("work_item_id")
              .agg(F.max("id").alias("node_log_id"),
                   F.max_by("sla_due_date", "id").alias("sla_due_date")))
    return task.join(newest, "work_item_id", "inner")


def owners(potential_owner: DataFrame, separator: str = OWNER_SEPARATOR) -> DataFrame:
    """Each task's potential owners as one text, sorted by code point, repeats kept.

    Returns ``task_id``, ``potential_owners`` and ``owner_count``. The list is
    the requested output itself; collect_list is a partial aggregate, so a
    task with many owner rows is pre-collected per input partition.
    """
    return (potential_owner.groupBy("task_id")
            .agg(F.array_join(F.array_sort(F.collect_list("entity_id")), separator)
                 .alias("potential_owners"),
                 F.count(F.lit(1)).alias("owner_count")))


def with_task_variables(task: DataFrame, task_variable: DataFrame,
                        names: Mapping[str, str] = INBOX_TASK_VARIABLES) -> DataFrame:
    """Tasks (left) with the latest value of each named task variable."""
    tv = only_names(task_variable.select("task_id", "name", "value", "id"), list(names))
    wide = variables_wide(tv, "task_id", names).withColumnRenamed("task_id", "id")
    return task.join(wide, "id", "left")


def with_process_variables(task: DataFrame, variable_log: DataFrame,
                           names: Mapping[str, str] = INBOX_PROCESS_VARIABLES) -> DataFrame:
    """Tasks (left) with their own process instance's latest named variables.

    Every variable joins on the task's own process instance.
    """
    vl = only_names(variable_log.select("process_instance_id", "variable_id", "value", "id"),
                    list(names), name_col="variable_id")
    wide = variables_wide(vl, "process_instance_id", names, name_col="variable_id")
    return task.join(wide, "process_instance_id", "left")


def task_inbox(task: DataFrame, audit_task: DataFrame, node_log: DataFrame,
               task_variable: DataFrame, variable_log: DataFrame,
               potential_owner: DataFrame,
               task_names: Mapping[str, str] = INBOX_TASK_VARIABLES,
               process_names: Mapping[str, str] = INBOX_PROCESS_VARIABLES,
               columns: Collection[str] = INBOX_COLUMNS) -> DataFrame:
    """The 15-column task inbox, or only the ``columns`` asked for, built without the others' joins.

    One row per task, audit row and node-log row of the task's work item: a
    task lacking either drops out and a task with two node rows appears twice.
    Variables are the latest values (a newest NULL stays NULL), potential
    owners are sorted by code point and joined with ``', '`` (NULL if none).

    Two halves meet on the task id. The narrow half (task id, process
    instance, work item) takes the joins on other keys, so only ids and short
    values are shuffled by process instance and by work item. The wide half
    (description, free-text variables, owner lists) joins only on the task id
    and is shuffled once.
    """
    task_names = {n: c for n, c in task_names.items() if c in columns}
    process_names = {n: c for n, c in process_names.items() if c in columns}
    narrow = task.select("id", "process_instance_id", "work_item_id")
    with_process = with_process_variables(narrow, variable_log, process_names) if process_names else narrow
    nodes = node_log.where(F.col("work_item_id").isNotNull()).select("work_item_id", "sla_due_date")
    keyed = with_process.join(nodes, "work_item_id", "inner").select(
        "id", *process_names.values(), "sla_due_date")

    by_task = with_audit(task.select("id", "description", "status", "actual_owner"), audit_task)
    if task_names:
        by_task = with_task_variables(by_task, task_variable, task_names)
    if "potential_owners" in columns:
        owner_text = owners(potential_owner).select(F.col("task_id").alias("id"), "potential_owners")
        by_task = by_task.join(owner_text, "id", "left")

    joined = by_task.join(keyed, "id", "inner").withColumnRenamed("id", "task_id")
    return joined.select(*[c for c in INBOX_COLUMNS if c in columns])


# Columns that tell inbox rows of one task apart; all others are the task's own.
ROW_COLUMNS = ("task_id", "sla_due_date", "due_date", "last_modification_date")


def page_rows(tables: Mapping[str, DataFrame], spec: Mapping[str, Any], keys: Sequence[Column],
              page_number: int = 0, page_size: int = 10, key_columns: Collection[str] = ROW_COLUMNS) -> DataFrame:
    """The ``ROW_COLUMNS`` of one page, built from what the filter and the order use."""
    inputs = ("task", "audit_task", "node_log", "task_variable", "variable_log", "potential_owner")
    used = {c for c in INBOX_COLUMNS if normalise_name(c) in spec_columns(spec)} | {*ROW_COLUMNS, *key_columns}
    narrow = where(task_inbox(*[tables[n] for n in inputs], columns=used), spec)
    return page(narrow, keys, page_number, page_size).select(*ROW_COLUMNS)


def inbox_page(tables: Mapping[str, DataFrame], spec: Mapping[str, Any], keys: Sequence[Column],
               page_number: int = 0, page_size: int = 10, key_columns: Collection[str] = ROW_COLUMNS) -> DataFrame:
    """One page of the filtered inbox, in two steps.

    The first finds the page's rows on the columns that the filter and the order
    (``key_columns``) use. The second builds descriptions, overviews, owner texts and the like
    for the tasks on the page only: their ids, at most ``page_size``, go into the scans.
    """
    rows = page_rows(tables, spec, keys, page_number, page_size, key_columns)
    found = rows.collect()
    ids = sorted({r.task_id for r in found})
    tasks = tables["task"].where(F.col("id").isin(ids))
    instances = [r[0] for r in tasks.select("process_instance_id").distinct().collect()]
    details = with_process_variables(
        with_task_variables(tasks.select("id", "process_instance_id", "description", "status", "actual_owner"),
                            tables["task_variable"].where(F.col("task_id").isin(ids))),
        tables["variable_log"].where(F.col("process_instance_id").isin(instances)))
    owned = owners(tables["potential_owner"].where(F.col("task_id").isin(ids))).withColumnRenamed("task_id", "id")
    details = details.join(owned, "id", "left").withColumnRenamed("id", "task_id")
    placed = tasks.sparkSession.createDataFrame(found, rows.schema)
    return placed.join(details, "task_id").select(*INBOX_COLUMNS).orderBy(*keys)
