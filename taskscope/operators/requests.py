"""Business requests: everything that runs for one request, across its tasks and processes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskscope.operators.tasks import OPEN_STATUSES
from taskscope.operators.variables import latest_value, only_names

REQUEST_VARIABLE = "requestId"


def request_overview(task: DataFrame, task_variable: DataFrame, audit_task: DataFrame, task_event: DataFrame) -> DataFrame:
    """Per request: its tasks and process instances, who holds the open ones, what is due next.

    A task belongs to the request that its newest ``requestId`` names; tasks whose
    newest one is null, or that have none, belong to no request. Tasks without
    audit rows or events count, too. ``holders`` is sorted and empty if nobody holds
    an open task; dates are null where there is none.

    Variables, due dates and events are reduced to one row per task first, so a busy task
    or a request with a large share of all tasks is summed up before the shuffle.
    """
    named = latest_value(only_names(task_variable, [REQUEST_VARIABLE]), ["task_id"], value_alias="request_id").where(
        "request_id is not null").select("task_id", "request_id")
    due = audit_task.groupBy("task_id").agg(F.min("due_date").alias("due_date"))
    seen = task_event.groupBy("task_id").agg(F.max("log_time").alias("last_event_at"))
    tasks = task.select(F.col("id").alias("task_id"), "process_instance_id", "actual_owner", F.col("status").isin(*OPEN_STATUSES).alias("open"))
    rows = tasks.join(named, "task_id").join(due, "task_id", "left").join(seen, "task_id", "left")
    return rows.groupBy("request_id").agg(
        F.count("*").alias("tasks"), F.count_if("open").alias("open_tasks"),
        F.count_distinct("process_instance_id").alias("process_instances"),
        F.array_sort(F.collect_set(F.when(F.col("open"), F.col("actual_owner")))).alias("holders"),
        F.min(F.when(F.col("open"), F.col("due_date"))).alias("next_due_date"), F.max("last_event_at").alias("last_event_at"))
