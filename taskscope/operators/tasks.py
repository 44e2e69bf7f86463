"""Task and process operators: bulk lookups, skip judgements, workloads and SLAs.

Requests that the server answers one at a time (read a task, skip a task) are
answered here for a whole table of requests with joins. Per-task lists are
built only where they are the requested output; checks against owners are
equi-joins on (task, user), never a scan of a collected list.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskscope.functions.instants import days_between, seconds_between
from taskscope.operators.inbox import latest_sla
from taskscope.operators.variables import latest_value

OPEN_STATUSES = ("Created", "Ready", "Reserved", "InProgress", "Suspended")


def _request_match(requests: DataFrame, task: DataFrame) -> DataFrame:
    """Requests with the task row when the task exists in the requested container.

    A NULL request container is not checked; otherwise it must equal the
    task's exactly.
    """
    t = task.select(F.col("id").alias("_tid"), F.col("container_id").alias("_task_container"),
                    "status", "skippable", "actual_owner")
    joined = requests.join(t, requests["task_id"] == t["_tid"], "left")
    found = F.col("_tid").isNotNull() & (
        F.col("container_id").isNull() | (F.col("container_id") == F.col("_task_container")))
    return joined.withColumn("found", F.coalesce(found, F.lit(False)))


def task_details(requests: DataFrame, task: DataFrame, task_variable: DataFrame,
                 potential_owner: DataFrame) -> DataFrame:
    """For each (container, task) request: whether the task exists there, and if so
    its status, skippable flag, actual owner, sorted potential owners (repeats
    kept, empty if none) and a map of its variables at their latest values.

    Variables and owners are reduced only for tasks that some request names
    (semi-joins), then joined per task.
    """
    wanted = requests.select("task_id").distinct()
    tv = task_variable.select("task_id", "name", "value", "id").join(wanted, "task_id", "left_semi")
    latest = latest_value(tv, ["task_id", "name"])
    var_map = latest.groupBy("task_id").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("variables"))
    po = potential_owner.select("task_id", "entity_id").join(wanted, "task_id", "left_semi")
    owner_list = po.groupBy("task_id").agg(
        F.array_sort(F.collect_list("entity_id")).alias("potential_owners"))

    matched = (_request_match(requests.select("request_id", "task_id", "container_id"), task)
               .join(var_map, "task_id", "left")
               .join(owner_list, "task_id", "left"))
    hit = F.col("found")
    empty_owners = F.array().cast("array<string>")
    empty_vars = F.create_map().cast("map<string,string>")
    return matched.select(
        "request_id", "task_id", "found",
        F.when(hit, F.col("status")).alias("status"),
        F.when(hit, F.col("skippable")).alias("skippable"),
        F.when(hit, F.col("actual_owner")).alias("actual_owner"),
        F.when(hit, F.coalesce("potential_owners", empty_owners)).alias("potential_owners"),
        F.when(hit, F.coalesce("variables", empty_vars)).alias("variables"),
    )


def skip_outcomes(requests: DataFrame, task: DataFrame, potential_owner: DataFrame,
                  from_statuses: Sequence[str] = ("Ready",)) -> DataFrame:
    """Judge skip requests in request-id order; the first rule that applies wins.

    NOT_FOUND (unknown task, or a container given that is not the task's),
    DENIED (the user is neither the actual owner nor listed as a potential
    owner; groups are not expanded), NOT_SKIPPABLE, INVALID_STATE (status not
    in ``from_statuses``, or an earlier request already skipped the task),
    else SKIPPED. The earliest eligible request of a task is found with an
    aggregation per task, so no task's requests are gathered in one place.
    """
    base = _request_match(requests.select("request_id", "task_id", "container_id", "user_id"), task)
    owners = potential_owner.select(F.col("task_id").alias("_po_task"),
                                    F.col("entity_id").alias("_po_user"))
    listed = (base.select("request_id", "task_id", "user_id")
              .join(owners, (F.col("task_id") == F.col("_po_task"))
                    & (F.col("user_id") == F.col("_po_user")), "left_semi")
              .select("request_id", F.lit(True).alias("_listed")))
    base = base.join(listed, "request_id", "left")
    allowed = (F.col("user_id") == F.col("actual_owner")) | F.col("_listed")
    first = (F.when(~F.col("found"), "NOT_FOUND")
             .when(~F.coalesce(allowed, F.lit(False)), "DENIED")
             .when(~F.col("skippable"), "NOT_SKIPPABLE")
             .when(~F.col("status").isin(list(from_statuses)), "INVALID_STATE"))
    judged = base.withColumn("_early", first)
    winners = (judged.where(F.col("_early").isNull())
               .groupBy("task_id").agg(F.min("request_id").alias("_winner")))
    return (judged.join(winners, "task_id", "left")
            .select("request_id", "task_id",
                    F.coalesce(F.col("_early"),
                               F.when(F.col("request_id") == F.col("_winner"), "SKIPPED")
                               .otherwise("INVALID_STATE")).alias("outcome")))


def after_skips(task: DataFrame, outcomes: DataFrame, skipped_status: str = "Obsolete") -> DataFrame:
    """The task table after the skips: skipped tasks get ``skipped_status``."""
    skipped = (outcomes.where(F.col("outcome") == "SKIPPED")
               .select(F.col("task_id").alias("id")).distinct()
               .withColumn("_skipped", F.lit(True)))
    cols = task.columns
    return (task.join(skipped, "id", "left")
            .withColumn("status", F.when(F.col("_skipped"), F.lit(skipped_status))
                        .otherwise(F.col("status")))
            .select(*cols))


def active_instances(process_instance: DataFrame, task: DataFrame,
                     open_statuses: Sequence[str] = OPEN_STATUSES) -> DataFrame:
    """Active process instances (status 1) with their open tasks, ids ascending."""
    open_tasks = (task.where(F.col("status").isin(list(open_statuses)))
                  .groupBy(F.col("process_instance_id").alias("id"))
                  .agg(F.count(F.lit(1)).alias("open_tasks"),
                       F.array_sort(F.collect_list("id")).alias("open_task_ids")))
    active = process_instance.where(F.col("status") == 1).select(
        "id", "container_id", "process_id", "start_date")
    return (active.join(open_tasks, "id", "left")
            .select("container_id", F.col("id").alias("process_instance_id"), "process_id",
                    "start_date", F.coalesce("open_tasks", F.lit(0)).alias("open_tasks"),
                    F.coalesce("open_task_ids", F.array().cast("array<bigint>"))
                    .alias("open_task_ids")))


def owner_workload(task: DataFrame, potential_owner: DataFrame,
                   open_statuses: Sequence[str] = ("Ready", "Reserved", "InProgress")) -> DataFrame:
    """Distinct open tasks per potential owner (user or group)."""
    open_ids = task.where(F.col("status").isin(list(open_statuses))).select(
        F.col("id").alias("task_id"))
    listed = potential_owner.join(open_ids, "task_id", "left_semi")
    return listed.groupBy("entity_id").agg(
        F.min("entity_type").alias("entity_type"),
        F.count_distinct("task_id").alias("open_tasks"))


def overdue(task: DataFrame, audit_task: DataFrame, as_of: dt.datetime,
            open_statuses: Sequence[str] = OPEN_STATUSES) -> DataFrame:
    """Open tasks whose due date is before ``as_of``, with whole days overdue."""
    due = audit_task.where(F.col("due_date") < F.lit(as_of)).select(
        F.col("task_id").alias("id"), "due_date")
    return (task.where(F.col("status").isin(list(open_statuses)))
            .join(due, "id", "inner")
            .select(F.col("id").alias("task_id"), "status", "actual_owner", "due_date",
                    days_between(F.col("due_date"), F.lit(as_of)).alias("days_overdue")))


def status_counts(task: DataFrame) -> DataFrame:
    """Number of tasks per container and status."""
    return task.groupBy("container_id", "status").agg(F.count(F.lit(1)).alias("tasks"))


def sla_breaches(node_log: DataFrame) -> DataFrame:
    """Node instances left (type 1) after their SLA due date, with whole seconds late."""
    late = node_log.where((F.col("type") == 1) & F.col("work_item_id").isNotNull()
                          & F.col("sla_due_date").isNotNull()
                          & (F.col("log_date") > F.col("sla_due_date")))
    return late.select(F.col("id").alias("node_log_id"), "process_instance_id", "work_item_id",
                       "sla_due_date", "log_date",
                       seconds_between("sla_due_date", "log_date").alias("late_seconds"))


def process_durations(process_instance: DataFrame) -> DataFrame:
    """Completed process instances (status 2) per definition and version: how many,
    and their mean (rounded to milliseconds) and longest start-to-end time in seconds."""
    done = process_instance.where((F.col("status") == 2) & F.col("end_date").isNotNull())
    seconds = (F.unix_micros("end_date") - F.unix_micros("start_date")).cast("double") / 1e6
    return done.groupBy("process_id", "process_version").agg(
        F.count(F.lit(1)).alias("instances"),
        F.round(F.avg(seconds), 3).alias("avg_seconds"),
        F.max(seconds).alias("max_seconds"))


def sla_compliance(node_log: DataFrame) -> DataFrame:
    """Per process definition and node: node instances left with an SLA date,
    how many left after it, and the share that did."""
    left = node_log.where((F.col("type") == 1) & F.col("sla_due_date").isNotNull())
    late = (F.col("log_date") > F.col("sla_due_date")).cast("long")
    per = left.groupBy("process_id", "node_name").agg(
        F.count(F.lit(1)).alias("left_with_sla"), F.sum(late).alias("breached"))
    return per.withColumn("breach_ratio", F.col("breached") / F.col("left_with_sla"))


def stale_claimed(task: DataFrame, task_event: DataFrame, as_of: dt.datetime,
                  idle_days: int, statuses: Sequence[str] = ("Reserved", "InProgress")) -> DataFrame:
    """Claimed tasks with no activity for at least ``idle_days`` before ``as_of``.

    Activity is the task's latest event time, or its creation when it has no
    event. Events are reduced to one row per task before the join.
    """
    last_event = task_event.groupBy("task_id").agg(F.max("log_time").alias("_last_event"))
    claimed = task.where(F.col("status").isin(list(statuses))).select(
        F.col("id").alias("task_id"), "status", "actual_owner", "created_on")
    active = claimed.join(last_event, "task_id", "left").withColumn(
        "last_activity", F.coalesce("_last_event", "created_on"))
    idle = days_between(F.col("last_activity"), F.lit(as_of))
    return (active.withColumn("idle_days", idle)
            .where(F.col("idle_days") >= idle_days)
            .select("task_id", "status", "actual_owner", "last_activity", "idle_days"))


def sla_at_risk(task: DataFrame, node_log: DataFrame, as_of: dt.datetime, hours: int,
                statuses: Sequence[str] = ("Ready", "Reserved", "InProgress")) -> DataFrame:
    """Open tasks whose newest node-log SLA date falls in [as_of, as_of + hours),
    with the whole hours left, rounded down."""
    end = as_of + dt.timedelta(hours=hours)
    open_tasks = task.where(F.col("status").isin(list(statuses))).select(
        "id", "work_item_id", "status", "actual_owner")
    due = latest_sla(open_tasks, node_log).where(
        (F.col("sla_due_date") >= F.lit(as_of)) & (F.col("sla_due_date") < F.lit(end)))
    left = F.floor((F.unix_micros("sla_due_date") - F.unix_micros(F.lit(as_of)))
                   / F.lit(3_600_000_000)).cast("int")
    return due.select(F.col("id").alias("task_id"), "status", "actual_owner", "sla_due_date",
                      left.alias("hours_left"))
