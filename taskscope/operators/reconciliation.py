"""Disagreements between the audit tables that make the inbox lose or misstate tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskscope.operators.cases import ENDED
from taskscope.operators.tasks import OPEN_STATUSES


def audit_problems(task: DataFrame, audit_task: DataFrame, node_log: DataFrame, process_instance: DataFrame) -> DataFrame:
    """One row per task and problem, with the task's process instance.

    NO_AUDIT and NO_NODE tasks are missing from the inbox, as they have no audit row or no
    node-log row of their work item. STATUS_DIFFERS: an audit row has another
    status. NO_INSTANCE: the process instance is unknown. INSTANCE_ENDED: it has ended, but
    the task is open. NO_TASK: an audit row without a task.

    Every table is brought to one row per task once, and all problems are read off that
    row, instead of one anti-join for each.
    """
    nodes = node_log.where("work_item_id is not null").select("work_item_id").distinct().withColumn("has_node", F.lit(True))
    instances = process_instance.select(F.col("id").alias("process_instance_id"), F.col("status").alias("instance_status"))
    tasks = (task.select(F.col("id").alias("task_id"), "process_instance_id", "work_item_id", F.col("status").alias("task_status"))
             .join(nodes, "work_item_id", "left").join(instances, "process_instance_id", "left"))
    audits = audit_task.groupBy("task_id").agg(
        F.min("status").alias("least_status"), F.max("status").alias("greatest_status"),
        F.min("process_instance_id").alias("audit_instance_id"))
    both = tasks.withColumn("has_task", F.lit(True)).join(audits.withColumn("has_audit", F.lit(True)), "task_id", "full_outer")
    has_task, has_audit = F.col("has_task").isNotNull(), F.col("has_audit").isNotNull()
    differs = (F.col("task_status") != F.col("least_status")) | (F.col("task_status") != F.col("greatest_status"))
    found = {
        "NO_TASK": ~has_task,
        "NO_AUDIT": has_task & ~has_audit,
        "STATUS_DIFFERS": has_task & has_audit & differs,
        "NO_NODE": has_task & F.col("has_node").isNull(),
        "NO_INSTANCE": has_task & F.col("instance_status").isNull(),
        "INSTANCE_ENDED": F.col("task_status").isin(*OPEN_STATUSES) & F.col("instance_status").isin(*ENDED),
    }
    problems = F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in found.items()]))
    return both.select("task_id", F.explode(problems).alias("problem"),
                       F.coalesce("process_instance_id", "audit_instance_id").alias("process_instance_id"))
