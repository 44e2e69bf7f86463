"""Keep the task inbox current as task, variable, owner and log rows arrive.

Each of the six tables behind the inbox is a streaming query of its own. What it must
remember lives in Structured Streaming's state: the newest row of every key. The keys that a
micro-batch changes are written as plain Parquet, and the inbox is joined from the newest
rows. Landed files are read once, and a query started again on its folder goes on where
it stopped.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taskscope.operators.inbox import task_inbox
from taskscope.streaming.jobs import append_rows, latest_rows, read_newest

# Of each table: the columns that name a row, and the one that tells its newest version.
# Without such a column the version that arrived last holds.
VERSIONED = {
    "task": (["id"], None),
    "audit_task": (["task_id"], None),
    "node_log": (["id"], None),
    "task_variable": (["task_id", "name"], "id"),
    "variable_log": (["process_instance_id", "variable_id"], "id"),
}
OWNERS = "potential_owner"  # rows without a key: each counts
COLUMNS = {
    "task": ["process_instance_id", "work_item_id", "description", "status", "actual_owner"],
    "audit_task": ["due_date", "last_modification_date"],
    "node_log": ["work_item_id", "sla_due_date"],
    "task_variable": ["id", "value"],
    "variable_log": ["id", "value"],
}


def keep_inputs_current(streams: Mapping[str, DataFrame], folder: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start one query per table; ``streams`` are file streams of the six tables by name.

    Arrival is the time of a row's file, then its name, then the row's place in it.
    """
    arrived = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index")
    started = [append_rows(streams[OWNERS].select("task_id", "entity_id"), f"{folder}/{OWNERS}", available_now)]
    for name, (keys, order) in VERSIONED.items():
        rows = streams[name].select(*keys, *COLUMNS[name], (F.col(order) if order else arrived).alias("version"))
        started.append(latest_rows(rows, keys, "version", f"{folder}/{name}", available_now))
    return started


def current_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """The inbox over everything that the queries have taken in so far."""
    newest = {name: read_newest(spark, f"{folder}/{name}", keys) for name, (keys, _) in VERSIONED.items()}
    return task_inbox(newest["task"], newest["audit_task"], newest["node_log"], newest["task_variable"],
                      newest["variable_log"], spark.read.parquet(f"{folder}/{OWNERS}/rows"))
