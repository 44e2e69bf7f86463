"""Streaming jobs over a folder where table files land.

Each job streams the table files of ``data_dir`` (new files are new rows),
processes everything available, stops, and returns the stored result. By
default each call starts anew, with a checkpoint and store under the session's
checkpoint folder; a job given the ``state_dir`` of an earlier call goes on from
there and reads only the files that arrived since.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskscope.operators.events import FEED_VARIABLE
from taskscope.session import list_folder, work_dir
from taskscope.sources.tables import read_table, table_path
from taskscope.streaming import jobs as sj
from taskscope.streaming.inbox import current_inbox, keep_inputs_current
from taskscope.streaming.sources import table_stream, use_rocksdb_state

INBOX_TABLES = ("task", "audit_task", "node_log", "task_variable", "variable_log",
                "potential_owner")


# New files per micro-batch and table: a first run over a large landing zone then
# proceeds in bounded batches instead of one batch holding the whole history.
MAX_FILES_PER_TRIGGER = 1000


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """New rows of a table stored as one file or as a folder of files."""
    path = table_path(data_dir, name)
    if list_folder(spark, path) not in ([], [f"{name}.parquet"]):  # a file lists itself
        return table_stream(spark, path, name, max_files_per_trigger=MAX_FILES_PER_TRIGGER)
    return table_stream(spark, data_dir, name, file_glob=f"{name}.parquet",
                        max_files_per_trigger=MAX_FILES_PER_TRIGGER)


def stream_latest_task_variable(spark: SparkSession, data_dir: str,
        state_dir: str | None = None) -> DataFrame:
    """Stream task variables into a latest-value table; return the stored table."""
    use_rocksdb_state(spark)
    root, keys = state_dir or work_dir(spark, "stream_latest_task_variable"), ["task_id", "name"]
    sj.latest_values(_stream(spark, data_dir, "task_variable"), keys, root).awaitTermination()
    return sj.read_newest(spark, root, keys)


def stream_latest_process_variable(spark: SparkSession, data_dir: str,
        state_dir: str | None = None) -> DataFrame:
    """Stream the process variable log into a latest-value table; return it."""
    use_rocksdb_state(spark)
    root, keys = state_dir or work_dir(spark, "stream_latest_process_variable"), ["process_instance_id", "variable_id"]
    sj.latest_values(_stream(spark, data_dir, "variable_log"), keys, root).awaitTermination()
    return sj.read_newest(spark, root, keys)


def stream_task_event_feed(spark: SparkSession, data_dir: str,
        state_dir: str | None = None) -> DataFrame:
    """Stream task events through the requestId feed into a folder; return its rows."""
    use_rocksdb_state(spark)
    root = state_dir or work_dir(spark, "stream_task_event_feed")
    # The variable table is fixed while the stream runs: its requestId rows are
    # kept on the executors once instead of being re-read for every micro-batch.
    variables = (read_table(spark, data_dir, "task_variable")
                 .where(F.col("name") == FEED_VARIABLE).select("task_id", "name", "value")
                 .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        sj.event_feed(_stream(spark, data_dir, "task_event"), variables,
                      f"{root}/feed", f"{root}/checkpoint").awaitTermination()
    finally:
        variables.unpersist()
    return spark.read.parquet(f"{root}/feed")


def stream_user_event_counts(spark: SparkSession, data_dir: str,
        state_dir: str | None = None) -> DataFrame:
    """Stream task events into per-user, per-type counts; return the stored table."""
    use_rocksdb_state(spark)
    root = state_dir or work_dir(spark, "stream_user_event_counts")
    sj.user_event_counts(_stream(spark, data_dir, "task_event"), root).awaitTermination()
    return sj.read_newest(spark, root, ["user_id", "type"])


def stream_inbox_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream changes of the six inbox tables, store the inbox as it stands then and return it.

    Every call stores its inbox in a folder of its own, so readers of an earlier one are not disturbed.
    """
    use_rocksdb_state(spark)
    root = state_dir or work_dir(spark, "stream_inbox_upsert")
    for query in keep_inputs_current({n: _stream(spark, data_dir, n) for n in INBOX_TABLES}, root):
        query.awaitTermination()
    stored = f"{root}/inbox/{len(list_folder(spark, f'{root}/inbox')):06d}"
    current_inbox(spark, root).write.parquet(stored)
    return spark.read.parquet(stored)


STREAM_USER_EVENT_COUNTS_SQL = """
SELECT user_id, type, count(DISTINCT id) AS events, max(log_time) AS last_event_at
FROM task_event WHERE user_id IS NOT NULL GROUP BY user_id, type
"""
