"""Jobs that write results: raw JSON lists, typed records, sorted exports,
named-query runs with mappers, and validated table snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskscope.jobs.events import TASK_EVENT_FEED_SQL, load_feed
from taskscope.jobs.inbox import INBOX_VIEW, TASK_INBOX_SQL, inbox_page_order, load_inbox
from taskscope.jobs.inbox_views import INBOX_DECLARED_TYPES, NESTED_EXAMPLE_SPEC
from taskscope.jobs.variables import latest_process_variable_rows
from taskscope.operators import ordering as od
from taskscope.operators.inbox import INBOX_COLUMNS
from taskscope.plans.registry import QueryDefinition, QueryRegistry
from taskscope.session import work_dir
from taskscope.sources import sinks, snapshot


def raw_list_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every inbox row as a JSON array of its 15 values."""
    return sinks.raw_list(load_inbox(spark, data_dir), INBOX_COLUMNS)


# An inbox row as a JSON array in DuckDB SQL; instants as epoch milliseconds, rounded down.
_RAW_ARRAY_SQL = """to_json([to_json(task_id), to_json(description), to_json(task_type),
  to_json(request_id), to_json(facility_id), to_json(party_id), to_json(stage),
  to_json(overview), to_json(counter), to_json(epoch_us(sla_due_date) // 1000),
  to_json(epoch_us(due_date) // 1000), to_json(epoch_us(last_modification_date) // 1000),
  to_json(status), to_json(actual_owner), to_json(potential_owners)]::JSON[])::VARCHAR"""

RAW_LIST_ROWS_SQL = f"SELECT {_RAW_ARRAY_SQL} AS raw FROM ({TASK_INBOX_SQL}) inbox"


def inbox_export_sorted(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the whole inbox as JSON lines in page order; return positions and lines.

    A deep page costs every partition ``offset + limit`` rows; an export sorts
    once (range-partitioned) and writes each partition's lines in order.
    """
    placed = od.with_position(load_inbox(spark, data_dir), inbox_page_order())
    lines = placed.select("position", sinks.raw_list_column(placed, INBOX_COLUMNS).alias("raw"))
    out = out_dir or work_dir(spark, "inbox_export")
    # Positions grow with the partition index and part files are named by it, so
    # sorting inside each partition writes the files in page order.
    sinks.write_lines(lines.sortWithinPartitions("position"), out, "raw")
    return lines


INBOX_EXPORT_SORTED_SQL = f"""
SELECT row_number() OVER (ORDER BY last_modification_date DESC, task_id ASC,
                          sla_due_date ASC NULLS LAST) AS position, {_RAW_ARRAY_SQL} AS raw
FROM ({TASK_INBOX_SQL}) inbox
"""

# Output keys of a typed event record and the feed columns they come from.
EVENT_RECORD_KEYS = {"taskId": "task_id", "id": "id", "logTime": "log_time", "type": "type",
                     "value": "value", "userId": "user_id"}


# Schema of a written event record.
EVENT_RECORD_SCHEMA = ("taskId bigint, id bigint, logTime bigint, type string, value string, "
                       "userId string")


def task_event_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write feed rows as JSON records; return the written records as typed columns."""
    out = out_dir or work_dir(spark, "task_event_records")
    sinks.write_lines(sinks.typed_records(load_feed(spark, data_dir), EVENT_RECORD_KEYS), out)
    written = spark.read.schema(EVENT_RECORD_SCHEMA).json(out)
    return written.select(F.col("taskId").alias("task_id"), "id",
                          F.col("logTime").alias("log_time_ms"), "type", "value",
                          F.col("userId").alias("user_id"))


TASK_EVENT_RECORDS_SQL = f"""
SELECT task_id, id, epoch_ms(log_time) AS log_time_ms, type, value, user_id
FROM ({TASK_EVENT_FEED_SQL}) f
"""


# The inbox as a registered query: the view plus its declared column types.
CUSTOM_VIEW_QUERY = {
    "query-name": "customView",
    "query-source": "audit",
    "query-expression": f"SELECT * FROM {INBOX_VIEW}",
    "query-target": "CUSTOM",
    "query-columns": INBOX_DECLARED_TYPES,
}

# Declared types of the registered event feed and of the newest process variables.
FEED_TYPES = {"TASKID": "NUMBER", "ID": "NUMBER", "LOGTIME": "DATE", "TYPE": "LABEL",
              "VALUE": "LABEL", "USERID": "LABEL"}
LATEST_VARIABLE_TYPES = {"PROCESSINSTANCEID": "NUMBER", "ID": "NUMBER", "VALUE": "LABEL"}


def _registry(spark: SparkSession, data_dir: str) -> QueryRegistry:
    load_inbox(spark, data_dir).createOrReplaceTempView(INBOX_VIEW)
    registry = QueryRegistry(spark)
    registry.register(QueryDefinition.from_document(CUSTOM_VIEW_QUERY))
    registry.register_frame("filteredTaskEvents", load_feed(spark, data_dir), FEED_TYPES)
    registry.register_frame("latestProcessVariables", latest_process_variable_rows(spark, data_dir),
                            LATEST_VARIABLE_TYPES)
    return registry


def named_query_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the inbox, feed and latest-variable queries, list them, and run the
    inbox by name with the nested filter example, newest modification first.

    Returns the run's rows with the list of registered names on every row.
    """
    registry = _registry(spark, data_dir)
    names = registry.names()
    run = registry.run("customView", NESTED_EXAMPLE_SPEC, tie_break=("task_id", "sla_due_date"))
    return run.withColumn("registered_queries", F.array(*[F.lit(n) for n in names]))


def custom_mapper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed query by name through a user-registered mapper.

    The mapper, registered under ``EventsPerUser``, turns feed rows into one
    typed JSON record per event keyed by user, newest first.
    """
    registry = _registry(spark, data_dir)

    def events_per_user(df: DataFrame) -> DataFrame:
        record = sinks.typed_record_column(df, EVENT_RECORD_KEYS)
        return df.select("user_id", "id", record.alias("record"))

    registry.register_mapper("EventsPerUser", events_per_user)
    return registry.run("filteredTaskEvents", {"order-by": "logTime", "order-asc": False},
                        mapper="EventsPerUser", tie_break=("id", "value"))


def load_audit_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and snapshot the eight audit tables; report the counts."""
    return snapshot.snapshot(spark, data_dir, out_dir or work_dir(spark, "audit_snapshot"))


LOAD_AUDIT_SNAPSHOT_SQL = """
SELECT 'process_instance' AS table_name, count(*) AS rows_read,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM process_instance)) AS rows_written,
  count(*) FILTER (WHERE id IS NULL) AS rows_with_null_key FROM process_instance
UNION ALL SELECT 'task', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM task)),
  count(*) FILTER (WHERE id IS NULL) FROM task
UNION ALL SELECT 'audit_task', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM audit_task)),
  count(*) FILTER (WHERE task_id IS NULL) FROM audit_task
UNION ALL SELECT 'node_log', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM node_log)),
  count(*) FILTER (WHERE id IS NULL) FROM node_log
UNION ALL SELECT 'task_variable', count(*),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM task_variable)),
  count(*) FILTER (WHERE id IS NULL) FROM task_variable
UNION ALL SELECT 'variable_log', count(*),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM variable_log)),
  count(*) FILTER (WHERE id IS NULL) FROM variable_log
UNION ALL SELECT 'task_event', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM task_event)),
  count(*) FILTER (WHERE id IS NULL) FROM task_event
UNION ALL SELECT 'potential_owner', count(*),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM potential_owner)),
  count(*) FILTER (WHERE task_id IS NULL) FROM potential_owner
"""
