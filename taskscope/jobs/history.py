"""Jobs over the history of process instances: timelines, flow graphs, past states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskscope.operators import history as hist
from taskscope.sources.tables import read_table, read_tables


def case_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """All that happened in each process instance as one ordered history."""
    return hist.case_timeline({name: read_table(spark, data_dir, name) for name in hist.TIMELINE_COLUMNS})


CASE_TIMELINE_SQL = """
WITH rows AS (
  SELECT process_instance_id, log_date AS happened_at, 'node_log' AS source, id AS source_id,
         node_name AS what, NULL AS value, NULL AS user_id FROM node_log
  UNION SELECT process_instance_id, log_time, 'task_event', id, type, NULL, user_id FROM task_event
  UNION SELECT process_instance_id, modification_date, 'task_variable', id, name, value, NULL FROM task_variable
  UNION SELECT process_instance_id, log_date, 'variable_log', id, variable_id, value, NULL FROM variable_log)
SELECT process_instance_id,
       row_number() OVER (PARTITION BY process_instance_id ORDER BY happened_at, source, source_id) AS position,
       happened_at, source, source_id, what, value, user_id
FROM rows
"""


def process_flow_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which step follows which in each process, how often and after how many seconds."""
    return hist.flow_graph(read_table(spark, data_dir, "node_log"))


PROCESS_FLOW_GRAPH_SQL = """
WITH steps AS (
  SELECT process_instance_id, process_id, node_name AS from_node, log_date,
         lead(node_name) OVER w AS to_node, lead(log_date) OVER w AS next_date, lead(id) OVER w AS next_id
  FROM node_log WHERE type = 0
  WINDOW w AS (PARTITION BY process_instance_id ORDER BY log_date, id))
SELECT process_id, from_node, to_node, count(*) AS transitions,
       count(DISTINCT process_instance_id) AS instances,
       avg(epoch_us(next_date) - epoch_us(log_date)) / 1000000 AS mean_seconds
FROM steps WHERE next_id IS NOT NULL GROUP BY ALL
"""


def completion_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known when each task was completed: its variables at that moment."""
    return hist.completion_context(*read_tables(spark, data_dir, "task_event", "task_variable", "variable_log"))


def _known_sql(table: str, key: str, name: str, at: str) -> str:
    return f"""
  (SELECT map_from_entries(list((name, value))) FROM (
     SELECT {name} AS name, arg_max({{'v': value}}, id).v AS value FROM {table} v
     WHERE v.{key} = e.{key} AND v.{at} <= e.log_time GROUP BY {name}))"""


COMPLETION_CONTEXT_SQL = f"""
SELECT e.id AS event_id, e.task_id, e.user_id, e.log_time AS completed_at,
  coalesce({_known_sql('task_variable', 'task_id', 'name', 'modification_date')}, MAP {{}}) AS task_variables,
  coalesce({_known_sql('variable_log', 'process_instance_id', 'variable_id', 'log_date')}, MAP {{}}) AS process_variables
FROM (SELECT DISTINCT * FROM task_event WHERE type = 'COMPLETED') e
"""


def container_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most process instances each container ever had running at once, for sizing the fleet."""
    return hist.peak_load(read_table(spark, data_dir, "process_instance"))


CONTAINER_PEAK_LOAD_SQL = """
WITH steps AS (
  SELECT container_id, start_date AS moment, 1 AS step FROM process_instance WHERE end_date IS NULL OR end_date > start_date
  UNION ALL SELECT container_id, end_date, -1 FROM process_instance WHERE end_date > start_date),
levels AS (
  SELECT container_id, moment, sum(sum(step)) OVER (PARTITION BY container_id ORDER BY moment) AS level
  FROM steps GROUP BY container_id, moment),
peaks AS (SELECT * FROM levels QUALIFY row_number() OVER (PARTITION BY container_id ORDER BY level DESC, moment) = 1)
SELECT p.container_id, coalesce(any_value(level), 0) AS peak_instances, any_value(moment) AS peak_from,
       count(*) FILTER (p.end_date IS NULL) AS still_running
FROM process_instance p LEFT JOIN peaks k ON k.container_id = p.container_id GROUP BY p.container_id
"""
