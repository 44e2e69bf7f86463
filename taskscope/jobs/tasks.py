"""Task and process jobs: bulk task lookup, skip judgement, open work and SLAs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from taskscope.operators import tasks as tk
from taskscope.operators.requests import request_overview as overview
from taskscope.session import work_dir
from taskscope.sources.tables import read_table, read_tables

UTC = dt.timezone.utc
OVERDUE_AS_OF = dt.datetime(2026, 10, 1, tzinfo=UTC)
# Statuses in which a task still waits for someone and can be overdue.
OVERDUE_STATUSES = ("Ready", "Reserved", "InProgress", "Suspended")


def task_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the task of every skip request: found flag, properties, owners, variables."""
    requests, task, tv, po = read_tables(spark, data_dir, "skip_request", "task",
                                         "task_variable", "potential_owner")
    return tk.task_details(requests, task, tv, po)


def skip_tasks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Judge every skip request; write the next task snapshot; return the outcomes."""
    requests, task, po = read_tables(spark, data_dir, "skip_request", "task", "potential_owner")
    outcomes = tk.skip_outcomes(requests, task, po)
    out = out_dir or work_dir(spark, "skip_tasks")
    outcomes.write.parquet(f"{out}/outcomes")
    stored = spark.read.parquet(f"{out}/outcomes")
    tk.after_skips(task, stored).write.parquet(f"{out}/task_snapshot")
    return stored


SKIP_TASKS_SQL = """
WITH base AS (
  SELECT r.request_id, r.task_id,
    CASE
      WHEN t.id IS NULL OR (r.container_id IS NOT NULL AND r.container_id <> t.container_id)
        THEN 'NOT_FOUND'
      WHEN NOT (coalesce(r.user_id = t.actual_owner, false) OR EXISTS (
             SELECT 1 FROM potential_owner p WHERE p.task_id = r.task_id AND p.entity_id = r.user_id))
        THEN 'DENIED'
      WHEN NOT t.skippable THEN 'NOT_SKIPPABLE'
      WHEN t.status <> 'Ready' THEN 'INVALID_STATE'
    END AS early
  FROM skip_request r LEFT JOIN task t ON t.id = r.task_id
)
SELECT request_id, task_id,
  coalesce(early, CASE WHEN request_id = min(request_id) FILTER (WHERE early IS NULL)
                            OVER (PARTITION BY task_id)
                       THEN 'SKIPPED' ELSE 'INVALID_STATE' END) AS outcome
FROM base
"""


def active_process_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active process instances by container, with their open tasks."""
    pi, task = read_tables(spark, data_dir, "process_instance", "task")
    return tk.active_instances(pi, task)


ACTIVE_PROCESS_INSTANCES_SQL = """
SELECT p.container_id, p.id AS process_instance_id, p.process_id, p.start_date,
       count(t.id) AS open_tasks,
       coalesce(list(t.id ORDER BY t.id) FILTER (WHERE t.id IS NOT NULL), []) AS open_task_ids
FROM process_instance p
LEFT JOIN task t ON t.process_instance_id = p.id
  AND t.status IN ('Created', 'Ready', 'Reserved', 'InProgress', 'Suspended')
WHERE p.status = 1
GROUP BY p.container_id, p.id, p.process_id, p.start_date
"""


def owner_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct open tasks per potential owner."""
    task, po = read_tables(spark, data_dir, "task", "potential_owner")
    return tk.owner_workload(task, po)


OWNER_WORKLOAD_SQL = """
SELECT p.entity_id, min(p.entity_type) AS entity_type, count(DISTINCT p.task_id) AS open_tasks
FROM potential_owner p JOIN task t ON t.id = p.task_id
WHERE t.status IN ('Ready', 'Reserved', 'InProgress')
GROUP BY p.entity_id
"""


def overdue_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open tasks past their due date on 2026-10-01T00:00:00Z."""
    task, audit = read_tables(spark, data_dir, "task", "audit_task")
    return tk.overdue(task, audit, OVERDUE_AS_OF, OVERDUE_STATUSES)


OVERDUE_TASKS_SQL = """
SELECT t.id AS task_id, t.status, t.actual_owner, a.due_date,
  CAST(floor((epoch_us(TIMESTAMPTZ '2026-10-01 00:00:00+00') - epoch_us(a.due_date))
             / 86400000000.0) AS INTEGER) AS days_overdue
FROM task t JOIN audit_task a ON a.task_id = t.id
WHERE t.status IN ('Ready', 'Reserved', 'InProgress', 'Suspended')
  AND a.due_date < TIMESTAMPTZ '2026-10-01 00:00:00+00'
"""


def task_status_counts_by_container(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tasks per container and status."""
    return tk.status_counts(read_table(spark, data_dir, "task"))


TASK_STATUS_COUNTS_BY_CONTAINER_SQL = """
SELECT container_id, status, count(*) AS tasks FROM task GROUP BY container_id, status
"""


def node_sla_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human-task node instances left after their SLA due date."""
    return tk.sla_breaches(read_table(spark, data_dir, "node_log"))


NODE_SLA_BREACHES_SQL = """
SELECT id AS node_log_id, process_instance_id, work_item_id, sla_due_date, log_date,
  CAST(floor((epoch_us(log_date) - epoch_us(sla_due_date)) / 1000000.0) AS BIGINT) AS late_seconds
FROM node_log
WHERE type = 1 AND work_item_id IS NOT NULL AND sla_due_date IS NOT NULL
  AND log_date > sla_due_date
"""

TASK_DETAILS_SQL = """
WITH tv AS (
  SELECT v.task_id, v.name, v.value FROM task_variable v
  JOIN (SELECT task_id, name, max(id) AS id FROM task_variable GROUP BY task_id, name) m
    ON v.id = m.id
), vm AS (
  SELECT task_id, map_from_entries(list(struct_pack(k := name, v := value))) AS variables
  FROM tv GROUP BY task_id
), po AS (
  SELECT task_id, list(entity_id ORDER BY entity_id) AS potential_owners
  FROM potential_owner GROUP BY task_id
), m AS (
  SELECT r.request_id, r.task_id, t.status, t.skippable, t.actual_owner,
    (t.id IS NOT NULL AND (r.container_id IS NULL OR r.container_id = t.container_id)) AS found
  FROM skip_request r LEFT JOIN task t ON t.id = r.task_id
)
SELECT m.request_id, m.task_id, m.found,
  CASE WHEN found THEN status END AS status,
  CASE WHEN found THEN skippable END AS skippable,
  CASE WHEN found THEN actual_owner END AS actual_owner,
  CASE WHEN found THEN coalesce(po.potential_owners, []) END AS potential_owners,
  CASE WHEN found THEN coalesce(vm.variables, MAP {}) END AS variables
FROM m LEFT JOIN vm ON vm.task_id = m.task_id LEFT JOIN po ON po.task_id = m.task_id
"""


def process_duration_by_definition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and longest duration of completed process instances per definition."""
    return tk.process_durations(read_table(spark, data_dir, "process_instance"))


PROCESS_DURATION_BY_DEFINITION_SQL = """
SELECT process_id, process_version, count(*) AS instances,
       round(avg((epoch_us(end_date) - epoch_us(start_date)) / 1e6), 3) AS avg_seconds,
       max((epoch_us(end_date) - epoch_us(start_date)) / 1e6) AS max_seconds
FROM process_instance WHERE status = 2 AND end_date IS NOT NULL
GROUP BY process_id, process_version
"""


def sla_compliance_by_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of node instances left after their SLA date, per definition and node."""
    return tk.sla_compliance(read_table(spark, data_dir, "node_log"))


SLA_COMPLIANCE_BY_NODE_SQL = """
SELECT process_id, node_name, count(*) AS left_with_sla,
       sum(CASE WHEN log_date > sla_due_date THEN 1 ELSE 0 END) AS breached,
       sum(CASE WHEN log_date > sla_due_date THEN 1 ELSE 0 END) / count(*) AS breach_ratio
FROM node_log WHERE type = 1 AND sla_due_date IS NOT NULL
GROUP BY process_id, node_name
"""

STALE_AS_OF = dt.datetime(2026, 12, 31, tzinfo=UTC)
STALE_IDLE_DAYS = 30


def stale_claimed_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reserved or in-progress tasks idle for 30 days or more on 2026-12-31."""
    task, events = read_tables(spark, data_dir, "task", "task_event")
    return tk.stale_claimed(task, events, STALE_AS_OF, STALE_IDLE_DAYS)


STALE_CLAIMED_TASKS_SQL = """
SELECT * FROM (
  SELECT t.id AS task_id, t.status, t.actual_owner,
         coalesce(max(e.log_time), t.created_on) AS last_activity,
         CAST(floor((epoch_us(TIMESTAMPTZ '2026-12-31 00:00:00+00')
                     - epoch_us(coalesce(max(e.log_time), t.created_on))) / 86400000000.0)
              AS INTEGER) AS idle_days
  FROM task t LEFT JOIN task_event e ON e.task_id = t.id
  WHERE t.status IN ('Reserved', 'InProgress')
  GROUP BY t.id, t.status, t.actual_owner, t.created_on)
WHERE idle_days >= 30
"""

SLA_AT_RISK_AS_OF = dt.datetime(2026, 5, 1, tzinfo=UTC)
SLA_AT_RISK_HOURS = 336


def sla_at_risk_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open tasks whose SLA falls due in the two weeks after 2026-05-01T00:00:00Z."""
    task, node_log = read_tables(spark, data_dir, "task", "node_log")
    return tk.sla_at_risk(task, node_log, SLA_AT_RISK_AS_OF, SLA_AT_RISK_HOURS)


SLA_AT_RISK_TASKS_SQL = """
SELECT t.id AS task_id, t.status, t.actual_owner, n.sla_due_date,
  CAST(floor((epoch_us(n.sla_due_date) - epoch_us(TIMESTAMPTZ '2026-05-01 00:00:00+00'))
             / 3600000000.0) AS INTEGER) AS hours_left
FROM task t
JOIN (SELECT work_item_id, max(id) AS id FROM node_log WHERE work_item_id IS NOT NULL
      GROUP BY work_item_id) m ON m.work_item_id = t.work_item_id
JOIN node_log n ON n.id = m.id
WHERE t.status IN ('Ready', 'Reserved', 'InProgress')
  AND n.sla_due_date >= TIMESTAMPTZ '2026-05-01 00:00:00+00'
  AND n.sla_due_date < TIMESTAMPTZ '2026-05-15 00:00:00+00'
"""


def request_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each business request stands: open tasks, who holds them, what is due next."""
    return overview(*read_tables(spark, data_dir, "task", "task_variable", "audit_task", "task_event"))


REQUEST_OVERVIEW_SQL = """
WITH named AS (
  SELECT task_id, value AS request_id FROM task_variable WHERE name = 'requestId'
  QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY id DESC) = 1),
rows AS (
  SELECT n.request_id, t.*, t.status IN ('Created', 'Ready', 'Reserved', 'InProgress', 'Suspended') AS is_open,
         (SELECT min(due_date) FROM audit_task a WHERE a.task_id = t.id) AS due,
         (SELECT max(log_time) FROM task_event e WHERE e.task_id = t.id) AS seen
  FROM task t JOIN named n ON n.task_id = t.id WHERE n.request_id IS NOT NULL)
SELECT request_id, count(*) AS tasks, count(*) FILTER (is_open) AS open_tasks,
       count(DISTINCT process_instance_id) AS process_instances,
       coalesce(list_sort(list(DISTINCT actual_owner) FILTER (is_open AND actual_owner IS NOT NULL)), []) AS holders,
       min(due) FILTER (is_open) AS next_due_date, max(seen) AS last_event_at
FROM rows GROUP BY request_id
"""
