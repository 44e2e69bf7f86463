"""Jobs that keep the audit tables in order: archiving finished cases, finding disagreements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from taskscope.operators import cases
from taskscope.operators.reconciliation import audit_problems
from taskscope.session import work_dir
from taskscope.sources.masking import mask_tables
from taskscope.sources.snapshot import AUDIT_TABLES
from taskscope.sources.tables import read_table, read_tables

ARCHIVE_BEFORE = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def archive_ended_cases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Move cases that ended before July 2026 into an archive; returns what each one holds."""
    tables = {name: read_table(spark, data_dir, name) for name in AUDIT_TABLES}
    return cases.archive_cases(tables, ARCHIVE_BEFORE, out_dir or work_dir(spark, "archive_ended_cases"))


ARCHIVE_ENDED_CASES_SQL = """
WITH RECURSIVE links AS (
  SELECT p.id AS a, q.id AS b FROM process_instance p JOIN process_instance q ON q.id = p.parent_process_instance_id
), near AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach AS (
  SELECT id, id AS other FROM process_instance
  UNION SELECT r.id, n.b FROM reach r JOIN near n ON n.a = r.other
), cases AS (SELECT id, min(other) AS case_id FROM reach GROUP BY id),
ended AS (
  SELECT c.case_id, count(*) AS instances, max(p.end_date) AS ended_at
  FROM cases c JOIN process_instance p ON p.id = c.id GROUP BY c.case_id
  HAVING bool_and(coalesce(p.status IN (2, 3) AND p.end_date < TIMESTAMPTZ '2026-07-01 00:00:00+00', false))
), logs AS (
  SELECT 1 AS log, id, process_instance_id AS pi FROM node_log
  UNION SELECT 2, id, process_instance_id FROM task_variable
  UNION SELECT 3, id, process_instance_id FROM variable_log
  UNION SELECT 4, id, process_instance_id FROM task_event)
SELECT e.case_id, e.instances,
  (SELECT count(*) FROM task t JOIN cases c ON c.id = t.process_instance_id WHERE c.case_id = e.case_id) AS tasks,
  (SELECT count(*) FROM logs l JOIN cases c ON c.id = l.pi WHERE c.case_id = e.case_id) AS log_rows,
  e.ended_at
FROM ended e
"""


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks that the inbox loses or shows wrongly, with what is wrong."""
    return audit_problems(*read_tables(spark, data_dir, "task", "audit_task", "node_log", "process_instance"))


AUDIT_RECONCILIATION_SQL = """
SELECT id AS task_id, 'NO_AUDIT' AS problem, process_instance_id FROM task
WHERE id NOT IN (SELECT task_id FROM audit_task)
UNION ALL
SELECT id, 'NO_NODE', process_instance_id FROM task
WHERE work_item_id NOT IN (SELECT work_item_id FROM node_log WHERE work_item_id IS NOT NULL)
UNION ALL
SELECT t.id, 'STATUS_DIFFERS', t.process_instance_id FROM task t JOIN audit_task a ON a.task_id = t.id
WHERE a.status <> t.status
UNION ALL
SELECT id, 'NO_INSTANCE', process_instance_id FROM task
WHERE process_instance_id NOT IN (SELECT id FROM process_instance)
UNION ALL
SELECT t.id, 'INSTANCE_ENDED', t.process_instance_id FROM task t
JOIN process_instance p ON p.id = t.process_instance_id AND p.status IN (2, 3)
WHERE t.status IN ('Created', 'Ready', 'Reserved', 'InProgress', 'Suspended')
UNION ALL
SELECT task_id, 'NO_TASK', process_instance_id FROM audit_task WHERE task_id NOT IN (SELECT id FROM task)
"""


def mask_audit_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a copy of the audit tables that testers may use; returns the directory of aliases."""
    tables = {name: read_table(spark, data_dir, name) for name in AUDIT_TABLES}
    return mask_tables(tables, out_dir or work_dir(spark, "mask_audit_tables"))
