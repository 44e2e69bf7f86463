"""Inbox jobs: the task inbox, its parts, filtered, sorted and paged views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskscope.operators import filters as flt
from taskscope.operators import inbox as ib
from taskscope.operators import ordering as od
from taskscope.operators import variables as var
from taskscope.sources.tables import read_table, read_tables

UTC = dt.timezone.utc



def inbox_page_order() -> list:
    """Newest modification first, then task id, then SLA date: the stable inbox order."""
    return [od.sort_key("last_modification_date", False), od.sort_key("task_id"),
            od.sort_key("sla_due_date")]

INBOX_VIEW = "task_inbox"
INBOX_TABLES = ("task", "audit_task", "node_log", "task_variable", "variable_log", "potential_owner")

# The inbox in DuckDB SQL: latest values through a max(id) join, so a newest NULL
# stays NULL, and owners through an ordered string_agg.
TASK_INBOX_SQL = """
WITH tv AS (
  SELECT v.task_id, v.name, v.value FROM task_variable v
  JOIN (SELECT task_id, name, max(id) AS id FROM task_variable GROUP BY task_id, name) m
    ON v.id = m.id
), pv AS (
  SELECT DISTINCT v.process_instance_id, v.variable_id, v.value FROM variable_log v
  JOIN (SELECT process_instance_id, variable_id, max(id) AS id FROM variable_log
        GROUP BY process_instance_id, variable_id) m ON v.id = m.id
), po AS (
  SELECT task_id, string_agg(entity_id, ', ' ORDER BY entity_id) AS potential_owners
  FROM potential_owner GROUP BY task_id
)
SELECT t.id AS task_id, t.description,
       tt.value AS task_type, rq.value AS request_id, fa.value AS facility_id,
       pa.value AS party_id, st.value AS stage, ov.value AS overview, ct.value AS counter,
       n.sla_due_date, a.due_date, a.last_modification_date, t.status, t.actual_owner,
       po.potential_owners
FROM task t
JOIN audit_task a ON a.task_id = t.id
JOIN node_log n ON n.work_item_id = t.work_item_id
LEFT JOIN tv tt ON tt.task_id = t.id AND tt.name = 'taskType'
LEFT JOIN tv rq ON rq.task_id = t.id AND rq.name = 'requestId'
LEFT JOIN tv fa ON fa.task_id = t.id AND fa.name = 'facilityId'
LEFT JOIN tv pa ON pa.task_id = t.id AND pa.name = 'partyId'
LEFT JOIN tv ov ON ov.task_id = t.id AND ov.name = 'overview'
LEFT JOIN pv st ON st.process_instance_id = t.process_instance_id AND st.variable_id = 'stage'
LEFT JOIN pv ct ON ct.process_instance_id = t.process_instance_id AND ct.variable_id = 'count'
LEFT JOIN po ON po.task_id = t.id
"""


def inbox_sql_where(condition: str) -> str:
    """The inbox SQL with a WHERE condition over its 15 columns."""
    return f"SELECT * FROM ({TASK_INBOX_SQL}) inbox WHERE {condition}"


def load_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inbox from the six audit tables in ``data_dir``."""
    return ib.task_inbox(*read_tables(spark, data_dir, *INBOX_TABLES))


def task_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15-column inbox, also exposed as the temporary view ``task_inbox``."""
    inbox = load_inbox(spark, data_dir)
    inbox.createOrReplaceTempView(INBOX_VIEW)
    return spark.table(INBOX_VIEW)


# The client's sample request: request 1, facility 2 or party 3, newest first, page 0 of 10.
SAMPLE_INBOX_SPEC = {
    "order-by": "lastModificationDate",
    "order-asc": False,
    "query-params": [flt.group(
        "OR",
        flt.in_list("requestId", ["1"]),
        flt.in_list("facilityId", ["2"]),
        flt.in_list("partyId", ["3"]),
    )],
}


def task_inbox_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample inbox request: first page of ten matching rows, newest first."""
    tables = {n: read_table(spark, data_dir, n) for n in INBOX_TABLES}
    return ib.inbox_page(tables, SAMPLE_INBOX_SPEC, inbox_page_order(), 0, 10)


TASK_INBOX_PAGE_SQL = inbox_sql_where(
    "request_id = '1' OR facility_id = '2' OR party_id = '3'"
) + " ORDER BY last_modification_date DESC, task_id ASC, sla_due_date ASC NULLS LAST LIMIT 10"


def task_with_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks with their audit due date and last modification date."""
    task, audit = read_tables(spark, data_dir, "task", "audit_task")
    return ib.with_audit(task, audit).select(
        F.col("id").alias("task_id"), "process_instance_id", "work_item_id", "status",
        "due_date", "last_modification_date")


TASK_WITH_AUDIT_SQL = """
SELECT t.id AS task_id, t.process_instance_id, t.work_item_id, t.status, a.due_date,
       a.last_modification_date
FROM task t JOIN audit_task a ON a.task_id = t.id
"""


def task_with_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (task, node-log row) pair of the task's work item, with the SLA date."""
    task, node_log = read_tables(spark, data_dir, "task", "node_log")
    return ib.with_sla(task, node_log).select(
        F.col("id").alias("task_id"), "node_log_id", "node_type",
        F.col("node_log_type").alias("type"), "sla_due_date")


TASK_WITH_SLA_SQL = """
SELECT t.id AS task_id, n.id AS node_log_id, n.node_type, n.type, n.sla_due_date
FROM task t JOIN node_log n ON n.work_item_id = t.work_item_id
"""


def task_with_latest_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per task with the SLA date of its newest node-log row."""
    task, node_log = read_tables(spark, data_dir, "task", "node_log")
    return ib.latest_sla(task, node_log).select(
        F.col("id").alias("task_id"), "node_log_id", "sla_due_date")


TASK_WITH_LATEST_SLA_SQL = """
SELECT t.id AS task_id, n.id AS node_log_id, n.sla_due_date
FROM task t
JOIN (SELECT work_item_id, max(id) AS id FROM node_log WHERE work_item_id IS NOT NULL
      GROUP BY work_item_id) m ON m.work_item_id = t.work_item_id
JOIN node_log n ON n.id = m.id
"""


def task_with_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every task with the latest values of its five inbox task variables."""
    task, tv = read_tables(spark, data_dir, "task", "task_variable")
    joined = ib.with_task_variables(task.select("id"), tv)
    return joined.select(F.col("id").alias("task_id"),
                         *var.INBOX_TASK_VARIABLES.values())


def _latest_sql(table: str, key: str, name_col: str) -> str:
    return f"""
SELECT DISTINCT v.{key}, v.{name_col}, v.value, v.id AS latest_id FROM {table} v
JOIN (SELECT {key}, {name_col}, max(id) AS id FROM {table} GROUP BY {key}, {name_col}) m
  ON v.id = m.id"""


TASK_WITH_VARIABLES_SQL = f"""
WITH tv AS ({_latest_sql('task_variable', 'task_id', 'name')})
SELECT t.id AS task_id,
  (SELECT value FROM tv WHERE tv.task_id = t.id AND tv.name = 'taskType') AS task_type,
  (SELECT value FROM tv WHERE tv.task_id = t.id AND tv.name = 'requestId') AS request_id,
  (SELECT value FROM tv WHERE tv.task_id = t.id AND tv.name = 'facilityId') AS facility_id,
  (SELECT value FROM tv WHERE tv.task_id = t.id AND tv.name = 'partyId') AS party_id,
  (SELECT value FROM tv WHERE tv.task_id = t.id AND tv.name = 'overview') AS overview
FROM task t
"""


def task_with_process_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every task with its own process instance's latest stage and count values."""
    task, vl = read_tables(spark, data_dir, "task", "variable_log")
    joined = ib.with_process_variables(task.select("id", "process_instance_id"), vl)
    return joined.select(F.col("id").alias("task_id"), "process_instance_id", "stage", "counter")


TASK_WITH_PROCESS_VARIABLES_SQL = f"""
WITH pv AS ({_latest_sql('variable_log', 'process_instance_id', 'variable_id')})
SELECT t.id AS task_id, t.process_instance_id,
  (SELECT value FROM pv WHERE pv.process_instance_id = t.process_instance_id
     AND pv.variable_id = 'stage') AS stage,
  (SELECT value FROM pv WHERE pv.process_instance_id = t.process_instance_id
     AND pv.variable_id = 'count') AS counter
FROM task t
"""


def potential_owners_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each task's potential owners as one sorted text, with their number."""
    task, po = read_tables(spark, data_dir, "task", "potential_owner")
    listed = ib.owners(po).withColumnRenamed("task_id", "id")
    return (task.select("id").join(listed, "id", "left")
            .select(F.col("id").alias("task_id"), "potential_owners",
                    F.coalesce("owner_count", F.lit(0)).alias("owner_count")))


POTENTIAL_OWNERS_LIST_SQL = """
SELECT t.id AS task_id,
       string_agg(p.entity_id, ', ' ORDER BY p.entity_id) AS potential_owners,
       count(p.entity_id) AS owner_count
FROM task t LEFT JOIN potential_owner p ON p.task_id = t.id
GROUP BY t.id
"""


def task_variables_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbox task variables as columns, one row per task that has any variable."""
    return var.task_variables_wide(read_table(spark, data_dir, "task_variable"))


TASK_VARIABLES_WIDE_SQL = f"""
WITH tv AS ({_latest_sql('task_variable', 'task_id', 'name')})
SELECT task_id,
  max(value) FILTER (WHERE name = 'taskType') AS task_type,
  max(value) FILTER (WHERE name = 'requestId') AS request_id,
  max(value) FILTER (WHERE name = 'facilityId') AS facility_id,
  max(value) FILTER (WHERE name = 'partyId') AS party_id,
  max(value) FILTER (WHERE name = 'overview') AS overview,
  count(DISTINCT name) AS variable_count
FROM tv GROUP BY task_id
"""


def process_variables_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process variables as columns, one row per process instance in the log."""
    return var.process_variables_wide(read_table(spark, data_dir, "variable_log"))


PROCESS_VARIABLES_WIDE_SQL = f"""
WITH pv AS ({_latest_sql('variable_log', 'process_instance_id', 'variable_id')})
SELECT process_instance_id,
  max(value) FILTER (WHERE variable_id = 'stage') AS stage,
  max(value) FILTER (WHERE variable_id = 'count') AS counter,
  max(value) FILTER (WHERE variable_id = 'requestId') AS request_id,
  max(value) FILTER (WHERE variable_id = 'decision') AS decision,
  max(value) FILTER (WHERE variable_id = 'amount') AS amount,
  max(value) FILTER (WHERE variable_id = 'customerSegment') AS customer_segment
FROM pv GROUP BY process_instance_id
"""
