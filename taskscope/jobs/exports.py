"""Jobs over an export of a workflow server's own database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskscope.jobs.inbox import TASK_INBOX_SQL
from taskscope.operators.inbox import task_inbox
from taskscope.session import work_dir
from taskscope.sources.server_export import change_log, import_export
from taskscope.sources.tables import read_table


def import_database_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land a database export as audit tables, quarantine the rest; returns the inbox over them."""
    tables = import_export(read_table(spark, data_dir, "exported_record"), out_dir or work_dir(spark, "database_export"))
    return task_inbox(*[tables[name] for name in (
        "task", "audit_task", "node_log", "task_variable", "variable_log", "potential_owner")])


def _imported(table: str, columns: dict[str, str], versions: bool = True) -> str:
    """The newest versions of one exported table; names are in camel case or upper case."""
    fields = ", ".join(f"CAST({sql.replace('?', _text(name))} AS {kind}) AS {column}"
                       for column, (name, kind, sql) in columns.items())
    newest = f"QUALIFY row_number() OVER (PARTITION BY {_text('id')} ORDER BY export_id DESC) = 1" if versions else ""
    key = _text("id" if versions else "task_id")
    return f"""SELECT {fields} FROM (
    SELECT export_id, CAST(record AS JSON) AS r FROM exported_record
    WHERE lower(source_table) = lower('{table}') AND json_valid(record)) e
  WHERE json_type(r) = 'OBJECT' AND {key} IS NOT NULL {newest}"""


def _text(name: str) -> str:
    return f"coalesce(r->>'$.{name}', r->>'$.{name.upper()}')"


def _long(name: str) -> tuple[str, str, str]:
    return name, "BIGINT", "?"


def _string(name: str) -> tuple[str, str, str]:
    return name, "VARCHAR", "?"


def _date(name: str) -> tuple[str, str, str]:
    return name, "TIMESTAMPTZ", "epoch_ms(CAST(? AS BIGINT))"


IMPORT_DATABASE_EXPORT_SQL = f"""
WITH task AS ({_imported("Task", {
    "id": _long("id"), "process_instance_id": _long("processInstanceId"), "work_item_id": _long("workItemId"),
    "description": _string("description"), "status": _string("status"), "actual_owner": _string("actualOwner_id")})}),
audit_task AS ({_imported("AuditTaskImpl", {
    "task_id": _long("taskId"), "due_date": _date("dueDate"), "last_modification_date": _date("lastModificationDate")})}),
node_log AS ({_imported("NodeInstanceLog", {"work_item_id": _long("workItemId"), "sla_due_date": _date("sla_due_date")})}),
task_variable AS ({_imported("TaskVariableImpl", {
    "id": _long("id"), "task_id": _long("taskId"), "name": _string("name"), "value": _string("value")})}),
variable_log AS ({_imported("VariableInstanceLog", {
    "id": _long("id"), "process_instance_id": _long("processInstanceId"), "variable_id": _string("variableId"),
    "value": _string("value")})}),
potential_owner AS ({_imported("PeopleAssignments_PotOwners", {
    "task_id": _long("task_id"), "entity_id": _string("entity_id")}, versions=False)})
SELECT * FROM ({TASK_INBOX_SQL}) inbox
"""


def export_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed in the exported database: which column of which row, from what to what."""
    return change_log(read_table(spark, data_dir, "exported_record"))


EXPORT_CHANGE_LOG_SQL = f"""
WITH versions AS (
  SELECT export_id, lower(source_table) AS table_name, {_text("id")} AS row_id, r
  FROM (SELECT export_id, source_table, CAST(record AS JSON) AS r FROM exported_record WHERE json_valid(record)) e
  WHERE json_type(r) = 'OBJECT' AND {_text("id")} IS NOT NULL AND lower(source_table) IN (
    'task', 'audittaskimpl', 'nodeinstancelog', 'taskvariableimpl', 'variableinstancelog', 'taskevent')),
pairs AS (
  SELECT *, lag(r) OVER (PARTITION BY table_name, row_id ORDER BY export_id) AS before FROM versions),
cells AS (
  SELECT export_id, table_name, row_id, lower(name) AS column_name, before ->> ('$."' || name || '"') AS old_value, NULL AS new_value
  FROM (SELECT *, unnest(json_keys(before)) AS name FROM pairs WHERE before IS NOT NULL)
  UNION ALL
  SELECT export_id, table_name, row_id, lower(name), NULL, r ->> ('$."' || name || '"')
  FROM (SELECT *, unnest(json_keys(r)) AS name FROM pairs WHERE before IS NOT NULL))
SELECT export_id, table_name, CAST(row_id AS BIGINT) AS row_id, column_name, max(old_value) AS old_value, max(new_value) AS new_value
FROM cells GROUP BY export_id, table_name, row_id, column_name HAVING max(old_value) IS DISTINCT FROM max(new_value)
"""
