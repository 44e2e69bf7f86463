"""Declared schemas of the workflow audit tables and their readers.

Every table is read with its explicit schema, so a file whose column types do
not match fails at read time instead of being silently coerced, and the
Parquet scan prunes to the columns a query selects.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# Column types used by the audit tables.
_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "BOOLEAN": T.BooleanType(),
    "TIMESTAMP": T.TimestampType(),
}


def _schema(columns: str) -> T.StructType:
    """A schema from ``"name TYPE, name TYPE, ..."`` with the simple types above
    (built without a running Spark session, so the catalog imports anywhere)."""
    fields = []
    for column in columns.split(","):
        name, type_name = column.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


@dataclass(frozen=True)
class TableSpec:
    """A table: its schema, its key column and the columns that identify copies.

    ``copy_key`` names the columns whose equality makes two rows identical copies
    (one row delivered twice). ``None`` means rows never repeat.
    """

    name: str
    schema: T.StructType
    key: str
    copy_key: tuple[str, ...] | None = None


TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in [
        TableSpec("process_instance", _schema(
            "id BIGINT, process_id STRING, process_version STRING, container_id STRING, "
            "status INT, start_date TIMESTAMP, end_date TIMESTAMP, initiator STRING, "
            "correlation_key STRING, parent_process_instance_id BIGINT, sla_due_date TIMESTAMP"),
            "id"),
        TableSpec("task", _schema(
            "id BIGINT, process_instance_id BIGINT, work_item_id BIGINT, name STRING, "
            "description STRING, status STRING, actual_owner STRING, created_by STRING, "
            "skippable BOOLEAN, container_id STRING, priority INT, created_on TIMESTAMP"),
            "id"),
        TableSpec("audit_task", _schema(
            "task_id BIGINT, process_instance_id BIGINT, status STRING, created_on TIMESTAMP, "
            "due_date TIMESTAMP, last_modification_date TIMESTAMP"),
            "task_id"),
        TableSpec("node_log", _schema(
            "id BIGINT, process_instance_id BIGINT, process_id STRING, node_instance_id STRING, "
            "node_id STRING, node_name STRING, node_type STRING, type INT, log_date TIMESTAMP, "
            "work_item_id BIGINT, sla_due_date TIMESTAMP"),
            "id"),
        TableSpec("task_variable", _schema(
            "id BIGINT, task_id BIGINT, process_instance_id BIGINT, name STRING, value STRING, "
            "type INT, modification_date TIMESTAMP"),
            "id"),
        TableSpec("variable_log", _schema(
            "id BIGINT, process_instance_id BIGINT, process_id STRING, variable_instance_id STRING, "
            "variable_id STRING, value STRING, old_value STRING, log_date TIMESTAMP, "
            "external_id STRING"),
            "id", ("id",)),
        TableSpec("task_event", _schema(
            "id BIGINT, task_id BIGINT, process_instance_id BIGINT, work_item_id BIGINT, "
            "type STRING, log_time TIMESTAMP, user_id STRING, message STRING"),
            "id", ("id",)),
        TableSpec("potential_owner", _schema(
            "task_id BIGINT, entity_id STRING, entity_type STRING"),
            "task_id", ("task_id", "entity_id")),
        TableSpec("skip_request", _schema(
            "request_id BIGINT, task_id BIGINT, container_id STRING, user_id STRING, "
            "requested_at TIMESTAMP"),
            "request_id"),
        TableSpec("item_payload", _schema(
            "id BIGINT, process_instance_id BIGINT, work_item_id BIGINT, name STRING, "
            "payload STRING, received_at TIMESTAMP"),
            "id"),
        TableSpec("host", _schema(
            "private_ip STRING, instance_id STRING, launched_at TIMESTAMP, user_data STRING"),
            "private_ip"),
        TableSpec("server_reply", _schema(
            "reply_id BIGINT, server_id STRING, source STRING, polled_at TIMESTAMP, payload STRING"),
            "reply_id"),
        TableSpec("exported_record", _schema(
            "export_id BIGINT, source_table STRING, record STRING"),
            "export_id"),
    ]
}


def table_path(data_dir: str, name: str) -> str:
    """Location of one table inside a folder that holds one Parquet file per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one audit table with its declared schema."""
    spec = TABLES[name]
    return spark.read.schema(spec.schema).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several audit tables, in the order named."""
    return [read_table(spark, data_dir, n) for n in names]
