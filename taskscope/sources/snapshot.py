"""Validated snapshots of the audit tables.

Each table is read with its declared schema after its file schema is checked
against the declaration, so a column of another type fails the job instead of
being coerced. Rows delivered twice are dropped on the columns that identify a
copy (the event or log id, or the (task, entity) pair of an owner row); tables
whose first column is unique cannot hold copies and are written unchanged, which
saves a full shuffle of the largest tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taskscope.operators.variables import drop_copies
from taskscope.sources.tables import TABLES, read_table, table_path

AUDIT_TABLES = ("process_instance", "task", "audit_task", "node_log", "task_variable",
                "variable_log", "task_event", "potential_owner")


class SchemaMismatch(ValueError):
    """A table file does not have the declared columns and types."""


def check_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Compare a table file's schema with the declared one (names and types)."""
    found = {f.name: f.dataType for f in spark.read.parquet(table_path(data_dir, name)).schema}
    for field in TABLES[name].schema.fields:
        got = found.get(field.name)
        if got is None:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if got != field.dataType and not (
                isinstance(got, T.TimestampNTZType) and isinstance(field.dataType, T.TimestampType)):
            raise SchemaMismatch(f"{name}.{field.name}: declared {field.dataType.simpleString()}, "
                                 f"found {got.simpleString()}")


def without_copies(df: DataFrame, name: str) -> DataFrame:
    """The table with exact repeats of earlier rows dropped."""
    copy_key = TABLES[name].copy_key
    return drop_copies(df, copy_key) if copy_key else df


def snapshot_table(spark: SparkSession, data_dir: str, out_dir: str,
                   name: str) -> tuple[str, int, int, int]:
    """Validate one table, write it without copies under ``out_dir/<name>``, and
    return (name, rows read, rows written, rows with a NULL key).

    Rows are counted on the key column of the files before and after, so repeated or
    failed tasks of the write can't change the counts.
    """
    check_schema(spark, data_dir, name)
    df, out = read_table(spark, data_dir, name), f"{out_dir.rstrip('/')}/{name}"
    read, null_keys = df.agg(F.count(F.lit(1)), F.count_if(F.col(TABLES[name].key).isNull())).first()
    without_copies(df, name).write.parquet(out)
    return name, read, spark.read.parquet(out).count(), null_keys


def snapshot(spark: SparkSession, data_dir: str, out_dir: str,
             names: Sequence[str] = AUDIT_TABLES, parallel: int = 4) -> DataFrame:
    """Write a validated snapshot of each table and report, per table, rows read,
    rows written and rows with a NULL key.

    Tables are independent, so up to ``parallel`` of them are landed at once
    (concurrent Spark jobs share the cluster; small tables no longer wait for
    large ones).
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        report = list(pool.map(lambda n: snapshot_table(spark, data_dir, out_dir, n), names))
    return spark.createDataFrame(
        report, "table_name string, rows_read bigint, rows_written bigint, rows_with_null_key bigint")


# Bucketing column of each table: the key it is joined or grouped on most.
BUCKET_KEYS = {
    "task": "id",
    "audit_task": "task_id",
    "task_variable": "task_id",
    "potential_owner": "task_id",
    "task_event": "task_id",
    "variable_log": "process_instance_id",
    "node_log": "work_item_id",
    "process_instance": "id",
}


def bucketed_snapshot(spark: SparkSession, data_dir: str, database: str, buckets: int,
                      names: Sequence[str] = AUDIT_TABLES) -> list[str]:
    """Save validated, copy-free tables in ``database``, bucketed and sorted by their
    join key with one bucket count.

    Tables bucketed alike on the join key are joined and grouped without a
    shuffle: the task-keyed tables of the inbox meet bucket by bucket. Returns
    the table names written.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    written = []
    for name in names:
        check_schema(spark, data_dir, name)
        key = BUCKET_KEYS[name]
        table = f"{database}.{name}"
        (without_copies(read_table(spark, data_dir, name), name).write
         .bucketBy(buckets, key).sortBy(key).format("parquet").saveAsTable(table))
        written.append(table)
    return written
