"""Latest-value jobs over the task variable table and the process variable log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskscope.operators import ordering as od
from taskscope.operators import variables as var
from taskscope.session import work_dir
from taskscope.sources.tables import TABLES, read_table

UTC = dt.timezone.utc


def latest_task_variable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest value of every task variable per task and exact name."""
    tv = read_table(spark, data_dir, "task_variable").select("task_id", "name", "value", "id")
    return var.latest_value(tv, ["task_id", "name"])


LATEST_TASK_VARIABLE_SQL = """
SELECT v.task_id, v.name, v.value, v.id AS latest_id FROM task_variable v
JOIN (SELECT task_id, name, max(id) AS id FROM task_variable GROUP BY task_id, name) m
  ON v.id = m.id
"""


def latest_process_variable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest value of every process variable per process instance."""
    vl = read_table(spark, data_dir, "variable_log").select(
        "process_instance_id", "variable_id", "value", "id")
    return var.latest_value(vl, ["process_instance_id", "variable_id"])


LATEST_PROCESS_VARIABLE_SQL = """
SELECT DISTINCT v.process_instance_id, v.variable_id, v.value, v.id AS latest_id
FROM variable_log v
JOIN (SELECT process_instance_id, variable_id, max(id) AS id FROM variable_log
      GROUP BY process_instance_id, variable_id) m ON v.id = m.id
"""

LATEST_ROW_COLUMNS = ["process_instance_id", "process_id", "id", "variable_id", "value"]


def latest_process_variable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole newest variable-log row per variable and process instance."""
    vl = read_table(spark, data_dir, "variable_log").select(*LATEST_ROW_COLUMNS)
    return var.latest_rows(vl, ["variable_id", "process_instance_id"])


# Rows with no newer row of the same variable and instance; copies count once.
LATEST_PROCESS_VARIABLE_ROWS_SQL = """
SELECT DISTINCT process_instance_id, process_id, id, variable_id, value FROM (
  SELECT *, rank() OVER (PARTITION BY process_instance_id, variable_id ORDER BY id DESC NULLS LAST) AS age
  FROM variable_log) v
WHERE age = 1 AND id IS NOT NULL
"""


def latest_process_variable_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest variable rows of instances above 9, highest instance first, ten rows."""
    rows = latest_process_variable_rows(spark, data_dir).where(F.col("process_instance_id") > 9)
    keys = [od.sort_key("process_instance_id", False), od.sort_key("variable_id")]
    return od.page(rows, keys, 0, 10)


LATEST_PROCESS_VARIABLE_PAGE_SQL = f"""
SELECT * FROM ({LATEST_PROCESS_VARIABLE_ROWS_SQL}) r WHERE process_instance_id > 9
ORDER BY process_instance_id DESC, variable_id ASC LIMIT 10
"""


def dedupe_variable_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the variable log with copies of twice-delivered rows dropped; return it."""
    vl = read_table(spark, data_dir, "variable_log")
    out = out_dir or work_dir(spark, "dedupe_variable_log")
    var.drop_copies(vl, TABLES["variable_log"].copy_key).write.parquet(out)
    return spark.read.schema(TABLES["variable_log"].schema).parquet(out)


DEDUPE_VARIABLE_LOG_SQL = "SELECT DISTINCT * FROM variable_log"


def process_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of process instances per definition and current stage."""
    pi = read_table(spark, data_dir, "process_instance").select("id", "process_id")
    vl = read_table(spark, data_dir, "variable_log")
    stages = var.variables_wide(
        var.only_names(vl.select("process_instance_id", "variable_id", "value", "id"),
                       ["stage"], name_col="variable_id"),
        "process_instance_id", {"stage": "stage"}, name_col="variable_id")
    return (pi.join(stages.withColumnRenamed("process_instance_id", "id"), "id", "left")
            .groupBy("process_id", "stage").agg(F.count(F.lit(1)).alias("instances")))


PROCESS_STAGE_COUNTS_SQL = """
WITH st AS (
  SELECT DISTINCT v.process_instance_id, v.value FROM variable_log v
  JOIN (SELECT process_instance_id, max(id) AS id FROM variable_log
        WHERE variable_id = 'stage' GROUP BY process_instance_id) m ON v.id = m.id
)
SELECT p.process_id, st.value AS stage, count(*) AS instances
FROM process_instance p LEFT JOIN st ON st.process_instance_id = p.id
GROUP BY p.process_id, st.value
"""

MERGE_CUTOFF = dt.datetime(2026, 7, 1, tzinfo=UTC)


def merge_latest_task_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest task variables of the first half-year, upsert the rest, read back.

    Batch one (modification before 2026-07-01) builds the stored table; batch
    two is merged with it by (task_id, name) into the next one; the newest id wins
    whichever batch it came in.
    """
    tv = read_table(spark, data_dir, "task_variable").select(
        "task_id", "name", "value", "id", "modification_date")
    first = tv.where(F.col("modification_date") < F.lit(MERGE_CUTOFF))
    second = tv.where(~(F.col("modification_date") < F.lit(MERGE_CUTOFF)))
    out, keys = work_dir(spark, "merge_latest_task_variables"), ["task_id", "name"]
    var.latest_value(first, keys).write.parquet(f"{out}/first")
    stored = spark.read.parquet(f"{out}/first").withColumnRenamed("latest_id", "id")
    var.latest_value(stored.unionByName(second.drop("modification_date")), keys).write.parquet(f"{out}/merged")
    return spark.read.parquet(f"{out}/merged")


MERGE_LATEST_TASK_VARIABLES_SQL = LATEST_TASK_VARIABLE_SQL
