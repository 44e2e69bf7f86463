"""Importing an export of a workflow server's own database as audit tables.

The export has one row per exported database row: the table it comes from and a
JSON object of its columns, both under the server's names. All tables are routed
in one pass; rows exported again are newer versions of themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taskscope.functions.payloads import read_json
from taskscope.operators.ordering import previous_value
from taskscope.sources.tables import TABLES

# The server's tables, the audit tables they become, and the server's name of each column.
SERVER_TABLES: dict[str, tuple[str, dict[str, str]]] = {
    "Task": ("task", {
        "id": "id", "process_instance_id": "processInstanceId", "work_item_id": "workItemId",
        "description": "description", "status": "status", "actual_owner": "actualOwner_id"}),
    "AuditTaskImpl": ("audit_task", {
        "task_id": "taskId", "due_date": "dueDate", "last_modification_date": "lastModificationDate"}),
    "NodeInstanceLog": ("node_log", {"id": "id", "work_item_id": "workItemId", "sla_due_date": "sla_due_date"}),
    "TaskVariableImpl": ("task_variable", {"id": "id", "task_id": "taskId", "name": "name", "value": "value"}),
    "VariableInstanceLog": ("variable_log", {
        "id": "id", "process_instance_id": "processInstanceId", "process_id": "processId",
        "variable_id": "variableId", "value": "value"}),
    "PeopleAssignments_PotOwners": ("potential_owner", {"task_id": "task_id", "entity_id": "entity_id"}),
    "TaskEvent": ("task_event", {
        "id": "id", "task_id": "taskId", "log_time": "logTime", "type": "type", "user_id": "userId"}),
}
# Tables without an id: each of their records is a row of its own.
WITHOUT_ID = {"PeopleAssignments_PotOwners": "task_id"}


def usable_records(exported: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the export into usable records and the rest with a reason.

    Usable ones have ``export_id``, ``table_name`` and ``row_id``, and their columns as a
    map of text by lower-cased name. Reasons: NULL_RECORD, NOT_AN_OBJECT, UNKNOWN_TABLE, NO_ID.
    """
    table = F.lower("source_table")
    names = [t.lower() for t in SERVER_TABLES]
    id_name = F.lit("id")
    for name, column in WITHOUT_ID.items():
        id_name = F.when(table == name.lower(), column).otherwise(id_name)
    entries = F.transform(F.map_entries(read_json(F.col("record"), "map<string,string>")),
                          lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    rows = exported.select("*", table.alias("table_name"), entries.alias("entries")).withColumn(
        "row_id", _value(F.col("entries"), id_name))
    reason = (F.when(F.col("record").isNull(), "NULL_RECORD").when(F.col("entries").isNull(), "NOT_AN_OBJECT")
              .when(~F.col("table_name").isin(names), "UNKNOWN_TABLE").when(F.col("row_id").isNull(), "NO_ID"))
    judged = rows.withColumn("reason", reason)
    return (judged.where("reason is null").select("export_id", "table_name", "row_id", "entries"),
            judged.where("reason is not null").select(*exported.columns, "reason"))


def _value(entries: Column, name: Column) -> Column:
    """The text of a record's column; of repeated names the last counts."""
    return F.try_element_at(F.filter(entries, lambda e: e["key"] == name), F.lit(-1))["value"]


def _typed(text: Column, kind: T.DataType) -> Column:
    """Column text as its declared type; dates are milliseconds since 1970."""
    if isinstance(kind, T.TimestampType):
        return F.timestamp_millis(text.try_cast("long"))
    return text if isinstance(kind, T.StringType) else text.try_cast(kind)


def import_export(exported: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write the export as audit tables under ``out_dir`` and return them by name.

    ``<out_dir>/<table>.parquet`` has the declared columns of the table, null where the
    export has none; ``<out_dir>/quarantine`` the records that can't be used, with the
    reason. Of the versions of a row the one exported last holds, in whatever order they
    arrive.

    The newest versions are found in one aggregation over all tables and stored by
    table, so the JSON is read once and each audit table reads its own share.
    """
    spark = exported.sparkSession
    usable, unusable = usable_records(exported)
    unusable.write.parquet(f"{out_dir}/quarantine")
    own = F.col("table_name").isin([t.lower() for t in WITHOUT_ID])
    version = F.when(own, F.col("export_id").cast("string")).otherwise(F.col("row_id"))
    newest = usable.groupBy("table_name", version.alias("version")).agg(F.max_by("entries", "export_id").alias("entries"))
    newest.write.partitionBy("table_name").parquet(f"{out_dir}/newest")
    rows = spark.read.schema(newest.schema).parquet(f"{out_dir}/newest")
    return {name: _write_table(spark, rows.where(F.col("table_name") == source.lower()), name, columns, out_dir)
            for source, (name, columns) in SERVER_TABLES.items()}


def _write_table(spark: SparkSession, rows: DataFrame, name: str, columns: dict[str, str], out_dir: str) -> DataFrame:
    schema = TABLES[name].schema
    typed = rows.select(*[
        (_typed(_value(F.col("entries"), F.lit(columns[f.name].lower())), f.dataType) if f.name in columns
         else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema])
    path = f"{out_dir}/{name}.parquet"
    typed.write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def change_log(exported: DataFrame) -> DataFrame:
    """Every change between successive versions of an exported row, one row per column.

    Values are compared as text, exactly; a missing column counts as null. Tables without an
    id have no versions and are left out. A row exported very often is spread over
    partitions, as only its previous version is looked at.
    """
    usable = usable_records(exported)[0].where(~F.col("table_name").isin([t.lower() for t in WITHOUT_ID]))
    versions = previous_value(usable, ["table_name", "row_id"], "export_id", "entries", "before", "follows").where("follows")

    def names(entries: str) -> Column:
        return F.transform(entries, lambda e: e["key"])

    cells = versions.select("export_id", "table_name", F.col("row_id").try_cast("long").alias("row_id"), "before", "entries",
                            F.explode(F.array_union(names("before"), names("entries"))).alias("column_name"))
    values = cells.select("export_id", "table_name", "row_id", "column_name", _value(F.col("before"), F.col("column_name")).alias("old_value"),
                          _value(F.col("entries"), F.col("column_name")).alias("new_value"))
    return values.where(~F.col("old_value").eqNullSafe(F.col("new_value")))
