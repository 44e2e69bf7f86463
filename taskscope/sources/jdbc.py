"""Parallel reads of the audit tables from the workflow server's relational database.

The server keeps its audit tables in PostgreSQL, MySQL, SQL Server or H2. A
table is read in ``num_partitions`` ranges of a numeric key (one query per
range, run by as many tasks in parallel), filters and column selections are
pushed into each range's query, and the result is landed as Parquet so the
other jobs read a consistent snapshot instead of hitting the database.

Tables read one after another are not one transactional snapshot; land them
from a replica or in a quiet window when cross-table consistency matters.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskscope.sources.tables import TABLES

# Column names of the audit tables in the server's database, by our table name:
# the key column used to split reads into ranges, and the source table name.
SOURCE_TABLES = {
    "task": ("Task", "id"),
    "audit_task": ("AuditTaskImpl", "taskId"),
    "node_log": ("NodeInstanceLog", "id"),
    "task_variable": ("TaskVariableImpl", "id"),
    "variable_log": ("VariableInstanceLog", "id"),
    "potential_owner": ("PeopleAssignments_PotOwners", "task_id"),
    "task_event": ("TaskEvent", "id"),
    "process_instance": ("ProcessInstanceLog", "processInstanceId"),
}

# JDBC driver classes of the supported databases, by URL prefix.
DRIVERS = {
    "jdbc:postgresql:": "org.postgresql.Driver",
    "jdbc:mysql:": "com.mysql.cj.jdbc.Driver",
    "jdbc:sqlserver:": "com.microsoft.sqlserver.jdbc.SQLServerDriver",
    "jdbc:h2:": "org.h2.Driver",
}


@dataclass(frozen=True)
class RangeRead:
    """How one table is read: its source, key column, key bounds and range count."""

    table: str
    column: str
    lower: int
    upper: int
    partitions: int


def driver_for(url: str) -> str | None:
    """The driver class for a JDBC URL, if it is one of the supported databases."""
    return next((cls for prefix, cls in DRIVERS.items() if url.startswith(prefix)), None)


def partitions_for(lower: int, upper: int, rows_per_partition: int, row_estimate: int,
                   max_partitions: int = 10_000) -> int:
    """Number of ranges so each holds about ``rows_per_partition`` rows."""
    if upper < lower or row_estimate <= 0:
        return 1
    return max(1, min(max_partitions, -(-row_estimate // rows_per_partition)))


def jdbc_options(url: str, plan: RangeRead, user: str | None = None,
                 password: str | None = None, fetch_size: int = 10_000,
                 extra: Mapping[str, str] | None = None) -> dict[str, str]:
    """Options of a partitioned JDBC read."""
    opts = {
        "url": url,
        "dbtable": plan.table,
        "partitionColumn": plan.column,
        "lowerBound": str(plan.lower),
        "upperBound": str(plan.upper),
        "numPartitions": str(plan.partitions),
        "fetchsize": str(fetch_size),
    }
    driver = driver_for(url)
    if driver:
        opts["driver"] = driver
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    opts.update(extra or {})
    return opts


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               options: Mapping[str, str] | None = None) -> tuple[int, int, int]:
    """Minimum and maximum key and the row count, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi, COUNT(*) AS n FROM {table}) b"
    row = (spark.read.format("jdbc").options(url=url, dbtable=query, **dict(options or {}))
           .load().first())
    return int(row["lo"] or 0), int(row["hi"] or 0), int(row["n"] or 0)


def read_range_partitioned(spark: SparkSession, url: str, plan: RangeRead,
                           columns: Sequence[str] | None = None,
                           options: Mapping[str, str] | None = None) -> DataFrame:
    """Read one table in parallel key ranges."""
    df = spark.read.format("jdbc").options(**jdbc_options(url, plan, extra=options)).load()
    return df.select(*columns) if columns else df


def land_snapshot(spark: SparkSession, url: str, name: str, out_dir: str,
                  renames: Mapping[str, str] | None = None,
                  rows_per_partition: int = 1_000_000,
                  options: Mapping[str, str] | None = None) -> str:
    """Read one audit table by key ranges and write it as Parquet with our schema.

    ``renames`` maps source column names to ours; columns are then cast to the
    declared types, so a snapshot reads like the other tables.
    """
    source, column = SOURCE_TABLES[name]
    lower, upper, rows = key_bounds(spark, url, source, column, options)
    plan = RangeRead(source, column, lower, upper,
                     partitions_for(lower, upper, rows_per_partition, rows))
    df = read_range_partitioned(spark, url, plan, options=options)
    for old, new in (renames or {}).items():
        df = df.withColumnRenamed(old, new)
    schema = TABLES[name].schema
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    target = f"{out_dir.rstrip('/')}/{name}.parquet"
    typed.write.parquet(target)
    return target
