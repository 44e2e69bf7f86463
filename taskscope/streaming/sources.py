"""Streams of new rows of the audit tables.

A table lands as files in a folder; each new file is new rows. The file source
tracks which files it has read in the query's checkpoint, so a restarted query
continues where it stopped and never reads a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskscope.sources.tables import TABLES

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(spark: SparkSession, folder: str, name: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of table ``name`` as its files arrive in ``folder``.

    ``file_glob`` selects the table's files when the folder holds other tables
    too; ``max_files_per_trigger`` bounds the size of each micro-batch.
    """
    reader = spark.readStream.schema(TABLES[name].schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.parquet(folder)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on executor disk, checkpointed), so state
    larger than memory does not stress the JVM heap. Only set when the session
    has no state store of its own configured."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
