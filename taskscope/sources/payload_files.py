"""Work-item payloads kept as files, one JSON document per file.

Each file becomes one row (``path``, ``payload``) read whole, in parallel
across files; the rows then go through the same decoding and quarantine as
payloads stored in a table column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_payload_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path`` (a folder or glob): its path and whole text."""
    files = spark.read.option("wholetext", "true").text(path)
    return files.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("payload"))
