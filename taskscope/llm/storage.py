"""Reading corpus tables and keeping intermediate results in the shared working folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from taskscope.session import remove_folder, work_dir

# A word: a maximal run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One corpus table of a folder that holds a Parquet file or folder per table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared checkpoint folder and read it back.

    Later uses read the files instead of computing the rows again, and a lost
    executor costs only the tasks it ran. The shuffle files of the write have
    served their purpose when it ends, so Spark is told to remove them then.
    """
    spark = df.sparkSession
    path = work_dir(spark, "llm", name)
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    result = spark.read.schema(df.schema).parquet(path)
    _paths[result] = path
    return result


def discard(*frames: DataFrame) -> None:
    """Delete the files behind frames that ``stored`` returned; nothing may read them afterwards."""
    for frame in frames:
        remove_folder(frame.sparkSession, _paths.pop(frame))
