"""Spark session settings and the shared working folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC for instants, AQE for runtime re-planning
# (coalescing small shuffle partitions, splitting skewed join partitions and
# switching a join to broadcast only when the measured side is small).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Checkpoints written for global positions are removed once no plan uses them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "taskscope", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach. When
    only the session setting is present, the Spark context is pointed at it;
    only a local session without any setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context_dir = spark.sparkContext.getCheckpointDir()
    except Exception:
        context_dir = None
    if root and not context_dir:
        spark.sparkContext.setCheckpointDir(root)
    root = root or context_dir
    if not root:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example on HDFS or object storage) before running jobs")
        root = tempfile.mkdtemp(prefix="taskscope-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder and cut its lineage.

    For rows that must not change between uses, such as those that depend on which
    partition they land in, and for steps that a loop repeats. A lost executor
    costs only its running tasks.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach.

    Uses Hadoop's file system API through the session's JVM; a session without
    one (a remote client) can only check local paths.
    """
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:
        jvm = None
    if jvm is None:
        local = path[len("file:"):] if path.startswith("file:") else path
        if not local.startswith("/"):
            raise RuntimeError(f"cannot check {path} without a JVM gateway")
        return os.path.exists(local)
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(conf).exists(target)


def path_size(spark: SparkSession, path: str) -> int:
    """Bytes stored under a file or folder (0 if it does not exist)."""
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:
        jvm = None
    if jvm is None:
        local = path[len("file:"):] if path.startswith("file:") else path
        if os.path.isfile(local):
            return os.path.getsize(local)
        return sum(os.path.getsize(os.path.join(d, f))
                   for d, _, files in os.walk(local) for f in files)
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    return int(fs.getContentSummary(target).getLength()) if fs.exists(target) else 0


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds a committed Spark write (its ``_SUCCESS`` marker)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty if it does not exist)."""
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:
        jvm = None
    if jvm is None:
        local = path[len("file:"):] if path.startswith("file:") else path
        return sorted(os.listdir(local)) if os.path.isdir(local) else []
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    if not fs.exists(target):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(target))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder. Callers pass only folders they created in the same run."""
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:
        jvm = None
    if jvm is None:
        import shutil
        local = path[len("file:"):] if path.startswith("file:") else path
        shutil.rmtree(local, ignore_errors=True)
        return
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(conf).delete(target, True)


def write_once(df, path: str, partition_by: list[str] | None = None) -> bool:
    """Write ``df`` to ``path`` unless a committed write is already there.

    A batch replayed after a failure produces the same rows, so a committed
    folder is kept as it is; only an attempt that never committed (no
    ``_SUCCESS``) is written again in its place. Returns whether it wrote.
    """
    spark = df.sparkSession
    if is_complete(spark, path):
        return False
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def work_dir(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A folder under the shared checkpoint root for tables a job writes.

    With ``fresh`` (the default) the path ends in a new unique component, so
    separate runs never overwrite each other's output.
    """
    root = checkpoint_root(spark)
    pieces = [root, "taskscope", *parts]
    if fresh:
        pieces.append(uuid.uuid4().hex)
    return "/".join(p.strip("/") if i else p for i, p in enumerate(pieces))
