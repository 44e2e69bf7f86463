"""Streaming operators: latest values, the event feed and per-user counts.

Latest values and counts live in Structured Streaming's own state. Each micro-batch
hands over the keys that changed, which are written as plain Parquet, one folder per
batch; ``read_newest`` takes the last row of every key. A query keeps its
checkpoint and its rows in one folder, so the two always belong together: started again
on that folder, it goes on where it stopped, and a batch that is replayed after a failure
is written once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taskscope.operators.events import FEED_COLUMNS, FEED_EVENT_TYPES, FEED_VARIABLE
from taskscope.operators.variables import latest_value
from taskscope.session import write_once


def _writer(df: DataFrame, checkpoint: str, available_now: bool, output_mode: str = "append"):
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w


def _keep_changes(changed: DataFrame, folder: str, available_now: bool) -> StreamingQuery:
    """Write the changed rows of every micro-batch to ``<folder>/rows/batch=<n>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{folder}/rows/batch={batch_id}")

    return _writer(changed, f"{folder}/checkpoint", available_now, "update").foreachBatch(write).start()


def read_newest(spark: SparkSession, folder: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of each key that a query has kept in ``folder``."""
    rows = spark.read.parquet(f"{folder}/rows")
    rest = [c for c in rows.columns if c not in (*keys, "batch")]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch").alias("_row"))
    return newest.select(*keys, "_row.*")


def latest_values(stream: DataFrame, keys: Sequence[str], folder: str,
                  value: str = "value", order: str = "id", available_now: bool = True) -> StreamingQuery:
    """Keep the latest value per key over every row seen, for ``read_newest``.

    The state holds one row per key, that of the greatest ``order``: a late row with a
    lower one never replaces a newer value, and repeated rows change nothing.
    """
    return _keep_changes(latest_value(stream.select(*keys, value, order), keys, value, order), folder, available_now)


def latest_rows(stream: DataFrame, keys: Sequence[str], order: str, folder: str, available_now: bool = True) -> StreamingQuery:
    """Keep the whole newest row per key, that of the greatest ``order``, for ``read_newest``."""
    rest = [c for c in stream.columns if c not in (*keys, order)]
    newest = stream.groupBy(*keys).agg(F.max_by(F.struct(*rest), order).alias("_row")).select(*keys, "_row.*")
    return _keep_changes(newest, folder, available_now)


def append_rows(stream: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Keep every row, each once, in ``<folder>/rows``."""
    return _writer(stream, f"{folder}/checkpoint", available_now).format("parquet").option("path", f"{folder}/rows").start()


def event_feed(events: DataFrame, task_variable: DataFrame, path: str, checkpoint: str,
               name: str = FEED_VARIABLE, types: Sequence[str] = FEED_EVENT_TYPES,
               dedupe_delay: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Append feed rows to ``path`` as events arrive (stream-static inner join).

    Events delivered twice are emitted once. Without ``dedupe_delay`` every
    event id seen is remembered in state; with it (for example ``"2 days"``),
    copies are only recognised within that delay of event time, which bounds
    the state when copies are known to arrive close together.
    """
    ev = events.where(F.col("type").isin(list(types))).select(
        "id", "task_id", "log_time", "type", "user_id")
    if dedupe_delay:
        ev = ev.withWatermark("log_time", dedupe_delay).dropDuplicatesWithinWatermark(["id"])
    else:
        ev = ev.dropDuplicates(["id"])
    variables = task_variable.where(F.col("name") == F.lit(name)).select("task_id", "value")
    feed = ev.join(variables, "task_id", "inner").select(*FEED_COLUMNS)
    return (_writer(feed, checkpoint, available_now).format("parquet")
            .option("path", path).start())


def user_event_counts(events: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Keep per (user, type) the number of distinct events and the latest event time, for ``read_newest``.

    Copies are dropped by event id (state keyed by id) before they are counted.
    """
    ev = (events.where(F.col("user_id").isNotNull())
          .select("id", "user_id", "type", "log_time").dropDuplicates(["id"]))
    counts = ev.groupBy("user_id", "type").agg(F.count(F.lit(1)).alias("events"),
                                               F.max("log_time").alias("last_event_at"))
    return _keep_changes(counts, folder, available_now)
