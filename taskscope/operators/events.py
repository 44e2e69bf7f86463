"""Task event feeds and event-log measures.

The feed pairs lifecycle events with the task's ``requestId`` variable rows.
Events delivered twice are identical rows and are dropped before the join by a
distinct over the few selected columns, with a map-side step, so copies meeting
in one partition are removed before the shuffle and the shuffle is spread by
event id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskscope.functions.instants import exact_seconds_between, seconds_between, to_millis
from taskscope.operators.variables import drop_copies, latest_value

# Event types that make up the feed.
FEED_EVENT_TYPES = ("ACTIVATED", "STARTED", "COMPLETED", "ABORTED")
FEED_VARIABLE = "requestId"
FEED_COLUMNS = ["task_id", "id", "log_time", "type", "value", "user_id"]


def feed_order() -> list:
    """Newest first, then the greater event id, then the value (NULLS LAST)."""
    return [F.col("log_time").desc_nulls_last(), F.col("id").desc_nulls_last(),
            F.col("value").asc_nulls_last()]


def feed_events(task_event: DataFrame, types: Sequence[str] = FEED_EVENT_TYPES) -> DataFrame:
    """Distinct events of the feed's types (type filter pushed to the scan)."""
    events = task_event.where(F.col("type").isin(list(types))).select(
        "id", "task_id", "log_time", "type", "user_id")
    return drop_copies(events, ["id"])


def event_feed(task_event: DataFrame, task_variable: DataFrame, name: str = FEED_VARIABLE,
               types: Sequence[str] = FEED_EVENT_TYPES, latest_only: bool = False) -> DataFrame:
    """Events paired with the task's variable rows named ``name``.

    Every version of the variable pairs with the event, so one event can give
    several rows; with ``latest_only`` only the newest version does.
    """
    events = feed_events(task_event, types)
    variables = task_variable.where(F.col("name") == F.lit(name))
    if latest_only:
        variables = latest_value(variables.select("task_id", "value", "id"), ["task_id"])
    return events.join(variables.select("task_id", "value"), "task_id", "inner").select(*FEED_COLUMNS)


def latest_events(feed: DataFrame, k: int = 10, user: str = "user_id",
                  users: Sequence[str] | None = None) -> DataFrame:
    """The ``k`` newest feed rows of every user (or only of ``users``), with their
    1-based rank.

    ``row_number() <= k`` is planned as a window group limit, which also runs
    before the shuffle, so a user with a huge share of the events sends at
    most ``k`` rows per input partition.
    """
    w = Window.partitionBy(user).orderBy(*feed_order())
    rows = feed.where(F.col(user).isNotNull())
    if users is not None:
        rows = rows.where(F.col(user).isin(list(users)))
    ranked = rows.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        user, "rank", "task_id", "id", "log_time", "type", "value")


def as_records(feed: DataFrame) -> DataFrame:
    """Feed rows with exact 64-bit ids and the event time in epoch milliseconds."""
    return feed.select("task_id", "id", to_millis("log_time").alias("log_time_ms"),
                       "type", "value", "user_id")


def cycle_times(task_event: DataFrame) -> DataFrame:
    """For each task with a COMPLETED event: its first activation, latest
    completion and the whole seconds between them.

    A single aggregation per task; repeated events cannot change a min or max.
    """
    per_task = (task_event.where(F.col("type").isin("COMPLETED", "ACTIVATED"))
                .groupBy("task_id")
                .agg(F.min(F.when(F.col("type") == "ACTIVATED", F.col("log_time"))).alias("activated_at"),
                     F.max(F.when(F.col("type") == "COMPLETED", F.col("log_time"))).alias("completed_at")))
    return (per_task.where(F.col("completed_at").isNotNull())
            .withColumn("cycle_seconds", seconds_between("activated_at", "completed_at")))


def distinct_users_by_container(task_event: DataFrame, task: DataFrame,
                                relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct users (HyperLogLog++) and exact distinct events per
    task container. Events of unknown tasks are left out.

    Copies are dropped by event id first, so the exact count is a plain count
    and one aggregation per container computes both measures; the sketch is
    merged across partitions, so a busy container is never gathered in one place.
    """
    events = drop_copies(task_event.select("id", "task_id", "user_id"), ["id"])
    tasks = task.select(F.col("id").alias("task_id"), "container_id")
    return (events.join(tasks, "task_id", "inner")
            .groupBy("container_id")
            .agg(F.approx_count_distinct("user_id", relative_sd).alias("users"),
                 F.count(F.lit(1)).alias("events")))


def wait_quantiles(task: DataFrame, task_event: DataFrame,
                   quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                   accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of each container's task wait time before start.

    The wait of a task is the seconds from its creation to its earliest STARTED
    event. ``percentile_approx`` merges per-partition sketches, so a large
    container is not gathered in one place; its rank error is 1/accuracy.
    """
    started = (task_event.where(F.col("type") == "STARTED")
               .groupBy("task_id").agg(F.min("log_time").alias("started_at")))
    waits = (task.select(F.col("id").alias("task_id"), "container_id", "created_on")
             .join(started, "task_id", "inner")
             .withColumn("wait", exact_seconds_between("created_on", "started_at")))
    q = waits.groupBy("container_id").agg(
        F.count(F.lit(1)).alias("waits"),
        F.percentile_approx("wait", list(quantiles), accuracy).alias("_q"))
    names = [f"p{round(x * 100)}" for x in quantiles]
    return q.select("container_id", "waits",
                    *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


# Event types that move a task between people.
HANDOFF_TYPES = ("CLAIMED", "RELEASED", "DELEGATED", "FORWARDED")


def handoffs(task_event: DataFrame) -> DataFrame:
    """Per task with any handoff event: distinct claims, releases, delegations and
    forwards, and the number of distinct users involved in them."""
    events = drop_copies(task_event.where(F.col("type").isin(list(HANDOFF_TYPES)))
                         .select("id", "task_id", "type", "user_id"), ["id"])

    def count_of(kind: str) -> Column:
        return F.count(F.when(F.col("type") == kind, F.lit(1))).alias(kind.lower())

    return events.groupBy("task_id").agg(
        count_of("CLAIMED"), count_of("RELEASED"), count_of("DELEGATED"), count_of("FORWARDED"),
        F.count_distinct("user_id").alias("users"))


def utc_day(column: str) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(column) / F.lit(86_400_000_000)).cast("int"))


def daily_throughput(task: DataFrame, task_event: DataFrame) -> DataFrame:
    """Per container and UTC day: tasks created, and distinct tasks completed that
    day (by their COMPLETED events). Tasks of unknown ids are left out."""
    created = (task.select("container_id", utc_day("created_on").alias("day"))
               .groupBy("container_id", "day").agg(F.count(F.lit(1)).alias("created")))
    completed_days = (task_event.where(F.col("type") == "COMPLETED")
                      .select("task_id", utc_day("log_time").alias("day")).distinct())
    completed = (completed_days
                 .join(task.select(F.col("id").alias("task_id"), "container_id"), "task_id")
                 .groupBy("container_id", "day").agg(F.count(F.lit(1)).alias("completed")))
    return (created.join(completed, ["container_id", "day"], "full")
            .select("container_id", "day", F.coalesce("created", F.lit(0)).alias("created"),
                    F.coalesce("completed", F.lit(0)).alias("completed")))
