"""Event feed jobs: the requestId feed, its pages, per-user top rows and records,
and measures over the task event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskscope.functions.instants import from_millis, to_millis
from taskscope.operators import events as ev
from taskscope.operators import filters as flt
from taskscope.operators import ordering as od
from taskscope.operators.variables import changes, drop_copies
from taskscope.plans.registry import QueryRegistry
from taskscope.sources.tables import read_table, read_tables

FEED_VIEW = "task_event_feed"

# The requestId event feed in DuckDB SQL; events are made distinct by id first.
TASK_EVENT_FEED_SQL = """
SELECT e.task_id, e.id, e.log_time, e.type, v.value, e.user_id
FROM (SELECT DISTINCT id, task_id, log_time, type, user_id FROM task_event
      WHERE type IN ('ACTIVATED', 'STARTED', 'COMPLETED', 'ABORTED')) e
JOIN task_variable v ON v.task_id = e.task_id AND v.name = 'requestId'
"""


def load_feed(spark: SparkSession, data_dir: str, latest_only: bool = False) -> DataFrame:
    task_event, task_variable = read_tables(spark, data_dir, "task_event", "task_variable")
    return ev.event_feed(task_event, task_variable, latest_only=latest_only)


# Declared types of the feed's columns when it is run as a named query.
FEED_COLUMN_TYPES = {"TASKID": "NUMBER", "ID": "NUMBER", "LOGTIME": "DATE", "TYPE": "LABEL",
                     "VALUE": "LABEL", "USERID": "LABEL"}


def task_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requestId event feed, registered as the named query ``task_event_feed``."""
    registry = QueryRegistry(spark)
    registry.register_frame(FEED_VIEW, load_feed(spark, data_dir), FEED_COLUMN_TYPES)
    return registry.table(FEED_VIEW)


def task_event_feed_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with only each task's latest requestId value: one row per event."""
    return load_feed(spark, data_dir, latest_only=True)


TASK_EVENT_FEED_LATEST_SQL = """
SELECT e.task_id, e.id, e.log_time, e.type, v.value, e.user_id
FROM (SELECT DISTINCT id, task_id, log_time, type, user_id FROM task_event
      WHERE type IN ('ACTIVATED', 'STARTED', 'COMPLETED', 'ABORTED')) e
JOIN (SELECT task_id, max(id) AS id FROM task_variable WHERE name = 'requestId'
      GROUP BY task_id) m ON m.task_id = e.task_id
JOIN task_variable v ON v.id = m.id
"""


def user_event_feed_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """One user's feed rows, newest first, page 0 of size 2."""
    rows = flt.where(load_feed(spark, data_dir), [flt.in_list("userId", ["ops_admin"])])
    return od.page(rows, ev.feed_order(), 0, 2)


USER_EVENT_FEED_PAGE_SQL = f"""
SELECT * FROM ({TASK_EVENT_FEED_SQL}) f WHERE user_id IN ('ops_admin')
ORDER BY log_time DESC, id DESC, value ASC NULLS LAST LIMIT 2
"""


def latest_events_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten newest feed rows of every user."""
    return ev.latest_events(load_feed(spark, data_dir), 10)


LATEST_EVENTS_BY_USER_SQL = f"""
SELECT user_id, rank, task_id, id, log_time, type, value FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id
            ORDER BY log_time DESC, id DESC, value ASC NULLS LAST) AS INTEGER) AS rank
  FROM ({TASK_EVENT_FEED_SQL}) f WHERE user_id IS NOT NULL) WHERE rank <= 10
"""


def epoch_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event times to epoch milliseconds and back, one row per distinct event."""
    events = drop_copies(read_table(spark, data_dir, "task_event").select("id", "log_time"), ["id"])
    ms = events.select("id", to_millis("log_time").alias("log_time_ms"))
    return ms.select("id", "log_time_ms", from_millis("log_time_ms").alias("log_time_back"))


EPOCH_MILLIS_SQL = """
SELECT DISTINCT id, epoch_ms(log_time) AS log_time_ms,
       make_timestamptz(epoch_ms(log_time) * 1000) AS log_time_back
FROM task_event
"""


def task_cycle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each completed task, seconds from first activation to completion."""
    return ev.cycle_times(read_table(spark, data_dir, "task_event"))


TASK_CYCLE_TIMES_SQL = """
SELECT task_id, activated_at, completed_at,
       CAST(floor(epoch_us(completed_at) / 1e6 - epoch_us(activated_at) / 1e6) AS BIGINT)
         AS cycle_seconds
FROM (SELECT task_id,
             min(log_time) FILTER (WHERE type = 'ACTIVATED') AS activated_at,
             max(log_time) FILTER (WHERE type = 'COMPLETED') AS completed_at
      FROM task_event GROUP BY task_id)
WHERE completed_at IS NOT NULL
"""


def approx_distinct_event_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users and exact distinct events per task container."""
    task_event, task = read_tables(spark, data_dir, "task_event", "task")
    return ev.distinct_users_by_container(task_event, task)


def approx_wait_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of task wait before start, per container."""
    task, task_event = read_tables(spark, data_dir, "task", "task_event")
    return ev.wait_quantiles(task, task_event)


def request_id_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of each task's requestId whose value differs from the previous one."""
    tv = read_table(spark, data_dir, "task_variable").where(F.col("name") == "requestId")
    rows = tv.select("id", "task_id", "value", "modification_date")
    return changes(rows, "task_id").select("id", "task_id", "value", "previous_value",
                                            "modification_date")


REQUEST_ID_CHANGES_SQL = """
SELECT id, task_id, value, previous_value, modification_date FROM (
  SELECT id, task_id, value, modification_date,
         lag(value) OVER (PARTITION BY task_id ORDER BY id) AS previous_value,
         row_number() OVER (PARTITION BY task_id ORDER BY id) AS n
  FROM task_variable WHERE name = 'requestId')
WHERE n = 1 OR value IS DISTINCT FROM previous_value
"""


def task_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims, releases, delegations and forwards per task, with the users involved."""
    return ev.handoffs(read_table(spark, data_dir, "task_event"))


TASK_HANDOFFS_SQL = """
SELECT task_id,
  count(*) FILTER (WHERE type = 'CLAIMED') AS claimed,
  count(*) FILTER (WHERE type = 'RELEASED') AS released,
  count(*) FILTER (WHERE type = 'DELEGATED') AS delegated,
  count(*) FILTER (WHERE type = 'FORWARDED') AS forwarded,
  count(DISTINCT user_id) AS users
FROM (SELECT DISTINCT id, task_id, type, user_id FROM task_event
      WHERE type IN ('CLAIMED', 'RELEASED', 'DELEGATED', 'FORWARDED'))
GROUP BY task_id
"""


def daily_task_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks created and tasks completed per container and UTC day."""
    task, task_event = read_tables(spark, data_dir, "task", "task_event")
    return ev.daily_throughput(task, task_event)


DAILY_TASK_THROUGHPUT_SQL = """
WITH created AS (
  SELECT container_id, DATE '1970-01-01' + CAST(epoch_us(created_on) // 86400000000 AS INTEGER) AS day,
         count(*) AS created
  FROM task GROUP BY ALL
), done AS (
  SELECT DISTINCT task_id,
         DATE '1970-01-01' + CAST(epoch_us(log_time) // 86400000000 AS INTEGER) AS day
  FROM task_event WHERE type = 'COMPLETED'
), completed AS (
  SELECT t.container_id, d.day, count(*) AS completed
  FROM done d JOIN task t ON t.id = d.task_id GROUP BY ALL
)
SELECT coalesce(c.container_id, k.container_id) AS container_id, coalesce(c.day, k.day) AS day,
       coalesce(c.created, 0) AS created, coalesce(k.completed, 0) AS completed
FROM created c FULL JOIN completed k ON c.container_id = k.container_id AND c.day = k.day
"""
