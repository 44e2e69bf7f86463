"""What happened in process instances, in order: timelines, flow graphs and past states.

One looping instance may own a large share of every log. Places, running maxima and
previous rows are therefore taken over range partitions of (instance, time), never
over a window that needs a whole instance in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskscope.operators.ordering import position_in_group, previous_value, running

# Of each log: when a row happened, what it is about, its value and its user.
TIMELINE_COLUMNS = {
    "node_log": ("log_date", "node_name", None, None),
    "task_event": ("log_time", "type", None, "user_id"),
    "task_variable": ("modification_date", "name", "value", None),
    "variable_log": ("log_date", "variable_id", "value", None),
}


def case_timeline(logs: dict[str, DataFrame]) -> DataFrame:
    """One ordered history per process instance from several logs.

    ``logs`` maps names of ``TIMELINE_COLUMNS`` to tables. Rows of one table with the
    same id are copies and count once. ``position`` is the row's place in its
    instance by time, then table name, then id.
    """
    parts = []
    for source, table in logs.items():
        at, what, value, user = TIMELINE_COLUMNS[source]
        text = [F.col(c) if c else F.lit(None).cast("string") for c in (value, user)]
        parts.append(table.select(
            "process_instance_id", F.col(at).alias("happened_at"), F.lit(source).alias("source"), F.col("id").alias("source_id"),
            F.col(what).alias("what"), text[0].alias("value"), text[1].alias("user_id")).distinct())
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    placed = position_in_group(rows, ["process_instance_id"], ["happened_at", "source", "source_id"])
    return placed.select("process_instance_id", "position", "happened_at", "source", "source_id", "what", "value", "user_id")


def flow_graph(node_log: DataFrame) -> DataFrame:
    """Which step follows which within process instances, how often and how fast.

    Takes entered nodes (type 0) by time, then id. A transition belongs to the earlier row's
    process. Counts per edge and instance come first, so distinct instances are
    exact without holding a set of them.
    """
    entered = node_log.where("type = 0").select(
        "process_instance_id", F.struct("log_date", "id").alias("at"), F.struct("process_id", "node_name", "log_date").alias("step"))
    steps = previous_value(entered, ["process_instance_id"], "at", "step", "before", "follows").where("follows")
    per_instance = steps.groupBy(
        F.col("before.process_id").alias("process_id"), F.col("before.node_name").alias("from_node"),
        F.col("step.node_name").alias("to_node"), "process_instance_id").agg(
        F.count("*").alias("n"),
        F.sum(F.unix_micros("step.log_date") - F.unix_micros("before.log_date")).alias("micros"))
    return per_instance.groupBy("process_id", "from_node", "to_node").agg(
        F.sum("n").alias("transitions"), F.count("*").alias("instances"),
        (F.sum("micros") / F.sum("n") / 1_000_000).alias("mean_seconds"))


def known_at(moments: DataFrame, versions: DataFrame) -> DataFrame:
    """The versioned values that held at given moments, as one map per moment.

    ``moments`` has ``key``, ``moment_id`` and ``at``; ``versions`` has ``key``, ``name``, ``id``,
    ``value`` and ``at``. A name maps to the value of its greatest id among the versions no
    later than the moment: a late row with a lower id never shows, and a null value
    stays null. Moments without versions give no row.

    Each moment is set among the versions of every name of its key, which is as
    many rows as the map may have entries, and takes the running maximum there.

    Both joins hash the asked keys and their names, and the versions or moments stream
    past. Sorting would hold all rows of a task at once: many millions, as rows this
    short compress so well that adaptive execution merges them into few tasks.
    """
    versions = versions.join(moments.select("key").distinct().hint("shuffle_hash"), "key", "left_semi")
    asked = moments.join(versions.select("key", "name").distinct().hint("shuffle_hash"), "key")
    rows = versions.select("key", "name", "at", F.struct("id", "value").alias("version"), F.lit(None).cast("long").alias("moment_id")).unionByName(
        asked.select("key", "name", "at", "moment_id"), allowMissingColumns=True)
    # Versions sort before moments of the same time: their moment_id is null.
    held = running(rows, ["key", "name"], ["at", "moment_id"], F.col("version"), "held")
    return held.where("moment_id is not null and held is not null").groupBy("moment_id").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "held.value"))).alias("known"))


def completion_context(task_event: DataFrame, task_variable: DataFrame, variable_log: DataFrame) -> DataFrame:
    """Every COMPLETED event with the task and process variables as they stood then."""
    done = task_event.where("type = 'COMPLETED'").select(
        F.col("id").alias("event_id"), "task_id", "process_instance_id", "user_id", F.col("log_time").alias("completed_at")).distinct()
    result = done
    for column, key, name, at, table in (("task_variables", "task_id", "name", "modification_date", task_variable),
                                         ("process_variables", "process_instance_id", "variable_id", "log_date", variable_log)):
        known = known_at(
            done.select(F.col(key).alias("key"), F.col("event_id").alias("moment_id"), F.col("completed_at").alias("at")),
            table.select(F.col(key).alias("key"), F.col(name).alias("name"), "id", "value", F.col(at).alias("at")))
        result = result.join(known.select(F.col("moment_id").alias("event_id"), F.col("known").alias(column)), "event_id", "left")
    nothing = F.create_map().cast("map<string,string>")
    return result.select("event_id", "task_id", "user_id", "completed_at",
                         *[F.coalesce(c, nothing).alias(c) for c in ("task_variables", "process_variables")])


def peak_load(process_instance: DataFrame) -> DataFrame:
    """Per container, the most instances that ran at the same time, and since when.

    An instance runs from its start up to, but not including, its end; without an end it
    still runs, and with one that is not after its start it never does. Starts and ends
    become steps up and down, summed per moment before the running total, so a busy
    container is spread over partitions. A container where nothing ever ran has peak 0
    and no moment.
    """
    runs = F.col("start_date").isNotNull() & (F.col("end_date").isNull() | (F.col("end_date") > F.col("start_date")))
    steps = process_instance.select(
        "container_id", F.col("end_date").isNull().cast("long").alias("open"), F.explode(F.array(
            F.struct(F.col("start_date").alias("at"), runs.cast("long").alias("step"), F.lit(1).alias("counted")),
            F.struct(F.col("end_date").alias("at"), (-runs.cast("long")).alias("step"), F.lit(0).alias("counted")))).alias("_s"))
    moments = steps.where("_s.counted = 1 or _s.at is not null").groupBy("container_id", "_s.at").agg(
        F.sum("_s.step").alias("step"), F.sum(F.col("open") * F.col("_s.counted")).alias("open"))
    level = running(moments, ["container_id"], ["at"], F.col("step"), "level", F.sum, lambda earlier, inside: earlier + inside)
    peaks = level.groupBy("container_id").agg(
        F.max("level").alias("peak_instances"), F.min_by("at", F.struct(-F.col("level"), "at")).alias("at"),
        F.sum("open").alias("still_running"))
    return peaks.select("container_id", "peak_instances", F.when(F.col("peak_instances") > 0, F.col("at")).alias("peak_from"), "still_running")
