"""Cases: process instances linked to their parents, and the archive of finished ones."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taskscope.session import checkpointed
from taskscope.sources.tables import TABLES

ENDED = (2, 3)  # completed, aborted
LOGS = ("node_log", "task_variable", "variable_log", "task_event")


def case_ids(process_instance: DataFrame) -> DataFrame:
    """``id`` and ``case_id`` of every instance: the smallest id among all that parent links connect.

    Every linked instance points to its parent, then again and again to where its target
    points, so a chain of n instances takes log2(n) joins. Parents that are -1,
    null or unknown link nothing. Parents in a circle are one case, too.
    """
    ids = process_instance.select("id")
    links = process_instance.select("id", F.col("parent_process_instance_id").alias("up")).where("up <> id").join(
        ids.withColumnRenamed("id", "up"), "up", "left_semi")
    # low is the smallest id on the way from id to up, both included.
    linked = checkpointed(links.select("id", "up", F.least("id", "up").alias("low")))
    reach, most = 1, linked.count()
    while reach <= most:
        above = linked.select(F.col("id").alias("up"), F.col("up").alias("further"), F.col("low").alias("lower"))
        step = checkpointed(linked.join(above, "up", "left").select(
            "id", F.coalesce("further", "up").alias("up"), F.least("low", "lower").alias("low"), F.col("further").isNotNull().alias("moved")))
        if step.where("moved").isEmpty():
            break
        linked, reach = step.drop("moved"), reach * 2
    # The end of the way stands for the case: a top parent, or the smallest id of a circle.
    circles = linked.select(F.col("id").alias("up"), F.col("low").alias("circle"))
    tops = linked.join(circles, "up", "left").select("id", F.coalesce("circle", "up").alias("top"))
    tops = process_instance.select("id").join(tops, "id", "left").select("id", F.coalesce("top", "id").alias("top"))
    smallest = tops.groupBy("top").agg(F.min("id").alias("case_id"))
    return tops.join(smallest, "top").select("id", "case_id")


def finished_cases(process_instance: DataFrame, before: dt.datetime) -> DataFrame:
    """``process_instance_id`` and ``case_id`` of the instances whose whole case ended before ``before``."""
    ended = F.col("status").isin(*ENDED) & (F.col("end_date") < F.lit(before))
    rows = process_instance.select("id", F.coalesce(ended, F.lit(False)).alias("ended")).join(case_ids(process_instance), "id")
    whole = rows.groupBy("case_id").agg(F.bool_and("ended").alias("all_ended")).where("all_ended")
    return rows.join(whole, "case_id", "left_semi").select(F.col("id").alias("process_instance_id"), "case_id")


def archive_cases(tables: dict[str, DataFrame], before: dt.datetime, out_dir: str) -> DataFrame:
    """Split the audit tables into an archive of whole finished cases and what stays live.

    ``tables`` holds the eight audit tables by name. Each is written once, to
    ``<out_dir>/<table>/state=archive`` and ``state=live``, so every row is in exactly one
    of them; ``case_id`` is added, null for live rows. Rows follow their
    process instance, those of ``potential_owner`` their task; rows of no known
    instance stay live. The tables read are left as they are: switch readers to the
    live part once this returns.

    Returns a row per archived case with its numbers of instances, tasks and log
    rows (copies count once) and its latest end date.
    """
    cases = checkpointed(finished_cases(tables["process_instance"], before))
    by_task = tables["task"].select(F.col("id").alias("task_id"), "process_instance_id").join(
        cases, "process_instance_id").select("task_id", "case_id")

    def write(name: str) -> None:
        table, key, of = tables[name], "process_instance_id", cases
        if name == "process_instance":
            key, of = "id", cases.withColumnRenamed("process_instance_id", "id")
        elif name == "potential_owner":
            key, of = "task_id", by_task
        split = table.join(of, key, "left").select(
            *table.columns, "case_id", F.when(F.col("case_id").isNull(), "live").otherwise("archive").alias("state"))
        split.write.partitionBy("state").parquet(f"{out_dir}/{name}")

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(write, tables))

    spark = cases.sparkSession

    def archived(name: str) -> DataFrame:
        schema = T.StructType([*TABLES[name].schema, T.StructField("case_id", T.LongType()), T.StructField("state", T.StringType())])
        return spark.read.schema(schema).parquet(f"{out_dir}/{name}").where("state = 'archive'")

    counts = archived("process_instance").groupBy("case_id").agg(
        F.count("*").alias("instances"), F.max("end_date").alias("ended_at"))
    tasks = archived("task").groupBy("case_id").agg(F.count("*").alias("tasks"))
    logs = None
    for name in LOGS:
        ids = archived(name).select("case_id", F.lit(name).alias("log"), "id")
        logs = ids if logs is None else logs.unionByName(ids)
    logged = logs.distinct().groupBy("case_id").agg(F.count("*").alias("log_rows"))
    return counts.join(tasks, "case_id", "left").join(logged, "case_id", "left").select(
        "case_id", "instances", F.coalesce("tasks", F.lit(0)).alias("tasks"),
        F.coalesce("log_rows", F.lit(0)).alias("log_rows"), "ended_at")
