"""Streams converge to their batch answers with late rows, repeated rows and restarts."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from taskscope.jobs.streams import INBOX_TABLES, stream_inbox_upsert
from taskscope.operators.events import event_feed
from taskscope.operators.inbox import task_inbox
from taskscope.operators.variables import latest_value
from taskscope.sources.tables import TABLES, read_table
from taskscope.streaming import jobs as sj
from taskscope.streaming.sources import table_stream
from tests.helpers import multiset

UTC = dt.timezone.utc


def land(spark, rows, name, folder, index):
    """Write one arriving file of rows of table ``name``."""
    spark.createDataFrame(rows, TABLES[name].schema).coalesce(1).write.mode("overwrite") \
        .parquet(f"{folder}/_staging{index}")
    staged = f"{folder}/_staging{index}"
    part = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
    os.rename(f"{staged}/{part}", f"{folder}/{name}-{index:03d}.parquet")


def tv_row(i, task, name, value):
    return (i, task, 1, name, value, 0, dt.datetime(2026, 1, 1, tzinfo=UTC))


def test_latest_values_survive_restart_with_late_and_repeated_rows(spark, scratch):
    source = f"{scratch}/landing"
    os.makedirs(source)
    batches = [
        [tv_row(5, 1, "requestId", "R5"), tv_row(2, 1, "requestId", "R2")],
        [tv_row(3, 1, "requestId", "R3"), tv_row(6, 2, "overview", None)],   # 3 is late
        [tv_row(5, 1, "requestId", "R5"), tv_row(4, 2, "overview", "old")],  # a repeat, a late row
        [tv_row(9, 2, "overview", None), tv_row(8, 3, "taskType", "T")],
    ]
    for i, rows in enumerate(batches[:2]):
        land(spark, rows, "task_variable", source, i)
    stream = table_stream(spark, source, "task_variable", max_files_per_trigger=1)
    sj.latest_values(stream, ["task_id", "name"], f"{scratch}/latest").awaitTermination()
    # The query stopped; more files land; a new query resumes from the checkpoint.
    for i, rows in enumerate(batches[2:], start=2):
        land(spark, rows, "task_variable", source, i)
    stream = table_stream(spark, source, "task_variable", max_files_per_trigger=1)
    sj.latest_values(stream, ["task_id", "name"], f"{scratch}/latest").awaitTermination()
    every = spark.createDataFrame([r for b in batches for r in b], TABLES["task_variable"].schema)
    want = [tuple(r) for r in latest_value(every.select("task_id", "name", "value", "id"),
                                           ["task_id", "name"]).collect()]
    got = sj.read_newest(spark, f"{scratch}/latest", ["task_id", "name"])
    assert multiset(tuple(r) for r in got.collect()) == multiset(want)


def ev_row(i, task, minute, kind, user):
    return (i, task, 1, 1, kind, dt.datetime(2026, 1, 1, 0, minute, tzinfo=UTC), user, None)


def test_feed_and_counts_emit_each_event_once_across_restarts(spark, scratch):
    source = f"{scratch}/events"
    os.makedirs(source)
    batches = [
        [ev_row(1, 10, 1, "ACTIVATED", "u1"), ev_row(2, 10, 2, "STARTED", "u1")],
        [ev_row(2, 10, 2, "STARTED", "u1"), ev_row(3, 11, 3, "CLAIMED", "u2")],  # 2 repeated
        [ev_row(4, 11, 4, "COMPLETED", "u2"), ev_row(0, 10, 0, "ACTIVATED", None)],
    ]
    variables = spark.createDataFrame(
        [tv_row(1, 10, "requestId", "R1"), tv_row(2, 10, "requestId", "R2"),
         tv_row(3, 11, "requestId", None)], TABLES["task_variable"].schema)
    for i, rows in enumerate(batches):
        land(spark, rows, "task_event", source, i)
        stream = table_stream(spark, source, "task_event", max_files_per_trigger=1)
        sj.event_feed(stream, variables, f"{scratch}/feed", f"{scratch}/feed_ckpt").awaitTermination()
        stream = table_stream(spark, source, "task_event", max_files_per_trigger=1)
        sj.user_event_counts(stream, f"{scratch}/counts").awaitTermination()
    every = spark.createDataFrame([r for b in batches for r in b], TABLES["task_event"].schema)
    want = [tuple(r) for r in event_feed(every, variables).collect()]
    got = [tuple(r) for r in spark.read.parquet(f"{scratch}/feed").collect()]
    assert multiset(got) == multiset(want)
    stored = {(r.user_id, r.type): r.events for r in sj.read_newest(spark, f"{scratch}/counts", ["user_id", "type"]).collect()}
    assert stored == {("u1", "ACTIVATED"): 1, ("u1", "STARTED"): 1, ("u2", "CLAIMED"): 1,
                      ("u2", "COMPLETED"): 1}


def test_stream_job_equals_batch_latest_values(spark, sf001):
    from taskscope.jobs.streams import stream_latest_process_variable
    from taskscope.jobs.variables import latest_process_variable
    got = [tuple(r) for r in stream_latest_process_variable(spark, sf001).collect()]
    want = [tuple(r) for r in latest_process_variable(spark, sf001).collect()]
    assert multiset(got) == multiset(want)


def test_inbox_follows_changes_arriving_in_pieces(spark, scratch, sf001):
    """Half of every table arrives first; the job goes on from its folder when the rest has landed."""
    full = {n: read_table(spark, sf001, n) for n in INBOX_TABLES}
    # Tasks, their variables, owners and node rows land in different orders.
    key = {"task": "id", "audit_task": "task_id", "node_log": "id", "task_variable": "id", "variable_log": "id", "potential_owner": "task_id"}
    counts = []
    for parity in (0, 1):
        for n in INBOX_TABLES:
            full[n].where(F.col(key[n]) % 2 == parity).coalesce(1).write.mode("append").parquet(f"{scratch}/landing/{n}.parquet")
        inbox = stream_inbox_upsert(spark, f"{scratch}/landing", f"{scratch}/state")
        counts.append(inbox.count())
    want = [tuple(r) for r in task_inbox(*[full[n] for n in INBOX_TABLES]).collect()]
    assert counts[0] < counts[1] == len(want)
    assert multiset(tuple(r) for r in inbox.collect()) == multiset(want)


def test_of_three_versions_of_a_task_in_one_batch_the_newest_stays(spark, scratch):
    """The rows are made up for the test."""
    def land_row(table, **values):
        schema = TABLES[table].schema
        spark.createDataFrame([tuple(values.get(f.name) for f in schema)], schema).coalesce(1).write.mode("append").parquet(
            f"{scratch}/landing/{table}.parquet")

    for status in ("Ready", "Reserved", "Completed"):
        land_row("task", id=1, process_instance_id=2, work_item_id=3, status=status)
        time.sleep(0.05)  # files tell by their time which came last
    land_row("audit_task", task_id=1)
    land_row("node_log", id=4, work_item_id=3)
    land_row("task_variable", id=9, task_id=1, name="overview", value="new")
    land_row("task_variable", id=5, task_id=1, name="overview", value="late")
    land_row("variable_log", id=6, process_instance_id=2, variable_id="stage", value="s")
    for entity in ("b", "a", "a"):
        land_row("potential_owner", task_id=1, entity_id=entity)
    row, = stream_inbox_upsert(spark, f"{scratch}/landing", f"{scratch}/state").collect()
    assert (row.status, row.overview, row.stage, row.potential_owners) == ("Completed", "new", "s", "a, a, b")
    land_row("task", id=1, process_instance_id=2, work_item_id=3, status="Exited")
    row, = stream_inbox_upsert(spark, f"{scratch}/landing", f"{scratch}/state").collect()
    assert (row.status, row.overview) == ("Exited", "new")
