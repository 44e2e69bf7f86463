"""Timelines, past states, archives and reconciliation on hand-built rows.

All rows are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from taskscope.jobs import cases as case_jobs
from taskscope.operators import cases, history
from taskscope.operators.ordering import position_in_group, running
from taskscope.operators.reconciliation import audit_problems
from taskscope.sources.snapshot import AUDIT_TABLES
from taskscope.sources.tables import TABLES, read_table


def at(minute):
    return dt.datetime(2026, 3, 1, 12, minute)


def test_positions_count_through_a_group_that_spans_partitions(spark):
    rows = [("hot", i) for i in range(4000)] + [(g, i) for g in ("a", "z", None) for i in range(30)]
    df = spark.createDataFrame(rows, "g string, i int").repartition(7)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = position_in_group(df, ["g"], ["i"]).cache()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert placed.count() == len(rows) and placed.where(F.col("position") != F.col("i") + 1).count() == 0


def test_running_maximum_keeps_later_partitions_from_starting_anew(spark):
    rows = [(1, i, 100 - i) for i in range(50)] + [(1, i, i) for i in range(50, 300)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.i: r.most for r in running(spark.createDataFrame(rows, "g int, i int, v int"), ["g"], ["i"], F.col("v"), "most").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    most = 0
    for _, i, v in rows:
        most = max(most, v)
        assert got[i] == most


def test_known_at_ignores_late_rows_with_lower_ids_and_keeps_nulls(spark):
    versions = spark.createDataFrame([
        (1, "stage", 10, "a", at(1)), (1, "stage", 30, "c", at(3)), (1, "stage", 20, "late", at(4)),
        (1, "gone", 11, "x", at(1)), (1, "gone", 12, None, at(2)), (1, "future", 40, "f", at(9)), (2, "stage", 50, "other", at(1)),
    ], "key long, name string, id long, value string, at timestamp")
    moments = spark.createDataFrame([(1, 100, at(2)), (1, 101, at(5)), (1, 102, at(0)), (3, 103, at(5))],
                                    "key long, moment_id long, at timestamp")
    got = {r.moment_id: r.known for r in history.known_at(moments, versions).collect()}
    assert got == {100: {"stage": "a", "gone": None}, 101: {"stage": "c", "gone": None}}


def test_versions_and_moments_of_a_key_meet_without_sorting_them(spark, monkeypatch):
    versions = spark.range(3000).selectExpr(
        "id % 3 key", "concat('n', id % 2) name", "id", "cast(id as string) value", "timestamp_seconds(id) at").repartition(5)
    moments = spark.range(500).selectExpr("1 + id div 500 key", "id moment_id", "timestamp_seconds(id * 6) at").repartition(5)
    plans = []

    def watched(rows, *args):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return running(rows, *args)

    monkeypatch.setattr(history, "running", watched)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        got = {r.moment_id: r.known for r in history.known_at(moments, versions).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(plans) == 1 and "ShuffledHashJoin" in plans[0] and "Sort" not in plans[0]
    newest = {m: [i for i in range(1, 6 * m + 1, 3)] for m in range(500)}
    assert got == {m: {f"n{p}": str(max(i for i in ids if i % 2 == p)) for p in {i % 2 for i in ids}} for m, ids in newest.items() if ids}


def test_flow_counts_add_up(spark):
    rows = [(i, 1 + i % 3, "p", f"n{i % 2}", 0, at(i % 50)) for i in range(200)] + [(900, 1, "p", "left", 1, at(0))]
    log = spark.createDataFrame(rows, "id long, process_instance_id long, process_id string, node_name string, type int, log_date timestamp")
    assert sum(r.transitions for r in history.flow_graph(log).collect()) == 200 - 3


def test_cases_follow_chains_unknown_parents_and_circles(spark):
    chain = [(i, i - 1 if i > 100 else -1) for i in range(100, 140)]
    rows = chain + [(1, None), (2, 999), (3, 3), (10, 12), (11, 10), (12, 11), (9, 12), (20, 21), (21, -1), (19, 21)]
    table = spark.createDataFrame(rows, "id long, parent_process_instance_id long")
    got = dict(map(tuple, cases.case_ids(table).collect()))
    assert got == {i: 100 for i, _ in chain} | {1: 1, 2: 2, 3: 3, 9: 9, 10: 9, 11: 9, 12: 9, 19: 19, 20: 19, 21: 19}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_every_row_is_archived_or_live(spark, request, scratch, folder):
    data = request.getfixturevalue(folder)
    archived = case_jobs.archive_ended_cases(spark, data, f"{scratch}/out")
    cases_left = {r.case_id for r in archived.collect()}
    for name in AUDIT_TABLES:
        table = read_table(spark, data, name)
        written = spark.read.parquet(f"{scratch}/out/{name}")
        assert written.select(*table.columns).exceptAll(table).isEmpty() and written.count() == table.count()
        assert {r.case_id for r in written.where("state = 'archive'").select("case_id").distinct().collect()} <= cases_left
        assert written.where("(state = 'live') <> (case_id is null)").isEmpty()
        assert TABLES[name].schema.fieldNames() == table.columns


def test_one_task_for_each_audit_problem(spark):
    tasks = spark.createDataFrame([
        (1, 5, 11, "Ready"), (2, 5, 12, "Ready"), (3, 5, 13, "Ready"), (4, 404, 14, "Ready"), (5, 6, 15, "Ready"),
        (6, 6, 16, "Completed"), (7, 5, 17, "Ready")], "id long, process_instance_id long, work_item_id long, status string")
    audits = spark.createDataFrame([(i, 5, "Reserved" if i == 3 else "Completed" if i == 6 else "Ready") for i in (1, 3, 4, 5, 6, 7, 8)],
                                   "task_id long, process_instance_id long, status string")
    nodes = spark.createDataFrame([(i,) for i in (12, 13, 14, 15, 16, 17, 17, None)], "work_item_id long")
    instances = spark.createDataFrame([(5, 1), (6, 3)], "id long, status int")
    got = sorted(map(tuple, audit_problems(tasks, audits, nodes, instances).collect()))
    assert got == [(1, "NO_NODE", 5), (2, "NO_AUDIT", 5), (3, "STATUS_DIFFERS", 5), (4, "NO_INSTANCE", 404),
                   (5, "INSTANCE_ENDED", 6), (8, "NO_TASK", 5)]
