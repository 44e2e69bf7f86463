"""Named queries with mappers, snapshots and JDBC reads."""

import datetime as dt
import json
import os

import pytest

from taskscope.jobs import events, inbox_views, outputs
from taskscope.plans.registry import QueryRegistry, UnknownName
from taskscope.sources import jdbc, snapshot
from taskscope.sources.sinks import raw_list, typed_records
from taskscope.sources.tables import TABLES

UTC = dt.timezone.utc


def at(hour):
    return dt.datetime(2026, 2, 3, hour, tzinfo=UTC)


@pytest.fixture(scope="module")
def feed_rows(spark):
    # Made up for the tests: three events by Mara, of which the newest has no value, and one by Jonas.
    rows = [(501, 9001, at(8), "STARTED", "loan-7", "mara"), (502, 9002, at(9), "COMPLETED", "loan-8", "mara"),
            (501, 9003, at(10), "COMPLETED", "loan-7", "jonas"), (503, 9004, at(11), "ACTIVATED", None, "mara")]
    return spark.createDataFrame(
        rows, "task_id long, id long, log_time timestamp, type string, value string, user_id string")


def test_registry_registers_lists_runs_and_maps(spark, feed_rows):
    feed_rows.createOrReplaceTempView("feed_of_mara_and_jonas")
    registry = QueryRegistry(spark)
    registry.register({"query-name": "feed", "query-source": "audit",
                       "query-expression": "SELECT * FROM feed_of_mara_and_jonas WHERE type <> 'ACTIVATED'",
                       "query-target": "CUSTOM",
                       "query-columns": {"TASKID": "NUMBER", "LOGTIME": "DATE", "VALUE": "LABEL"}})
    assert registry.names() == ["feed"]
    spec = {"order-by": "logTime", "order-asc": False,
            "query-params": [{"cond-column": "userId", "cond-operator": "IN", "cond-values": ["mara"]}]}
    millis = [int(at(hour).timestamp() * 1000) for hour in (9, 8)]
    raw = [json.loads(r.raw) for r in registry.run("feed", spec, page=0, page_size=5, mapper="RawList").collect()]
    assert raw == [[502, 9002, millis[0], "COMPLETED", "loan-8", "mara"], [501, 9001, millis[1], "STARTED", "loan-7", "mara"]]
    second, = registry.run("feed", spec, page=1, page_size=1, mapper="TaskEvents").collect()
    assert json.loads(second.record) == {"taskId": 501, "id": 9001, "logTime": millis[1], "type": "STARTED",
                                         "value": "loan-7", "userId": "mara"}
    registry.register_mapper("Count", lambda df: df.groupBy().count())
    assert registry.mapper_names() == ["Count", "RawList", "TaskEvents"]
    assert registry.run("feed", mapper="Count").first()[0] == 3
    with pytest.raises(UnknownName):
        registry.run("feed", mapper="Nope")
    registry.register_mapper("NotATable", lambda df: df.collect())
    with pytest.raises(TypeError):
        registry.run("feed", mapper="NotATable")
    with pytest.raises(UnknownName):
        registry.run("unknownQuery")


def test_ready_jobs_run_registered_queries(spark, sf001):
    rows = outputs.named_query_registry(spark, sf001)
    assert rows.first().registered_queries == ["customView", "filteredTaskEvents", "latestProcessVariables"]
    assert rows.count() == inbox_views.filter_nested_groups(spark, sf001).count() > 0
    records = outputs.custom_mapper(spark, sf001).collect()
    assert len(records) == events.task_event_feed(spark, sf001).count()
    assert all(json.loads(r.record)["userId"] == r.user_id for r in records[:50])


def test_raw_list_prints_ids_as_doubles_when_asked(feed_rows):
    raw = json.loads(raw_list(feed_rows.limit(1), ids_as_double=True).first().raw)
    assert raw[0] in (501.0, 502.0, 503.0) and isinstance(raw[0], float)


def test_typed_records_write_nulls(spark):
    df = spark.createDataFrame([(1, None)], "id long, value string")
    assert json.loads(typed_records(df, {"id": "id", "value": "value"}).first().record) == \
        {"id": 1, "value": None}


def test_snapshot_rejects_a_type_mismatch_and_counts_rows(spark, scratch):
    good = f"{scratch}/good"
    rows = [(1, 10, "a", "User"), (1, 10, "a", "User"), (2, 11, "b", "Group")]
    spark.createDataFrame([(r[1], r[2], r[3]) for r in rows], TABLES["potential_owner"].schema) \
        .write.parquet(f"{good}/potential_owner.parquet")
    report = snapshot.snapshot(spark, good, f"{scratch}/out", ["potential_owner"]).first()
    assert (report.rows_read, report.rows_written, report.rows_with_null_key) == (3, 2, 0)
    bad = f"{scratch}/bad"
    spark.createDataFrame([("x", "a", "User")], "task_id string, entity_id string, entity_type string") \
        .write.parquet(f"{bad}/potential_owner.parquet")
    with pytest.raises(snapshot.SchemaMismatch):
        snapshot.snapshot(spark, bad, f"{scratch}/out2", ["potential_owner"])
    assert os.path.isdir(f"{scratch}/out/potential_owner")


def test_jdbc_range_read_options():
    plan = jdbc.RangeRead("TaskEvent", "id", 1, 1_000_000, jdbc.partitions_for(1, 1_000_000, 250_000, 1_000_000))
    # Host and user name made up for the test; nothing connects.
    opts = jdbc.jdbc_options("jdbc:postgresql://db:5432/audit", plan, user="reader")
    assert opts["numPartitions"] == "4" and opts["partitionColumn"] == "id"
    assert opts["driver"] == "org.postgresql.Driver" and opts["user"] == "reader"
    assert jdbc.partitions_for(5, 4, 10, 10) == 1
    assert jdbc.driver_for("jdbc:derby:memory:x") is None


def test_bucketed_snapshot_joins_task_keyed_tables_without_shuffles(spark, sf001, scratch):
    from pyspark.sql import functions as F

    from taskscope.operators.inbox import task_inbox
    from taskscope.sources.tables import read_table
    from tests.helpers import multiset

    names = ["task", "audit_task", "node_log", "task_variable", "variable_log", "potential_owner"]
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        database = f"snap_{os.path.basename(scratch).replace('-', '_')}"
        spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch}/warehouse'")
        snapshot.bucketed_snapshot(spark, sf001, database, 8, names)
        tables = [spark.table(f"{database}.{n}") for n in names]
        inbox = task_inbox(*tables)
        plan = inbox._jdf.queryExecution().executedPlan().toString()
        plain_plan = task_inbox(*[read_table(spark, sf001, n) for n in names]) \
            ._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") < plain_plan.count("Exchange hashpartitioning")
        # The snapshot drops exact repeats, so compare with the inbox of copy-free tables.
        want = task_inbox(*[snapshot.without_copies(read_table(spark, sf001, n), n) for n in names])
        assert multiset(tuple(r) for r in inbox.collect()) == multiset(tuple(r) for r in want.collect())
        assert inbox.where(F.col("task_id").isNull()).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
