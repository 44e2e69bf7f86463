"""Peak loads, release impact, request overviews, change logs and masked copies.

All rows, names and payloads are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from taskscope.jobs import cases as case_jobs
from taskscope.operators import history, inventory, requests
from taskscope.sources import masking
from taskscope.sources.server_export import change_log
from taskscope.sources.snapshot import AUDIT_TABLES
from taskscope.sources.tables import read_table
from tests.helpers import duck


def at(minute):
    return dt.datetime(2026, 3, 1, 12, minute)


def test_peak_load_counts_starts_before_and_ends_not_beside(spark):
    rows = [("a", at(0), at(10)), ("a", at(10), at(20)), ("a", at(10), at(10)), ("a", at(12), None), ("a", at(30), at(5)),
            ("a", at(15), None), ("a", at(16), at(17)), ("never", at(3), at(3)), ("b", at(1), at(2)), ("b", at(1), at(3)), ("b", at(5), None)]
    table = spark.createDataFrame(rows, "container_id string, start_date timestamp, end_date timestamp")
    got = {r.container_id: tuple(r)[1:] for r in history.peak_load(table).collect()}
    assert got == {"a": (4, at(16), 2), "b": (2, at(1), 1), "never": (0, None, 0)}
    assert history.peak_load(table.limit(0)).collect() == []


def test_request_overview_follows_the_newest_request_id(spark):
    tasks = spark.createDataFrame([
        (1, 10, "zoe", "Ready"), (2, 10, "abe", "Reserved"), (3, 11, "old", "Completed"), (4, 12, None, "Created"), (5, 12, "x", "Ready"),
        (6, 13, "y", "Ready")], "id long, process_instance_id long, actual_owner string, status string")
    variables = spark.createDataFrame([
        (1, 1, "requestId", "R"), (2, 2, "requestId", "other"), (9, 2, "requestId", "R"), (3, 3, "requestId", "R"), (4, 4, "requestId", "r"),
        (5, 5, "requestId", "R"), (6, 5, "requestId", None), (7, 6, "RequestId", "R"), (8, 99, "requestId", "no task")],
        "id long, task_id long, name string, value string")
    audits = spark.createDataFrame([(1, at(9)), (2, at(5)), (3, at(1))], "task_id long, due_date timestamp")
    events = spark.createDataFrame([(3, at(8)), (3, at(8)), (1, at(2))], "task_id long, log_time timestamp")
    got = sorted(map(tuple, requests.request_overview(tasks, variables, audits, events).collect()))
    assert got == [("R", 3, 2, 2, ["abe", "zoe"], at(5), at(8)), ("r", 1, 1, 1, [], None, None)]


def test_release_impact_finds_stranded_work(spark):
    def reply(*containers):
        return json.dumps({"container-spec": [
            {"container-id": f"{a}_{v}", "release-id": {"group-id": "g", "artifact-id": a, "version": v}, "status": "STARTED"} for a, v in containers]})

    replies = spark.createDataFrame([(1, "ip-10-0-0-1", "controller", at(1), reply(("loans", "1"), ("cards", "1"))),
                                     (2, "ip-10-0-0-2", "controller", at(1), reply(("cards", "1")))],
                                    "reply_id long, server_id string, source string, polled_at timestamp, payload string")
    hosts = spark.createDataFrame([("10.0.0.1", json.dumps({"artifacts": [
        {"group_id": "g", "artifact_id": a, "version": "2"} for a in ("loans", "cards")]}))], "private_ip string, user_data string")
    instances = spark.createDataFrame([(1, "loans_1", 1), (2, "loans_1", 2), (3, "cards_1", 1), (4, "gone", 0), (5, "done", 3)],
                                      "id long, container_id string, status int")
    tasks = spark.createDataFrame([(1, "Ready"), (1, "Reserved"), (1, "Completed"), (2, "Ready")], "process_instance_id long, status string")
    got = {r.container_id: tuple(r)[1:] for r in inventory.release_impact(hosts, replies, instances, tasks).collect()}
    assert got == {"loans_1": (1, 0, 1, 2, True), "loans_2": (0, 1, 0, 0, False), "cards_1": (2, 1, 1, 0, False),
                   "cards_2": (0, 1, 0, 0, False), "gone": (0, 0, 1, 0, True)}


def test_change_log_compares_with_the_version_right_before(spark):
    rows = [(5, "TASK", '{"ID": 7, "STATUS": "Done", "extra": 1}'), (1, "Task", '{"id": 7, "status": "Ready", "description": null}'),
            (3, "task", '{"id": 7, "status": "ready ", "description": "d"}'), (4, "Task", "[1]"), (2, "Task", '{"id": 8, "status": "Ready"}'),
            (6, "TaskEvent", '{"id": 7, "type": "ADDED"}'), (7, "PeopleAssignments_PotOwners", '{"task_id": 7, "entity_id": "a"}'),
            (8, "PeopleAssignments_PotOwners", '{"task_id": 7, "entity_id": "b"}')]
    log = change_log(spark.createDataFrame(rows, "export_id long, source_table string, record string"))
    assert sorted(map(tuple, log.collect())) == [
        (3, "task", 7, "description", None, "d"), (3, "task", 7, "status", "Ready", "ready "),
        (5, "task", 7, "description", "d", None), (5, "task", 7, "extra", None, "1"), (5, "task", 7, "status", "ready ", "Done")]


USES_SQL = """
SELECT person_id, count(*) FROM (
  SELECT initiator AS person_id FROM process_instance UNION ALL SELECT actual_owner FROM task UNION ALL SELECT created_by FROM task
  UNION ALL SELECT user_id FROM task_event UNION ALL SELECT entity_id FROM potential_owner WHERE entity_type = 'User')
WHERE person_id IS NOT NULL GROUP BY person_id
"""


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_masked_copy_keeps_joins_and_hides_people(spark, request, scratch, folder):
    data = request.getfixturevalue(folder)
    directory = case_jobs.mask_audit_tables(spark, data, f"{scratch}/copy").collect()
    assert sorted((r.person_id, r.uses) for r in directory) == sorted(duck(data, USES_SQL))
    person = {r.alias: r.person_id for r in directory}
    assert len(person) == len(directory) and not set(person) & set(person.values())
    names = spark.createDataFrame(list(person.items()), "alias string, person string")
    for name in AUDIT_TABLES:
        table, copy = read_table(spark, data, name), spark.read.parquet(f"{scratch}/copy/{name}.parquet")
        for column in masking.PERSON_COLUMNS.get(name, ()):  # back to the original through the directory
            copy = copy.join(names.withColumnRenamed("alias", column), column, "left").withColumn(
                column, F.coalesce("person", column)).drop("person")
        hidden = [masking.FREE_TEXT[name]] if name in masking.FREE_TEXT else ["value"] if name == "task_variable" else []
        kept = [c for c in table.columns if c not in hidden]
        assert copy.select(kept).exceptAll(table.select(kept)).isEmpty() and copy.count() == table.count()
        if name in masking.FREE_TEXT:
            assert copy.where(F.col(hidden[0]).isNotNull()).isEmpty()


def test_free_text_variables_lose_their_values(spark):
    rows = [("overview", "a"), (" Comment\t", "b"), ("comments", "c"), (None, "d"), ("stage", None)]
    got = masking.masked("task_variable", spark.createDataFrame(rows, "name string, value string"), "made-up secret").collect()
    assert [r.value for r in got] == [None, None, "c", "d", None]


def test_masking_twice_with_one_secret_is_refused(spark, scratch):
    ids = {"process_instance": ["initiator"], "task": ["actual_owner", "created_by"], "task_event": ["user_id"]}
    alias = spark.range(1).select(masking.alias_of(F.lit("ann"), "made-up secret")).first()[0]
    tables = {name: spark.createDataFrame([("ann",) * len(c), (alias,) * len(c)], ", ".join(f"{x} string" for x in c)) for name, c in ids.items()}
    tables["potential_owner"] = spark.createDataFrame([("crew", "Group")], "entity_id string, entity_type string")
    with pytest.raises(ValueError, match="another"):
        masking.mask_tables(tables, f"{scratch}/copy", "made-up secret")
