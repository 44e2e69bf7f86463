"""Task judgements, work-item payloads and fleet inventories on hand-built rows."""

import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taskscope.operators import inventory as inv
from taskscope.operators import items as it
from taskscope.operators import tasks as tk

TASK = "id long, container_id string, status string, skippable boolean, actual_owner string"


@pytest.fixture(scope="module")
def task(spark):
    return spark.createDataFrame([
        (1, "c1", "Ready", True, None),
        (2, "c1", "Reserved", True, "u1"),
        (3, "c2", "Ready", False, "u1"),
        (4, "c1", "Ready", True, "u2"),
    ], TASK)


@pytest.fixture(scope="module")
def owners(spark):
    return spark.createDataFrame([(1, "grp_a"), (1, "grp_a"), (4, "u3"), (2, "grp_a")],
                                 "task_id long, entity_id string")


def test_each_skip_outcome_and_first_skip_wins(spark, task, owners):
    requests = spark.createDataFrame([
        (1, 9, None, "u1"),       # unknown task
        (2, 1, "c2", "grp_a"),    # wrong container
        (3, 1, None, "u9"),       # not an owner
        (4, 3, "c2", "u1"),       # not skippable
        (5, 2, "c1", "u1"),       # not Ready
        (6, 1, "c1", "grp_a"),    # skipped
        (7, 1, None, "grp_a"),    # already skipped by request 6
        (8, 4, None, "u3"),       # potential owner, skipped
        (9, 4, None, "grp"),      # groups are not expanded
    ], "request_id long, task_id long, container_id string, user_id string")
    got = {r.request_id: r.outcome for r in tk.skip_outcomes(requests, task, owners).collect()}
    assert got == {1: "NOT_FOUND", 2: "NOT_FOUND", 3: "DENIED", 4: "NOT_SKIPPABLE",
                   5: "INVALID_STATE", 6: "SKIPPED", 7: "INVALID_STATE", 8: "SKIPPED",
                   9: "DENIED"}
    after = {r.id: r.status for r in tk.after_skips(task, tk.skip_outcomes(requests, task, owners))
             .collect()}
    assert after == {1: "Obsolete", 2: "Reserved", 3: "Ready", 4: "Obsolete"}


def test_task_details_found_and_not_found(spark, task, owners):
    tv = spark.createDataFrame([(1, 1, "a", "x"), (2, 1, "a", None), (3, 1, "b", "y")],
                               "id long, task_id long, name string, value string")
    requests = spark.createDataFrame([(1, 1, None), (2, 1, "c9"), (3, 7, None), (4, 3, "c2")],
                                     "request_id long, task_id long, container_id string")
    got = {r.request_id: r for r in tk.task_details(requests, task, tv, owners).collect()}
    assert got[1].found and got[1].potential_owners == ["grp_a", "grp_a"]
    assert got[1].variables == {"a": None, "b": "y"}
    assert not got[2].found and got[2].status is None and got[2].variables is None
    assert not got[3].found
    assert got[4].found and got[4].potential_owners == [] and got[4].variables == {}


# Payloads made up for the test; several are deliberately broken or not arrays.
PAYLOADS = [
    (1, "photos", '[{"seq": 0, "code": "A", "qty": 2, "tags": ["x"]}, {"seq": 1, "title": "é 書類"}]'),
    (2, "photos", " \n [] \t"),
    (3, "photos", '{"seq": 0}'),
    (4, "photos", '[{"seq": 0, "code": "A"'),
    (5, "photos", None),
    (6, None, "[1, 2]"),
    (7, "  padded ", '\n  [ {"seq": 5, "price": 2} ]\n'),
    (8, "photos", "42"),
]


@pytest.fixture(scope="module")
def payloads(spark):
    return spark.createDataFrame(PAYLOADS, "id long, name string, payload string")


def test_loader_results_report_first_failure(payloads):
    got = {r.id: (r.no_of_items, r.error) for r in it.loader_results(payloads).collect()}
    assert got == {1: (2, None), 2: (0, None), 3: (None, "NOT_A_LIST"), 4: (None, "BAD_JSON"),
                   5: (None, "NULL_PAYLOAD"), 6: (None, "MISSING_NAME"), 7: (1, None),
                   8: (None, "NOT_A_LIST")}


def test_decode_items_and_quarantine(payloads):
    items, quarantine = it.decode_items(payloads)
    rows = sorted((r.id, r.pos, r.seq, r.code, r.title, r.qty, r.price, r.tags)
                  for r in items.collect())
    assert rows == [(1, 0, 0, "A", None, 2, None, ["x"]), (1, 1, 1, None, "é 書類", None, None, None),
                    (6, 0, None, None, None, None, None, None), (6, 1, None, None, None, None, None, None),
                    (7, 0, 5, None, None, None, 2.0, None)]
    reasons = {r.id: r.reason for r in quarantine.collect()}
    assert reasons == {3: "NOT_A_LIST", 4: "BAD_JSON", 5: "NULL_PAYLOAD", 8: "NOT_A_LIST"}


def test_user_handler_binds_results_and_captures_failures(payloads):
    def handler(params):
        if params["name"].strip() == "padded":
            raise RuntimeError("remote host refused")  # a failing handler, made up for the test
        return {"summary": params["name"].upper(), "size": len(params["payload"] or "")}

    out = T.StructType([T.StructField("summary", T.StringType()),
                        T.StructField("size", T.LongType())])
    got = {r.id: (r.summary, r.size, r.error) for r in it.apply_handler(
        payloads, handler, {"name": "name", "payload": "payload"}, out, required=["name"]).collect()}
    assert got[1][0] == "PHOTOS" and got[1][2] is None
    assert got[6] == (None, None, "MISSING_NAME")
    assert got[7][2].startswith("RuntimeError")


def _reply(server, source, polled, payload, reply_id):
    return (reply_id, server, source, polled, payload)


def _containers(*releases, shape="server"):
    items = [{"container-id": f"{a}_{v}", "release-id": {"group-id": g, "artifact-id": a,
                                                         "version": v}, "status": "STARTED"}
             for g, a, v in releases]
    if shape == "server":
        return json.dumps({"type": "SUCCESS", "result": {"containers": {"container": items}}})
    return json.dumps({"server-id": "x", "container-spec": items})


@pytest.fixture(scope="module")
def replies(spark):
    import datetime as dt
    t = [dt.datetime(2026, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 6)]
    rows = [
        _reply("ip-10-0-0-1", "server", t[0], _containers(("g", "a", "1.0")), 1),
        _reply("ip-10-0-0-1", "server", t[1], _containers(("g", "a", "2.0"), ("g", "a", "1.5"),
                                                          ("g", "b", "1.0")), 2),
        _reply("ip-10-0-0-1", "server", t[2], '{"type": "FAILURE", "msg": "down"}', 3),
        _reply("ip-10-0-0-2", "controller", t[0], _containers(("g", "a", " 1.5 "), shape="c"), 4),
        _reply("ip-10-0-0-3", "server", t[0], _containers(), 5),
        # A truncated reply, made up for the test.
        _reply("ip-10-0-0-4", "server", t[3], '{"type": "SUCCESS", "result": {"contai', 6),
        _reply("ip-10-0-0-4", "server", t[4], None, 7),
    ]
    return (spark.createDataFrame(
        rows, "reply_id long, server_id string, source string, polled_at timestamp, payload string"))


def test_current_inventory_and_last_listed_version(replies):
    cur = sorted((r.server_id, r.pos, r.version) for r in inv.current_inventory(replies).collect())
    assert cur == [("ip-10-0-0-1", 0, "2.0"), ("ip-10-0-0-1", 1, "1.5"), ("ip-10-0-0-1", 2, "1.0"),
                   ("ip-10-0-0-2", 0, " 1.5 ")]
    versions = dict((r.server_id, r.version) for r in inv.deployed_version(replies, "g", "a").collect())
    assert versions == {"ip-10-0-0-1": "1.5", "ip-10-0-0-2": " 1.5 ", "ip-10-0-0-3": ""}


def test_release_plan_decides_per_server(spark, replies):
    manifest = json.dumps({"artifacts": [{"group_id": "g", "artifact_id": "a", "version": "1.5"},
                                         {"group_id": "g", "artifact_id": "a", "version": "1.5"}]})
    hosts = spark.createDataFrame(
        [("10.0.0.1", manifest), ("10.0.0.2", manifest.replace("1.5", "1.6")),
         ("10.0.0.3", manifest), ("10.0.0.9", manifest),
         ("10.0.0.4", "#!/bin/sh\necho hi")],  # a shell script instead of a manifest, made up
        "private_ip string, user_data string")
    got = sorted(tuple(r) for r in inv.release_plan(hosts, replies).collect())
    assert got == [
        ("ip-10-0-0-1", "g", "a", "REPLACE", "1.5", "a_1.5"),
        ("ip-10-0-0-2", "g", "a", "DEPLOY", "1.6", "a_1.6"),
        ("ip-10-0-0-2", "g", "a", "UNDEPLOY", "1.5", "a_1.5"),
        ("ip-10-0-0-3", "g", "a", "DEPLOY", "1.5", "a_1.5"),
    ]


def test_container_drift_matches_brute_force_and_avoids_pair_products(spark):
    import datetime as dt
    import random
    rnd = random.Random(5)
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    catalogue = [("g", f"a{i}", "1.0") for i in range(12)]
    rows, listing = [], {}
    for s in range(30):
        chosen = [] if s == 7 else rnd.sample(catalogue, rnd.randint(0, 12))
        if s == 3:
            chosen = catalogue[:1]  # a container listed by one server only
        listing[f"ip-s{s}"] = {f"{a}_{v}" for _, a, v in chosen}
        rows.append(_reply(f"ip-s{s}", "server", t, _containers(*chosen), s))
    df = spark.createDataFrame(
        rows, "reply_id long, server_id string, source string, polled_at timestamp, payload string")
    drift = inv.container_drift(df)
    plan = drift._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    everything = set().union(*listing.values())
    want = sorted((s, c) for s in listing for c in everything if c not in listing[s])
    assert sorted(tuple(r) for r in drift.collect()) == want


def test_version_skew_trims_and_ignores_case(replies):
    got = [tuple(r) for r in inv.version_skew(replies).collect()]
    assert got == [("g", "a", ["1.5", "2.0"], 2)]


def test_payload_files_decode_like_payload_columns(spark, scratch):
    from taskscope.sources.payload_files import read_payload_files

    folder = f"{scratch}/payloads"
    os.makedirs(folder)
    # Files made up for the test: an array, an object and a truncated document.
    texts = {"a.json": '[{"seq": 0, "code": "A"}, {"seq": 1}]\n', "b.json": '{"seq": 0}',
             "c.json": '[{"seq": 0'}
    for name, text in texts.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8") as out:
            out.write(text)
    files = read_payload_files(spark, folder)
    items, quarantine = it.decode_items(files, key="path")
    assert sorted((r.path.rsplit("/", 1)[1], r.pos, r.seq) for r in items.collect()) == \
        [("a.json", 0, 0), ("a.json", 1, 1)]
    assert sorted((r.path.rsplit("/", 1)[1], r.reason) for r in quarantine.collect()) == \
        [("b.json", "NOT_A_LIST"), ("c.json", "BAD_JSON")]


def test_open_work_operators_on_boundaries(spark):
    import datetime as dt

    utc = dt.timezone.utc
    as_of = dt.datetime(2026, 10, 1, tzinfo=utc)
    task = spark.createDataFrame([
        (1, 10, "Ready", None, "c1"), (2, 10, "Completed", "u1", "c1"), (3, 10, "Suspended", "u2", "c2"),
        (4, 11, "Created", None, "c2"), (5, 12, "Reserved", "u1", "c1"),
    ], "id long, process_instance_id long, status string, actual_owner string, container_id string")
    audit = spark.createDataFrame([
        (1, as_of - dt.timedelta(days=3, seconds=1)), (3, as_of), (4, as_of - dt.timedelta(days=9)),
        (5, None),
    ], "task_id long, due_date timestamp")
    overdue = {r.task_id: r.days_overdue for r in tk.overdue(
        task, audit, as_of, ("Ready", "Reserved", "InProgress", "Suspended")).collect()}
    assert overdue == {1: 3}  # due exactly at the instant is not overdue; Created is not open here
    pi = spark.createDataFrame([(10, "c1", "p", 1), (11, "c2", "p", 1), (12, "c1", "p", 2),
                                (13, "c3", "p", 1)],
                               "id long, container_id string, process_id string, status int") \
        .withColumn("start_date", F.current_timestamp())
    active = {r.process_instance_id: (r.open_tasks, r.open_task_ids)
              for r in tk.active_instances(pi, task).collect()}
    assert active == {10: (2, [1, 3]), 11: (1, [4]), 13: (0, [])}
    owners = spark.createDataFrame([(1, "g1", "Group"), (1, "g1", "Group"), (5, "g1", "Group"),
                                    (2, "u9", "User"), (3, "g1", "Group")],
                                   "task_id long, entity_id string, entity_type string")
    load = {r.entity_id: r.open_tasks for r in tk.owner_workload(task, owners).collect()}
    assert load == {"g1": 2}  # task 1 counted once; Completed and Suspended tasks are not open


def test_sla_breaches_need_a_left_row_after_the_due_date(spark):
    import datetime as dt

    t = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    nodes = spark.createDataFrame([
        (1, 1, 1, t + dt.timedelta(seconds=90.5), 7, t),
        (2, 1, 0, t + dt.timedelta(days=1), 7, t),        # entered, not left
        (3, 1, 1, t, 8, t),                               # left exactly on time
        (4, 1, 1, t + dt.timedelta(days=1), None, t),     # not a human task
        (5, 1, 1, t + dt.timedelta(days=1), 9, None),     # no SLA date
    ], "id long, process_instance_id long, type int, log_date timestamp, work_item_id long, "
       "sla_due_date timestamp")
    assert [(r.node_log_id, r.late_seconds) for r in tk.sla_breaches(nodes).collect()] == [(1, 90)]
