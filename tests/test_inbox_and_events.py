"""The inbox and the event feed on hand-built tables covering the awkward cases."""

import datetime as dt
import json
import math

import pytest

from taskscope.operators import events as ev
from taskscope.operators import inbox as ib
from taskscope.sources import sinks

UTC = dt.timezone.utc


def ts(day, hour=0, second=0):
    return dt.datetime(2026, 1, day, hour, 0, second, tzinfo=UTC)


@pytest.fixture(scope="module")
def tables(spark):
    task = spark.createDataFrame([
        (1, 100, 1001, "Check the collateral", "Ready", None),
        (2, 200, 1002, "Second", "Reserved", "u1"),
        (3, 100, 1003, None, "Ready", None),      # no audit row
        (4, 300, 1004, "No node rows", "Ready", None),
    ], "id long, process_instance_id long, work_item_id long, description string, "
       "status string, actual_owner string")
    audit = spark.createDataFrame([
        (1, ts(20), ts(10)), (2, None, ts(11)), (4, ts(5), ts(6)), (99, ts(1), ts(1)),
    ], "task_id long, due_date timestamp, last_modification_date timestamp")
    node_log = spark.createDataFrame([
        (10, 1001, ts(15)), (11, 1001, None),  # entered and left: task 1 appears twice
        (12, 1002, ts(16)), (13, None, ts(17)),
    ], "id long, work_item_id long, sla_due_date timestamp")
    tv = spark.createDataFrame([
        (1, 1, "requestId", "1"), (2, 1, "requestId", "2"), (3, 1, "facilityId", "2"),
        (4, 1, "taskType", "T"), (5, 1, "taskType", None), (6, 2, "partyId", "3"),
        (7, 2, "PartyId", "x"),
    ], "id long, task_id long, name string, value string")
    vl = spark.createDataFrame([
        (1, 100, "stage", "intake"), (2, 100, "stage", "review"), (3, 200, "count", "5"),
        (3, 200, "count", "5"),  # delivered twice
        (4, 100, "count", "7"),
    ], "id long, process_instance_id long, variable_id string, value string")
    po = spark.createDataFrame([
        (1, "zoe"), (1, "risk_desk"), (1, "Credit Team"), (1, "Credit Team"),
    ], "task_id long, entity_id string")
    return task, audit, node_log, tv, vl, po


def test_inbox_rows_fan_out_drop_and_use_own_process(tables):
    rows = ib.task_inbox(*tables).collect()
    by_task = {}
    for r in rows:
        by_task.setdefault(r.task_id, []).append(r)
    assert sorted(by_task) == [1, 2]  # 3 has no audit row, 4 no node rows
    assert len(by_task[1]) == 2
    first = by_task[1][0]
    assert first.request_id == "2" and first.facility_id == "2" and first.task_type is None
    assert first.stage == "review" and first.counter == "7"
    assert first.potential_owners == "Credit Team, Credit Team, risk_desk, zoe"
    second = by_task[2][0]
    assert second.party_id == "3" and second.stage is None and second.counter == "5"
    assert second.potential_owners is None
    assert [c for c in ib.task_inbox(*tables).columns] == ib.INBOX_COLUMNS


def test_inbox_row_as_raw_list_has_dates_in_milliseconds(tables):
    raw = [json.loads(r.raw) for r in sinks.raw_list(ib.task_inbox(*tables)).collect()]
    row = next(r for r in raw if r[0] == 1 and r[9] is not None)
    assert row[1] == "Check the collateral" and row[3] == "2"
    assert row[9] == int(ts(15).timestamp() * 1000) and row[10] == int(ts(20).timestamp() * 1000)
    assert row[12] == "Ready" and row[13] is None


@pytest.fixture(scope="module")
def feed_tables(spark):
    events = spark.createDataFrame([
        (310, 61, ts(1, 10), "STARTED", "mara"),
        (320, 62, ts(1, 11), "ACTIVATED", "mara"),
        (320, 62, ts(1, 11), "ACTIVATED", "mara"),      # delivered twice
        (330, 62, ts(1, 12), "CLAIMED", "mara"),        # not a feed type
        (340, 63, ts(1, 13), "STARTED", None),
        (350, 64, ts(1, 14), "COMPLETED", "u2"),        # task without requestId
    ], "id long, task_id long, log_time timestamp, type string, user_id string")
    tv = spark.createDataFrame([
        (1, 61, "requestId", "loan"), (2, 62, "requestId", "card"), (3, 62, "requestId", "card-b"),
        (4, 63, "requestId", None), (5, 64, "requestid", "other"),
    ], "id long, task_id long, name string, value string")
    return events, tv


def test_feed_pairs_every_version_and_latest_only_one(feed_tables):
    rows = sorted((r.id, r.value) for r in ev.event_feed(*feed_tables).collect())
    assert rows == [(310, "loan"), (320, "card"), (320, "card-b"), (340, None)]
    latest = sorted((r.id, r.value) for r in ev.event_feed(*feed_tables, latest_only=True).collect())
    assert latest == [(310, "loan"), (320, "card-b"), (340, None)]


def test_latest_events_rank_newest_first_per_user(feed_tables):
    top = ev.latest_events(ev.event_feed(*feed_tables), k=2).collect()
    got = sorted((r.user_id, r.rank, r.id, r.value) for r in top)
    assert got == [("mara", 1, 320, "card"), ("mara", 2, 320, "card-b")]
    assert ev.latest_events(ev.event_feed(*feed_tables), k=2, users=["u2"]).count() == 0


def test_records_keep_exact_ids_and_null_fields(spark):
    df = spark.createDataFrame([(27, 2 ** 60 + 1, ts(1), "ACTIVATED", None, "u")],
                               "task_id long, id long, log_time timestamp, type string, "
                               "value string, user_id string")
    rec = json.loads(sinks.typed_records(df, {"taskId": "task_id", "id": "id", "logTime": "log_time",
                                              "value": "value"}).first().record)
    assert rec == {"taskId": 27, "id": 2 ** 60 + 1, "logTime": int(ts(1).timestamp() * 1000),
                   "value": None}


def test_cycle_times_use_first_activation_and_last_completion(spark):
    df = spark.createDataFrame([
        (1, ts(1, 0), "ACTIVATED"), (1, ts(1, 1), "ACTIVATED"), (1, ts(1, 2), "COMPLETED"),
        (1, ts(1, 3), "COMPLETED"), (2, ts(1, 5), "COMPLETED"), (3, ts(1, 5), "ACTIVATED"),
    ], "task_id long, log_time timestamp, type string")
    got = {r.task_id: r.cycle_seconds for r in ev.cycle_times(df).collect()}
    assert got == {1: 3 * 3600, 2: None}


def test_wait_quantiles_lie_within_the_allowed_ranks(spark, sf001):
    from taskscope.jobs.events import approx_wait_time_quantiles
    from tests.helpers import duck
    waits = duck(sf001, """
        SELECT t.container_id, (epoch_us(min(e.log_time)) - epoch_us(t.created_on)) / 1e6 AS w
        FROM task t JOIN task_event e ON e.task_id = t.id AND e.type = 'STARTED'
        GROUP BY t.id, t.container_id, t.created_on""")
    by_container = {}
    for c, w in waits:
        by_container.setdefault(c, []).append(w)
    rows = approx_wait_time_quantiles(spark, sf001).collect()
    assert {r.container_id for r in rows} == set(by_container)
    for r in rows:
        values = sorted(by_container[r.container_id])
        n = len(values)
        assert r.waits == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] - 1e-6 <= got <= values[hi - 1] + 1e-6


def test_distinct_users_within_five_percent(spark, sf001):
    from taskscope.jobs.events import approx_distinct_event_users
    from tests.helpers import duck
    exact = {c: (u, e) for c, u, e in duck(sf001, """
        SELECT t.container_id, count(DISTINCT e.user_id), count(DISTINCT e.id)
        FROM task_event e JOIN task t ON t.id = e.task_id GROUP BY t.container_id""")}
    rows = approx_distinct_event_users(spark, sf001).collect()
    assert {r.container_id for r in rows} == set(exact)
    for r in rows:
        users, events = exact[r.container_id]
        assert r.events == events
        assert abs(r.users - users) <= 0.05 * users


def test_every_inbox_column_stands_in_its_place(spark):
    """One task with another value in each column, written as a raw list with ids as doubles."""
    due, changed, sla = ts(21), ts(19), ts(20)
    task = spark.createDataFrame([(640, 31, 77, "Ask for papers", "Reserved", "jonas")],
                                 "id long, process_instance_id long, work_item_id long, "
                                 "description string, status string, actual_owner string")
    audit = spark.createDataFrame([(640, due, changed)], "task_id long, due_date timestamp, last_modification_date timestamp")
    node_log = spark.createDataFrame([(5, 77, sla)], "id long, work_item_id long, sla_due_date timestamp")
    task_values = {"taskType": "review", "requestId": "loan-9", "facilityId": "north", "partyId": "Weber", "overview": "two pages"}
    tv = spark.createDataFrame([(i, 640, *pair) for i, pair in enumerate(task_values.items())],
                               "id long, task_id long, name string, value string")
    vl = spark.createDataFrame([(8, 31, "count", "12"), (9, 31, "stage", "papers")],
                               "id long, process_instance_id long, variable_id string, value string")
    po = spark.createDataFrame([(640, "jonas"), (640, "Back Office")], "task_id long, entity_id string")
    raw = json.loads(sinks.raw_list(ib.task_inbox(task, audit, node_log, tv, vl, po), ids_as_double=True).first().raw)
    assert raw == [640.0, "Ask for papers", "review", "loan-9", "north", "Weber", "papers", "two pages", "12",
                   *[int(d.timestamp() * 1000) for d in (sla, due, changed)], "Reserved", "jonas", "Back Office, jonas"]


def test_with_sla_latest_only_keeps_the_newest_node_row(tables):
    task, _, node_log, *_ = tables
    node_log = node_log.selectExpr("*", "'HumanTaskNode' AS node_type", "0 AS type")
    every = sorted((r.id, r.node_log_id) for r in ib.with_sla(task, node_log).collect())
    latest = sorted((r.id, r.node_log_id, r.sla_due_date)
                    for r in ib.with_sla(task, node_log, latest_only=True).collect())
    assert every == [(1, 10), (1, 11), (2, 12)]
    assert latest == [(1, 11, None), (2, 12, ts(16).replace(tzinfo=None))]
