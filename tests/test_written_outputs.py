"""Jobs that write files: what they write reads back exactly."""

import json
import os

from tests.helpers import multiset


def test_export_lines_are_in_page_order(spark, sf001, scratch):
    from taskscope.jobs.outputs import inbox_export_sorted

    out = f"{scratch}/export"
    placed = inbox_export_sorted(spark, sf001, out_dir=out)
    lines = []
    for part in sorted(f for f in os.listdir(out) if f.startswith("part-")):
        with open(f"{out}/{part}", encoding="utf-8") as text:
            lines += [json.loads(line) for line in text if line.strip()]
    ordered = [json.loads(r.raw) for r in placed.orderBy("position").collect()]
    assert lines == ordered
    keys = [(-row[11], row[0], row[9] is None, row[9] or 0) for row in lines]
    assert keys == sorted(keys)  # newest modification first, then task id, then SLA date


def test_event_records_round_trip(spark, sf001, scratch):
    from taskscope.jobs.outputs import task_event_records

    out = f"{scratch}/records"
    records = task_event_records(spark, sf001, out_dir=out)
    written = []
    for part in sorted(f for f in os.listdir(out) if f.startswith("part-")):
        with open(f"{out}/{part}", encoding="utf-8") as text:
            written += [json.loads(line) for line in text if line.strip()]
    assert all(set(w) == {"taskId", "id", "logTime", "type", "value", "userId"} for w in written)
    got = [(w["taskId"], w["id"], w["logTime"], w["type"], w["value"], w["userId"]) for w in written]
    assert multiset(got) == multiset(tuple(r) for r in records.collect())


def test_items_and_quarantine_cover_every_payload(spark, sf001, scratch):
    from taskscope.jobs.items import load_work_item_items
    from tests.helpers import duck

    out = f"{scratch}/items"
    items = load_work_item_items(spark, sf001, out_dir=out)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    ids_with_items = {r.id for r in items.select("id").distinct().collect()}
    quarantined = {r.id: r.reason for r in quarantine.collect()}
    assert not ids_with_items & set(quarantined)
    empty = {r[0] for r in duck(sf001, "SELECT id FROM item_payload WHERE trim(payload) = '[]'")}
    every = {r[0] for r in duck(sf001, "SELECT id FROM item_payload")}
    assert ids_with_items | set(quarantined) | empty == every
    assert set(quarantined.values()) <= {"NULL_PAYLOAD", "BAD_JSON", "NOT_A_LIST"}


def test_skip_snapshot_marks_only_skipped_tasks(spark, sf001, scratch):
    from taskscope.jobs.tasks import skip_tasks
    from taskscope.sources.tables import read_table

    out = f"{scratch}/skips"
    outcomes = skip_tasks(spark, sf001, out_dir=out)
    skipped = {r.task_id for r in outcomes.where("outcome = 'SKIPPED'").collect()}
    before = {r.id: r.status for r in read_table(spark, sf001, "task").collect()}
    after = {r.id: r.status for r in spark.read.parquet(f"{out}/task_snapshot").collect()}
    assert set(after) == set(before)
    assert all(after[t] == ("Obsolete" if t in skipped else before[t]) for t in before)
    assert skipped and all(before[t] == "Ready" for t in skipped)
