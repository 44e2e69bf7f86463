"""Importing a server's own tables. All records are made up for the tests."""

import datetime as dt

from taskscope.sources.server_export import import_export


def test_newest_versions_names_in_any_case_and_quarantine(spark, scratch):
    rows = [
        (9, "Task", '{"id": 1, "status": "Ready", "actualOwner_id": "ann", "workItemId": 4}'),
        (12, "TASK", '{"ID": 1, "STATUS": "Completed", "ACTUALOWNER_ID": null, "WORKITEMID": 4}'),
        (10, "task", '{"id": 1, "status": "Reserved"}'),
        (11, "AuditTaskImpl", '{"id": 7, "taskId": 1, "dueDate": 1772366400000}'),
        (13, "PeopleAssignments_PotOwners", '{"task_id": 1, "entity_id": "ann"}'),
        (14, "PeopleAssignments_PotOwners", '{"task_id": 1, "entity_id": "ann"}'),
        (20, "Task", None), (21, "Task", '{"id": 2, "sta'), (22, "Task", "[1]"), (23, "Audit", '{"id": 1}'),
        (24, "Task", '{"id": null}'), (25, "PeopleAssignments_PotOwners", '{"id": 1, "entity_id": "x"}'), (26, "Task", '{"id": 3} x'),
    ]
    tables = import_export(spark.createDataFrame(rows, "export_id long, source_table string, record string"), f"{scratch}/out")
    task, = tables["task"].collect()
    assert (task.id, task.status, task.actual_owner, task.work_item_id, task.description) == (1, "Completed", None, 4, None)
    audit, = tables["audit_task"].collect()
    assert (audit.task_id, audit.due_date, audit.last_modification_date) == (1, dt.datetime(2026, 3, 1, 12), None)
    assert tables["potential_owner"].count() == 2 and tables["task_event"].count() == 0
    reasons = {r.export_id: r.reason for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()}
    assert reasons == {20: "NULL_RECORD", 21: "NOT_AN_OBJECT", 22: "NOT_AN_OBJECT", 23: "UNKNOWN_TABLE", 24: "NO_ID",
                       25: "NO_ID", 26: "NOT_AN_OBJECT"}
