"""Latest values, wide variables, change tracking, positions and pages on small
hand-built tables, against brute-force answers computed in Python."""

import datetime as dt
import random

from pyspark.sql import functions as F

from taskscope.operators import ordering as od
from taskscope.operators import variables as var

TV = "id long, task_id long, name string, value string"


def test_latest_null_stays_null_and_arrival_order_does_not_matter(spark):
    rows = [(3, 1, "requestId", None), (1, 1, "requestId", "R1"), (2, 1, "requestId", "R2"),
            (5, 2, "requestId", "R9"), (4, 2, "requestId", None), (6, 1, "requestid", "x")]
    df = spark.createDataFrame(rows, TV).repartition(3)
    got = {(r.task_id, r.name): (r.value, r.latest_id)
           for r in var.latest_value(df, ["task_id", "name"]).collect()}
    assert got == {(1, "requestId"): (None, 3), (2, "requestId"): ("R9", 5),
                   (1, "requestid"): ("x", 6)}


def test_latest_rows_keeps_whole_newest_row_once_with_copies(spark):
    rows = [(1, 10, "stage", "a"), (2, 10, "stage", "b"), (2, 10, "stage", "b"),
            (3, 11, "stage", None)]
    df = spark.createDataFrame(rows, "id long, pid long, variable_id string, value string")
    got = sorted(tuple(r) for r in var.latest_rows(df, ["variable_id", "pid"]).collect())
    assert got == [(2, 10, "stage", "b"), (3, 11, "stage", None)]


def test_variables_wide_exact_names_and_counts(spark):
    rows = [(1, 1, "taskType", "A"), (2, 1, "taskType", "B"), (3, 1, "taskType ", "C"),
            (4, 1, "overview", None), (5, 2, "partyId", "P1")]
    df = spark.createDataFrame(rows, TV)
    got = {r.task_id: r.asDict() for r in var.task_variables_wide(df).collect()}
    assert got[1]["task_type"] == "B" and got[1]["overview"] is None
    assert got[1]["variable_count"] == 3
    assert got[2]["party_id"] == "P1" and got[2]["task_type"] is None


def test_changes_treat_null_transitions_as_changes(spark):
    rows = [(1, 1, "requestId", "R1"), (2, 1, "requestId", "R1"), (3, 1, "requestId", None),
            (4, 1, "requestId", None), (5, 1, "requestId", "R1"), (6, 2, "requestId", None)]
    df = spark.createDataFrame(rows, TV).select("id", "task_id", "value")
    got = sorted((r.id, r.previous_value) for r in var.changes(df, "task_id").collect())
    assert got == [(1, None), (3, "R1"), (5, None), (6, None)]


def test_previous_value_spreads_a_hot_group_and_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        group = 0 if i % 3 else rnd.randint(1, 40)  # group 0 holds two thirds of the rows
        rows.append((i, group, rnd.choice(["a", "b", None])))
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "id long, g long, v string").repartition(5)
    got = {r.id: (r.has_previous, r.previous_value)
           for r in od.previous_value(df, ["g"], "id", "v").collect()}
    expected = {}
    for g in {r[1] for r in rows}:
        members = sorted(r for r in rows if r[1] == g)
        for k, r in enumerate(members):
            expected[r[0]] = (k > 0, members[k - 1][2] if k else None)
    assert got == expected


def test_with_position_matches_sorted_order_and_is_dense(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice([None, 1, 2, 3]), rnd.randint(0, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, a long, b long").repartition(7)
    keys = [od.sort_key("a"), od.sort_key("b", False), od.sort_key("id")]
    got = [r.id for r in od.with_position(df, keys).orderBy("position").collect()]
    want = [r[0] for r in sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, -r[2], r[0]))]
    assert got == want
    positions = sorted(r.position for r in od.with_position(df, keys).collect())
    assert positions == list(range(1, 2001))


def test_pages_concatenate_to_the_whole_order_on_both_paths(spark, monkeypatch):
    rows = [(i, i % 7, None if i % 11 == 0 else i % 5) for i in range(230)]
    df = spark.createDataFrame(rows, "id long, a long, b long")
    keys = [od.sort_key("b"), od.sort_key("a", False), od.sort_key("id")]
    whole = [r.id for r in df.orderBy(*keys).collect()]
    for limit in (od.TOP_K_ROW_LIMIT, 0):  # top-k path, then the global-position path
        monkeypatch.setattr(od, "TOP_K_ROW_LIMIT", limit)
        pages = []
        for p in range(6):
            page = od.page(df, keys, p, 50, position="position").orderBy("position").collect()
            assert [r.position for r in page] == list(range(p * 50 + 1, p * 50 + 1 + len(page)))
            pages += [r.id for r in page]
        assert pages == whole  # page 5 is past the end and empty


def test_drop_copies_keeps_one_of_each(spark):
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(1, t), (1, t), (2, t)], "id long, log_time timestamp")
    assert var.drop_copies(df, ["id"]).count() == 2
    assert var.drop_copies(df, ["id"]).where(F.col("id") == 1).count() == 1
