"""The inbox on randomly generated audit tables matches its SQL statement."""

import datetime as dt
import os
import random

import pytest

from taskscope.jobs import inbox
from taskscope.sources.tables import TABLES
from tests.helpers import assert_same

UTC = dt.timezone.utc
NAMES = ["taskType", "requestId", "facilityId", "partyId", "overview", "requestid", "partyId "]


def _t(rnd):
    return dt.datetime(2026, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=rnd.randint(0, 10_000_000))


def _tables(rnd):
    tasks = list(range(1, rnd.randint(5, 30)))
    processes = [1, 2, 3]
    task = [(t, rnd.choice(processes), 1000 + t, "task", rnd.choice([None, f"d{t}", " pad"]),
             rnd.choice(["Ready", "Reserved", "Completed"]), rnd.choice([None, "u1", "u2"]), None,
             rnd.random() < 0.5, "c1", 1, _t(rnd)) for t in tasks]
    audit = [(t, 1, "Ready", _t(rnd), rnd.choice([None, _t(rnd)]), _t(rnd))
             for t in tasks if rnd.random() < 0.85]
    node_id = iter(range(1, 10_000))
    node = []
    for t in tasks:
        for _ in range(rnd.choice([0, 1, 1, 2, 3])):
            node.append((next(node_id), 1, "p", "n", "n", "n", "HumanTaskNode", rnd.randint(0, 1),
                         _t(rnd), 1000 + t, rnd.choice([None, _t(rnd)])))
    node.append((next(node_id), 1, "p", "n", "n", "n", "StartNode", 0, _t(rnd), None, None))
    ids = rnd.sample(range(1, 100_000), 200)
    tv = [(ids.pop(), rnd.choice(tasks), 1, rnd.choice(NAMES), rnd.choice([None, "1", "2", "R1"]),
           0, _t(rnd)) for _ in range(rnd.randint(0, 60))]
    vl = []
    for _ in range(rnd.randint(0, 40)):
        row = (ids.pop(), rnd.choice(processes), "p", "v", rnd.choice(["stage", "count", "Stage"]),
               rnd.choice([None, "a", "n/a", "3"]), None, _t(rnd), "c1")
        vl += [row] * rnd.choice([1, 1, 2])  # some rows delivered twice
    po = []
    for t in tasks:
        for _ in range(rnd.choice([0, 1, 2, 3])):
            po.append((t, rnd.choice(["g1", "g2", "u1", "U1"]), "Group"))
    return {"task": task, "audit_task": audit, "node_log": node, "task_variable": tv,
            "variable_log": vl, "potential_owner": po}


@pytest.mark.parametrize("seed", range(6))
def test_inbox_matches_sql_on_random_tables(spark, scratch, seed):
    rnd = random.Random(seed)
    folder = f"{scratch}/tables"
    os.makedirs(folder)
    for name, rows in _tables(rnd).items():
        path = f"{folder}/{name}.parquet"
        spark.createDataFrame(rows, TABLES[name].schema).coalesce(1).write.parquet(path)
    # DuckDB reads the part files of each table folder.
    sql_folder = f"{scratch}/flat"
    os.makedirs(sql_folder)
    for name in TABLES:
        if os.path.isdir(f"{folder}/{name}.parquet"):
            part = next(f for f in os.listdir(f"{folder}/{name}.parquet") if f.endswith(".parquet"))
            os.symlink(f"{folder}/{name}.parquet/{part}", f"{sql_folder}/{name}.parquet")
    assert_same(inbox.task_inbox(spark, folder), duck_subset(sql_folder, inbox.TASK_INBOX_SQL))


def duck_subset(folder, sql):
    import duckdb
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in ["task", "audit_task", "node_log", "task_variable", "variable_log", "potential_owner"]:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con.sql(sql).fetchall()

