"""Comparison helpers: results as multisets of plain, comparable values."""

import datetime as dt
import json
import math

import duckdb
import pandas as pd

AUDIT_TABLES = ["process_instance", "task", "audit_task", "node_log", "task_variable",
                "variable_log", "task_event", "potential_owner", "skip_request", "item_payload",
                "host", "server_reply", "exported_record"]


def plain(v):
    """A value in a form that compares equal across Spark and DuckDB."""
    if v is None:
        return None
    if isinstance(v, str) and v[:1] in "[{":
        try:
            return ("json", plain(json.loads(v)))
        except ValueError:
            return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, plain(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(plain(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(plain(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)) and float(v).is_integer() and abs(v) < 2 ** 53:
        return float(v)
    if isinstance(v, float):
        return float(f"{v:.9g}")  # sums of doubles may differ in the last bits
    return v


def multiset(rows):
    return sorted((tuple(plain(x) for x in r) for r in rows),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def duck(data_dir, sql):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in AUDIT_TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return con.sql(sql).fetchall()


def assert_same(df, expected_rows):
    got = multiset(tuple(r) for r in df.collect())
    want = multiset(expected_rows)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
