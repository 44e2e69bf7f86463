"""Filter specifications against a pure-Python evaluation with SQL three-valued logic."""

import random

import pytest

from taskscope.operators import filters as flt

SCHEMA = "task_id long, request_id string, facility_id string, party_id string, status string"
ROWS = [
    (1, "R1", "F1", None, "Ready"),
    (2, "R2", None, "P2", "Ready"),
    (3, "R3", "F1", "P1", "ready"),
    (4, None, "F2", "P1", "Completed"),
    (5, "R1", None, None, None),
    (6, " R1", "F1", "P3", "InProgress"),
]


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def ids(frame):
    return sorted(r.task_id for r in frame.collect())


def test_nested_example_as_written_and_as_stated(df):
    written = [flt.group("AND", flt.in_list("requestId", ["R1", "R2"]),
                         flt.group("OR", flt.in_list("requestId", ["R1", "R2"]),
                                   flt.in_list("facilityId", ["F1", "F2"]),
                                   flt.in_list("partyId", ["P1", "P2"])))]
    stated = [flt.group("AND", flt.in_list("REQUEST_ID", ["R1", "R2"]),
                        flt.group("OR", flt.in_list("facilityid", ["F1", "F2"]),
                                  flt.in_list("PartyId", ["P1", "P2"])))]
    assert ids(flt.where(df, written)) == [1, 2, 5]
    assert ids(flt.where(df, stated)) == [1, 2]


def test_not_in_and_not_drop_nulls_empty_in_is_false(df):
    assert ids(flt.where(df, [flt.leaf("partyId", "NOT_IN", "P1")])) == [2, 6]
    assert ids(flt.where(df, [flt.group("NOT", flt.leaf("status", "EQUALS_TO", "Ready"))])) == [3, 4, 6]
    assert ids(flt.where(df, [flt.in_list("status", [])])) == []
    assert ids(flt.where(df, [flt.leaf("party_id", "IS_NULL")])) == [1, 5]
    assert ids(flt.where(df, {"query-params": []})) == [1, 2, 3, 4, 5, 6]


def test_like_is_case_sensitive_and_whole_string(df):
    assert ids(flt.where(df, [flt.leaf("status", "LIKE_TO", "Rea%")])) == [1, 2]
    assert ids(flt.where(df, [flt.leaf("status", "ILIKE_TO", "rea%")])) == [1, 2, 3]
    assert ids(flt.where(df, [flt.leaf("request_id", "LIKE_TO", "R_")])) == [1, 2, 3, 5]


def test_unknown_operator_or_column_and_unsupported_keys_raise(df):
    with pytest.raises(flt.SpecError):
        flt.where(df, [flt.leaf("status", "SOUNDS_LIKE", "x")])
    with pytest.raises(flt.SpecError):
        flt.where(df, [flt.leaf("nope", "EQUALS_TO", "x")])
    with pytest.raises(flt.SpecError):
        flt.where(df, {"query-params": [], "order-by-clause": "x"})
    with pytest.raises(flt.SpecError):
        flt.where(df, [flt.leaf("status", "BETWEEN", "a")])


def _eval(node, row):
    """Three-valued evaluation: True, False or None (unknown)."""
    op = node["cond-operator"]
    if op in ("AND", "OR", "NOT") and "cond-column" not in node:
        parts = [_eval(c, row) for c in node["cond-values"]]
        if op == "NOT":
            return None if parts[0] is None else not parts[0]
        if op == "AND":
            return False if False in parts else (None if None in parts else True)
        return True if True in parts else (None if None in parts else False)
    value = row[flt.normalise_name(node["cond-column"])]
    vals = node["cond-values"]
    if op == "IS_NULL":
        return value is None
    if value is None:
        return None
    if op == "EQUALS_TO":
        return value == vals[0]
    if op == "NOT_EQUALS_TO":
        return value != vals[0]
    if op == "IN":
        return value in vals
    return value not in vals


def _random_node(rnd, depth):
    if depth == 0 or rnd.random() < 0.4:
        column = rnd.choice(["requestId", "facility_id", "PARTYID", "status"])
        op = rnd.choice(["EQUALS_TO", "NOT_EQUALS_TO", "IN", "NOT_IN", "IS_NULL"])
        pool = ["R1", "R2", "F1", "F2", "P1", "P2", "Ready", " R1"]
        values = [] if op == "IS_NULL" else rnd.sample(pool, 1 if "EQUALS" in op else rnd.randint(1, 3))
        return flt.leaf(column, op, *values)
    op = rnd.choice(["AND", "OR", "NOT"])
    count = 1 if op == "NOT" else rnd.randint(2, 3)
    return flt.group(op, *[_random_node(rnd, depth - 1) for _ in range(count)])


def test_random_filter_trees_match_three_valued_evaluation(df):
    rnd = random.Random(11)
    keys = ["taskid", "requestid", "facilityid", "partyid", "status"]
    rows = [dict(zip(keys, r)) for r in ROWS]
    for _ in range(40):
        tree = _random_node(rnd, 3)
        want = sorted(r["taskid"] for r in rows if _eval(tree, r) is True)
        assert ids(flt.where(df, [tree])) == want, tree


def test_active_tasks_match_whole_owner_entries(spark):
    inbox = spark.createDataFrame(
        [(1, "Ready", None, "grp_kyc_1, ops_admin"), (2, "Ready", None, "grp_kyc_1"),
         (3, "Completed", "ops_admin", None), (4, "Reserved", "ops_admin", None),
         (5, "Ready", None, "OPS_ADMIN"), (6, "InProgress", None, None)],
        "task_id long, status string, actual_owner string, potential_owners string")
    got = ids(flt.active_tasks(inbox, ["Ready", "Reserved", "InProgress"], "ops_admin"))
    assert got == [1, 4]
    assert ids(flt.active_tasks(inbox, ["Ready"], "grp_kyc")) == []


def test_instants_accept_epoch_millis_and_iso_text(spark):
    import datetime as dt

    utc = dt.timezone.utc
    df = spark.createDataFrame(
        [(1, dt.datetime(2026, 3, 1, tzinfo=utc)), (2, dt.datetime(2026, 7, 1, tzinfo=utc)),
         (3, None)], "task_id long, due_date timestamp")
    cut = int(dt.datetime(2026, 7, 1, tzinfo=utc).timestamp() * 1000)
    assert ids(flt.where(df, [flt.leaf("dueDate", "GREATER_OR_EQUALS_TO", cut)])) == [2]
    assert ids(flt.where(df, [flt.leaf("dueDate", "LOWER_THAN", "2026-07-01T00:00:00Z")])) == [1]
    assert ids(flt.where(df, [flt.leaf("due_date", "BETWEEN", 0, cut)])) == [1, 2]
    assert ids(flt.where(df, [flt.leaf("task_id", "LOWER_OR_EQUALS_TO", 2),
                              flt.leaf("due_date", "NOT_NULL")])) == [1, 2]


def _to_sql(node):
    """The same tree as a SQL condition over the inbox's snake_case columns."""
    op = node["cond-operator"]
    if op in ("AND", "OR", "NOT") and "cond-column" not in node:
        parts = [_to_sql(c) for c in node["cond-values"]]
        return f"(NOT {parts[0]})" if op == "NOT" else "(" + f" {op} ".join(parts) + ")"
    names = {"requestid": "request_id", "facilityid": "facility_id", "partyid": "party_id",
             "status": "status"}
    col = names[flt.normalise_name(node["cond-column"])]
    vals = ", ".join("'" + v.replace("'", "''") + "'" for v in node["cond-values"])
    return {"EQUALS_TO": f"({col} = {vals})", "NOT_EQUALS_TO": f"({col} <> {vals})",
            "IN": f"({col} IN ({vals}))", "NOT_IN": f"({col} NOT IN ({vals}))",
            "IS_NULL": f"({col} IS NULL)"}[op]


def test_random_filter_trees_on_the_inbox_match_duckdb(spark, sf001):
    from taskscope.jobs.inbox import inbox_sql_where, load_inbox
    from tests.helpers import assert_same, duck

    rnd = random.Random(29)
    inbox = load_inbox(spark, sf001).cache()
    try:
        for _ in range(8):
            tree = _random_node(rnd, 3)
            assert_same(flt.where(inbox, [tree]), duck(sf001, inbox_sql_where(_to_sql(tree))))
    finally:
        inbox.unpersist()
