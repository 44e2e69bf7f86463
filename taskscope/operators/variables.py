"""Versioned key/value tables reduced to their newest versions.

Task and process variables are logs: every change adds a row with a greater id.
The current value of a variable is the value on the row with the greatest id
among the rows of its key, and a newest NULL stays NULL. All reductions here
are aggregations with a map-side partial step (sort-based, since the buffers
hold text values), so a key that holds a large share of the rows (one looping
process instance, one busy task) is reduced inside each input partition before
anything is shuffled; no operator collects a key's rows into one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskscope.operators.ordering import previous_value

# Task variables exposed by the inbox, and the column each becomes.
INBOX_TASK_VARIABLES = {
    "taskType": "task_type",
    "requestId": "request_id",
    "facilityId": "facility_id",
    "partyId": "party_id",
    "overview": "overview",
}

# Process variables exposed by the inbox, and the column each becomes.
INBOX_PROCESS_VARIABLES = {
    "stage": "stage",
    "count": "counter",
}

# Process variables turned into columns by the wide process view.
WIDE_PROCESS_VARIABLES = {
    "stage": "stage",
    "count": "counter",
    "requestId": "request_id",
    "decision": "decision",
    "amount": "amount",
    "customerSegment": "customer_segment",
}


def latest_value(df: DataFrame, keys: Sequence[str], value: str = "value",
                 order: str = "id", value_alias: str = "value",
                 order_alias: str = "latest_id") -> DataFrame:
    """One row per key with the value of its greatest-``order`` row.

    ``max_by`` keeps a NULL value when it sits on the greatest id, which is the
    wanted semantics. Identical copies of a row share the id and the value, so
    they cannot change the result.
    """
    return df.groupBy(*keys).agg(
        F.max_by(F.col(value), F.col(order)).alias(value_alias),
        F.max(order).alias(order_alias),
    )


def latest_rows(df: DataFrame, keys: Sequence[str], order: str = "id") -> DataFrame:
    """The whole newest row per key (a row with the greatest ``order`` in its key).

    Written as one aggregation of a struct rather than a ``max(id)`` self-join,
    so the table is scanned and shuffled once.
    """
    cols = df.columns
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_row"))
    return picked.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def variables_wide(df: DataFrame, key: str, names: Mapping[str, str],
                   name_col: str = "name", value: str = "value", order: str = "id",
                   count_distinct_names: str | None = None) -> DataFrame:
    """Turn named variables into columns, each at its latest value.

    One aggregation per key computes every column: for a variable ``n`` the
    ordering is ``id`` on rows named ``n`` and NULL elsewhere, and ``max_by``
    ignores NULL orderings. Names compare exactly (case and spaces count).
    With ``count_distinct_names`` the number of distinct names of the key, over
    all names, is added under that column name.
    """
    aggs: list[Column] = [
        F.max_by(F.col(value), F.when(F.col(name_col) == F.lit(n), F.col(order))).alias(alias)
        for n, alias in names.items()
    ]
    if count_distinct_names:
        aggs.append(F.count_distinct(F.col(name_col)).alias(count_distinct_names))
    return df.groupBy(key).agg(*aggs)


def only_names(df: DataFrame, names: Sequence[str], name_col: str = "name") -> DataFrame:
    """Keep rows of the named variables; the IN list is pushed to the Parquet scan."""
    return df.where(F.col(name_col).isin(list(names)))


def task_variables_wide(task_variable: DataFrame,
                        names: Mapping[str, str] = INBOX_TASK_VARIABLES) -> DataFrame:
    """Inbox task variables as columns, one row per task that has any variable,
    with the number of distinct variable names of the task."""
    return variables_wide(task_variable.select("task_id", "name", "value", "id"), "task_id",
                          names, count_distinct_names="variable_count")


def process_variables_wide(variable_log: DataFrame,
                           names: Mapping[str, str] = WIDE_PROCESS_VARIABLES) -> DataFrame:
    """Process variables as columns, one row per process instance in the log."""
    return variables_wide(
        variable_log.select("process_instance_id", "variable_id", "value", "id"),
        "process_instance_id", names, name_col="variable_id")


def drop_copies(df: DataFrame, copy_key: Sequence[str]) -> DataFrame:
    """Drop rows delivered more than once.

    Copies agree on ``copy_key`` and therefore on every other column, so
    dropping exact repeats of the whole row removes them. Grouping on the row
    itself runs as a hash aggregation with a map-side step (copies meeting in
    one partition are dropped before the shuffle), which is cheaper than
    keeping the first row per key. ``copy_key`` must be among the columns.
    """
    missing = [c for c in copy_key if c not in df.columns]
    if missing:
        raise ValueError(f"copy key columns {missing} are not selected")
    return df.distinct()


def changes(df: DataFrame, key: str, order: str = "id", value: str = "value") -> DataFrame:
    """Rows that start their key or whose value differs from the previous row's.

    NULL to a value and a value to NULL are changes; NULL to NULL is not
    (null-safe comparison). ``previous_value`` is the prior row's value.
    """
    with_prev = previous_value(df, [key], order, value, "previous_value", "_has_prev")
    return (with_prev
            .where(~F.col("_has_prev") | ~F.col(value).eqNullSafe(F.col("previous_value")))
            .drop("_has_prev"))
