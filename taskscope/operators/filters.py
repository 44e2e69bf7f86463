"""Filter specifications: nested AND/OR/NOT groups of comparison leaves.

A specification is plain data, the shape a client sends with a named-query
request::

    {"order-by": "lastModificationDate", "order-asc": False,
     "query-params": [
        {"cond-operator": "AND", "cond-values": [
            {"cond-column": "requestId", "cond-operator": "IN", "cond-values": ["R1", "R2"]},
            {"cond-operator": "OR", "cond-values": [...]}]}]}

A leaf names a column, an operator and its values; a group has no column and
holds child nodes. ``to_condition`` turns the tree into one Spark ``Column``,
so the filter is part of the Catalyst plan (pushed below joins and into the
scan where possible) and SQL three-valued logic applies: only rows for which the
condition is true are kept. No text is parsed.
"""

from __future__ import annotations

import datetime as dt
import operator
import re
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leaf operators, by the name a specification uses, with how many values each takes.
# The first name of each line is the canonical one; the others are accepted aliases.
LEAF_OPERATORS = {
    "EQUALS_TO": 1, "EQUALS": 1,
    "NOT_EQUALS_TO": 1, "NOT_EQUALS": 1,
    "LIKE_TO": 1, "LIKE": 1,
    "ILIKE_TO": 1, "ILIKE": 1,
    "GREATER_THAN": 1,
    "GREATER_OR_EQUALS_TO": 1, "GREATER_OR_EQUALS": 1,
    "LOWER_THAN": 1, "LESS_THAN": 1,
    "LOWER_OR_EQUALS_TO": 1, "LESS_OR_EQUALS": 1,
    "BETWEEN": 2,
    "IN": None,
    "NOT_IN": None,
    "IS_NULL": 0,
    "NOT_NULL": 0, "IS_NOT_NULL": 0,
}
GROUP_OPERATORS = ("AND", "OR", "NOT")


class SpecError(ValueError):
    """A specification names an unknown column or operator, or is malformed."""


def normalise_name(name: str) -> str:
    """Column names in specifications ignore case and underscores."""
    return re.sub(r"_", "", name).lower()


def resolve_column(df: DataFrame, name: str) -> str:
    """The DataFrame column a specification's column name refers to."""
    wanted = normalise_name(name)
    matches = [c for c in df.columns if normalise_name(c) == wanted]
    if len(matches) != 1:
        raise SpecError(f"unknown column {name!r}; columns are {df.columns}")
    return matches[0]


def _literal(value: Any, data_type: T.DataType) -> Column:
    """A literal of the column's type. Instants may come as epoch milliseconds,
    ``datetime`` values or ISO-8601 text; text without a zone offset is read in
    the session time zone, so clients should send ``Z`` or an offset."""
    if value is None:
        return F.lit(None).cast(data_type)
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        if isinstance(value, (int, float)) and not isinstance(value, bool):
            return F.timestamp_millis(F.lit(int(value)))
        if isinstance(value, dt.datetime):
            return F.lit(value)
        return F.lit(str(value)).cast(data_type)
    if isinstance(data_type, T.StringType):
        return F.lit(str(value))
    return F.lit(value).cast(data_type)


def _like_pattern(value) -> str:
    """A pattern in which only ``%`` and ``_`` are special: a backslash stands for itself."""
    return str(value).replace("\\", "\\\\")


def _leaf(df: DataFrame, node: Mapping[str, Any]) -> Column:
    op = str(node.get("cond-operator", "")).upper()
    if op not in LEAF_OPERATORS:
        raise SpecError(f"unknown operator {op!r}")
    values = node.get("cond-values") or []
    if not isinstance(values, (list, tuple)):
        values = [values]
    arity = LEAF_OPERATORS[op]
    if arity is not None and len(values) != arity:
        raise SpecError(f"operator {op} takes {arity} value(s), got {len(values)}")
    name = resolve_column(df, node["cond-column"])
    col = F.col(name)
    dtype = df.schema[name].dataType
    lits = [_literal(v, dtype) for v in values]
    if op in ("EQUALS_TO", "EQUALS"):
        return col == lits[0]
    if op in ("NOT_EQUALS_TO", "NOT_EQUALS"):
        return col != lits[0]
    if op in ("LIKE_TO", "LIKE"):
        return col.like(_like_pattern(values[0]))
    if op in ("ILIKE_TO", "ILIKE"):
        return col.ilike(_like_pattern(values[0]))
    if op == "GREATER_THAN":
        return col > lits[0]
    if op in ("GREATER_OR_EQUALS_TO", "GREATER_OR_EQUALS"):
        return col >= lits[0]
    if op in ("LOWER_THAN", "LESS_THAN"):
        return col < lits[0]
    if op in ("LOWER_OR_EQUALS_TO", "LESS_OR_EQUALS"):
        return col <= lits[0]
    if op == "BETWEEN":
        return col.between(lits[0], lits[1])
    if op == "IN":
        return col.isin(*lits) if lits else F.lit(False)
    if op == "NOT_IN":
        return ~col.isin(*lits) if lits else F.lit(True)
    if op == "IS_NULL":
        return col.isNull()
    return col.isNotNull()


def spec_columns(node: Mapping[str, Any]) -> set[str]:
    """Normalised names of all columns that a specification, or a node of one, filters on."""
    name, values = node.get("cond-column"), node.get("query-params") or node.get("cond-values")
    children = values if isinstance(values, (list, tuple)) and not name else []
    return {normalise_name(name)} if name else {c for v in children for c in spec_columns(v)}


def to_condition(df: DataFrame, node: Mapping[str, Any]) -> Column:
    """Build the condition of one node (a leaf or a group) against ``df``."""
    op = str(node.get("cond-operator", "")).upper()
    if op in GROUP_OPERATORS and not node.get("cond-column"):
        children = node.get("cond-values") or []
        if not children:
            raise SpecError(f"group {op} has no children")
        parts = [to_condition(df, child) for child in children]
        if op == "NOT":
            if len(parts) != 1:
                raise SpecError("NOT takes exactly one child")
            return ~parts[0]
        return reduce(operator.and_ if op == "AND" else operator.or_, parts)
    return _leaf(df, node)


def where(df: DataFrame, spec: Mapping[str, Any] | Sequence[Mapping[str, Any]] | None) -> DataFrame:
    """Filter ``df`` by a specification or a list of nodes.

    Several top-level nodes are ANDed; none means no filter.
    """
    if spec is None:
        return df
    if isinstance(spec, Mapping):
        for unsupported in ("result-column-mapping", "order-by-clause"):
            if spec.get(unsupported) is not None:
                raise SpecError(f"{unsupported} is not supported")
        nodes = spec.get("query-params") or []
    else:
        nodes = list(spec)
    if not nodes:
        return df
    return df.where(reduce(operator.and_, [to_condition(df, n) for n in nodes]))


def in_list(column: str, values: Sequence[Any]) -> dict:
    """A leaf testing membership in ``values``."""
    return {"cond-column": column, "cond-operator": "IN", "cond-values": list(values)}


def leaf(column: str, op: str, *values: Any) -> dict:
    """A leaf node."""
    return {"cond-column": column, "cond-operator": op, "cond-values": list(values)}


def group(op: str, *children: Mapping[str, Any]) -> dict:
    """A group node combining children with AND, OR or NOT."""
    return {"cond-operator": op, "cond-values": list(children)}


def active_tasks(inbox: DataFrame, statuses: Sequence[str], owner: str | None = None,
                 separator: str = ", ") -> DataFrame:
    """Inbox rows in the given statuses, optionally only one person's.

    The person must be the actual owner or one whole entry of the potential
    owner list (so ``grp_kyc`` does not match ``grp_kyc_1``). Group membership
    is not expanded; matching is exact.
    """
    cond = F.col("status").isin(list(statuses))
    if owner is not None:
        entries = F.split(F.col("potential_owners"), re.escape(separator))
        cond = cond & (
            (F.col("actual_owner") == F.lit(owner))
            | F.coalesce(F.array_contains(entries, F.lit(owner)), F.lit(False)))
    return inbox.where(cond)
