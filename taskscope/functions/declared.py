"""Declared column types of a named query: NUMBER, LABEL and DATE.

A named query declares a type per result column. Names match ignoring case and
underscores; declared names that are not selected are ignored and selected
columns that are not declared pass through unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _norm(name: str) -> str:
    return re.sub("_", "", name).lower()


def as_number(col: Column, data_type: T.DataType) -> Column:
    """NUMBER: numeric columns keep their type (ids stay exact 64-bit integers);
    text, with surrounding white space (spaces, tabs, line breaks) removed, is
    read as a plain decimal number; anything else is NULL."""
    if isinstance(data_type, T.NumericType):
        return col
    text = F.regexp_replace(col.cast("string"), r"^\s+|\s+$", "")
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def as_label(col: Column) -> Column:
    """LABEL: text."""
    return col.cast("string")


def as_date(col: Column, data_type: T.DataType) -> Column:
    """DATE: an instant; numbers are read as epoch milliseconds."""
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return col.cast("timestamp")
    if isinstance(data_type, T.NumericType):
        return F.timestamp_millis(col.cast("long"))
    return col.try_cast("timestamp")


def declare(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Apply declared types (``{"COUNTER": "NUMBER", ...}``) to the columns of ``df``."""
    declared = {_norm(k): v.upper() for k, v in types.items()}
    out = []
    for field in df.schema.fields:
        kind = declared.get(_norm(field.name))
        col = F.col(field.name)
        if kind == "NUMBER":
            col = as_number(col, field.dataType)
        elif kind == "LABEL":
            col = as_label(col)
        elif kind == "DATE":
            col = as_date(col, field.dataType)
        elif kind is not None:
            raise ValueError(f"unknown declared type {kind!r} for {field.name}")
        out.append(col.alias(field.name))
    return df.select(*out)
