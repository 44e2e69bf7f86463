"""Result writers: rows as JSON arrays in column order, or as typed JSON records.

Both are expressions evaluated in the JVM (``to_json``), so writing a large
result is a parallel text write with no Python in the path.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taskscope.functions.instants import to_millis


def _json_value(field: T.StructField, ids_as_double: bool) -> Column:
    col = F.col(field.name)
    if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
        col = to_millis(col)
    elif isinstance(field.dataType, T.DateType):
        col = to_millis(col.cast("timestamp"))
    elif ids_as_double and isinstance(field.dataType, T.IntegralType):
        col = col.cast("double")
    return col.cast("variant")


def raw_list_column(df: DataFrame, columns: Sequence[str] | None = None,
                    ids_as_double: bool = False) -> Column:
    """A JSON array of the row's values in column order.

    Instants become epoch milliseconds, NULL stays null. Integers stay exact;
    ``ids_as_double`` prints them as doubles (``27.0``) the way a generic
    result serialiser does, exact only up to 2^53.
    """
    fields = [df.schema[c] for c in (columns or df.columns)]
    return F.to_json(F.array(*[_json_value(f, ids_as_double) for f in fields]))


def raw_list(df: DataFrame, columns: Sequence[str] | None = None,
             ids_as_double: bool = False, name: str = "raw") -> DataFrame:
    """Each row as one JSON array of its values in column order."""
    return df.select(raw_list_column(df, columns, ids_as_double).alias(name))


def typed_record_column(df: DataFrame, mapping: Mapping[str, str]) -> Column:
    """A JSON object per row; ``mapping`` maps output keys to columns.

    Instant columns are written as epoch milliseconds; NULL fields are written
    as ``null`` rather than left out.
    """
    fields = []
    for key, column in mapping.items():
        dtype = df.schema[column].dataType
        is_instant = isinstance(dtype, (T.TimestampType, T.TimestampNTZType))
        fields.append((to_millis(F.col(column)) if is_instant else F.col(column)).alias(key))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def typed_records(df: DataFrame, mapping: Mapping[str, str], name: str = "record") -> DataFrame:
    """Each row as one JSON object (see ``typed_record_column``)."""
    return df.select(typed_record_column(df, mapping).alias(name))


def write_lines(df: DataFrame, path: str, column: str | None = None) -> None:
    """Write one text line per row (a single string column) to a new folder ``path``.

    Part files follow the DataFrame's partition order, so a frame sorted with
    ``orderBy`` is written in order across files.
    """
    col = column or df.columns[0]
    df.select(col).write.text(path)
