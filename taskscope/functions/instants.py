"""Instants as epoch milliseconds and whole-unit differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_millis(col: Column | str) -> Column:
    """Milliseconds since 1970-01-01T00:00:00Z, rounded down."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_millis(c.cast("timestamp"))


def from_millis(col: Column | str) -> Column:
    """The instant of a count of epoch milliseconds."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_millis(c)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.floor((F.unix_micros(e) - F.unix_micros(s)) / F.lit(1_000_000)).cast("long")


def exact_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` as a double, keeping fractions."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(e) - F.unix_micros(s)).cast("double") / F.lit(1_000_000.0)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, rounded down."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.floor((F.unix_micros(e) - F.unix_micros(s)) / F.lit(86_400_000_000)).cast("int")
