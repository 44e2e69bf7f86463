"""Named queries: SQL registered under a name, listed, and run with a request.

A definition is the document a client registers::

    {"query-name": "customView", "query-source": "audit",
     "query-expression": "SELECT * FROM task_inbox",
     "query-target": "CUSTOM",
     "query-columns": {"TASKID": "NUMBER", "DUEDATE": "DATE", ...}}

Registering runs the SQL through Spark (its parser and optimizer) and keeps
the result as a temporary view named after the query. A run applies the
declared types, the request's filter tree, sort column and page, and finally a
result mapper chosen by name, all as one lazy plan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from taskscope.functions.declared import declare
from taskscope.operators import filters as flt
from taskscope.operators import ordering as od
from taskscope.sources.sinks import raw_list, typed_records

Mapper = Callable[[DataFrame], DataFrame]


@dataclass
class QueryDefinition:
    """A registered query."""

    name: str
    expression: str
    source: str = ""
    target: str = "CUSTOM"
    columns: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_document(cls, doc: Mapping[str, Any]) -> "QueryDefinition":
        return cls(name=doc["query-name"], expression=doc["query-expression"],
                   source=doc.get("query-source", ""), target=doc.get("query-target", "CUSTOM"),
                   columns=dict(doc.get("query-columns") or {}))


class UnknownName(KeyError):
    """No query or mapper is registered under that name."""


class QueryRegistry:
    """Named queries and result mappers of one Spark session."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._queries: dict[str, QueryDefinition] = {}
        self._mappers: dict[str, Mapper] = dict(BUILT_IN_MAPPERS)

    def register(self, definition: QueryDefinition | Mapping[str, Any]) -> QueryDefinition:
        """Register (or replace) a query; its SQL is analysed now, so a bad
        expression fails at registration."""
        d = definition if isinstance(definition, QueryDefinition) \
            else QueryDefinition.from_document(definition)
        self.spark.sql(d.expression).createOrReplaceTempView(d.name)
        self._queries[d.name] = d
        return d

    def register_frame(self, name: str, df: DataFrame,
                       columns: Mapping[str, str] | None = None) -> QueryDefinition:
        """Register a query built with the DataFrame API under ``name``."""
        df.createOrReplaceTempView(name)
        d = QueryDefinition(name=name, expression=f"SELECT * FROM {name}",
                            columns=dict(columns or {}))
        self._queries[name] = d
        return d

    def names(self) -> list[str]:
        """Names of the registered queries, sorted."""
        return sorted(self._queries)

    def definition(self, name: str) -> QueryDefinition:
        try:
            return self._queries[name]
        except KeyError:
            raise UnknownName(f"no query named {name!r}") from None

    def register_mapper(self, name: str, mapper: Mapper) -> None:
        """Register a result mapper: a function from the query result to a DataFrame."""
        if not callable(mapper):
            raise TypeError("a mapper must be callable")
        self._mappers[name] = mapper

    def mapper_names(self) -> list[str]:
        return sorted(self._mappers)

    def table(self, name: str) -> DataFrame:
        """The registered query as a derived table, with its declared types."""
        d = self.definition(name)
        return declare(self.spark.table(d.name), d.columns)

    def run(self, name: str, spec: Mapping[str, Any] | None = None, page: int | None = None,
            page_size: int | None = None, mapper: str | None = None,
            tie_break: tuple[str, ...] = ()) -> DataFrame:
        """Run a registered query with a request: filter, sort, page, map.

        ``spec`` holds ``query-params`` (the filter tree), ``order-by`` and
        ``order-asc``. Sorting puts NULLs last and breaks ties on ``tie_break``.
        Without ``page`` and ``page_size`` the whole result is returned.
        """
        df = self.table(name)
        df = flt.where(df, spec)
        keys = None
        if spec and spec.get("order-by"):
            by = flt.resolve_column(df, spec["order-by"])
            keys = od.order_columns(by, bool(spec.get("order-asc", True)),
                                    [flt.resolve_column(df, c) for c in tie_break])
        if page is not None or page_size is not None:
            df = od.page(df, keys or [od.sort_key(c) for c in df.columns],
                         page or 0, page_size or 10)
        elif keys:
            df = df.orderBy(*keys)
        if mapper is None:
            return df
        if mapper not in self._mappers:
            raise UnknownName(f"no mapper named {mapper!r}")
        mapped = self._mappers[mapper](df)
        if not isinstance(mapped, DataFrame):
            raise TypeError(f"mapper {mapper!r} returned {type(mapped).__name__}, not a DataFrame")
        return mapped


def _task_events_mapper(df: DataFrame) -> DataFrame:
    """Feed rows as records: taskId, id, logTime (epoch ms), type, value, userId."""
    cols = {flt.normalise_name(c): c for c in df.columns}
    wanted = {"taskId": "taskid", "id": "id", "logTime": "logtime", "type": "type",
              "value": "value", "userId": "userid"}
    missing = [k for k, v in wanted.items() if v not in cols]
    if missing:
        raise ValueError(f"result lacks columns for {missing}")
    return typed_records(df, {k: cols[v] for k, v in wanted.items()})


BUILT_IN_MAPPERS: dict[str, Mapper] = {
    "RawList": raw_list,
    "TaskEvents": _task_events_mapper,
}
