"""Work-item payloads: decode JSON item lists in bulk and run item handlers.

The items loader receives a name and a JSON array of items and answers with the
number of items and the items themselves. Here a whole table of work items is
handled at once: payloads are parsed in the JVM, every item becomes a row, and
a payload that is not a JSON array goes to a quarantine table with its reason
instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taskscope.functions.payloads import array_items, item_count, payload_error

# Fields of an item and their types.
ITEM_FIELDS = {
    "seq": "bigint",
    "code": "string",
    "title": "string",
    "qty": "bigint",
    "price": "double",
    "tags": "array<string>",
}


def decode_items(work_items: DataFrame, payload: str = "payload", key: str = "id",
                 fields: Mapping[str, str] = ITEM_FIELDS) -> tuple[DataFrame, DataFrame]:
    """Split work items into item rows and quarantined payloads.

    Returns ``(items, quarantine)``: ``items`` has ``key``, ``pos`` (0-based) and
    one column per field (NULL when missing, NULL or of another type);
    ``quarantine`` has ``key``, the payload and ``reason``.
    """
    items = array_items(F.col(payload))
    exploded = work_items.select(key, F.posexplode(items).alias("pos", "_item"))
    rows = exploded.select(
        key, F.col("pos").cast("int").alias("pos"),
        *[F.try_variant_get(F.col("_item"), f"$.{name}", dtype).alias(name)
          for name, dtype in fields.items()])
    quarantine = (work_items.select(key, payload, payload_error(F.col(payload), items).alias("reason"))
                  .where(F.col("reason").isNotNull()))
    return rows, quarantine


def loader_results(work_items: DataFrame, required: Sequence[str] = ("name",),
                   payload: str = "payload") -> DataFrame:
    """The loader's answer per work item: the item count, or the first failure.

    Checks in order: a required parameter is NULL (``MISSING_<NAME>``), then the
    payload is NULL, not JSON or not an array. ``no_of_items`` is NULL whenever
    ``error`` is set.
    """
    error = None
    for name in required:
        cond = F.col(name).isNull()
        label = F.lit(f"MISSING_{name.upper()}")
        error = F.when(cond, label) if error is None else error.when(cond, label)
    payload_problem = payload_error(F.col(payload), F.col("_items"))
    error = payload_problem if error is None else F.coalesce(
        error.otherwise(F.lit(None)), payload_problem)
    return (work_items.withColumn("_items", array_items(F.col(payload))).select("*", error.alias("error"))
            .withColumn("no_of_items", F.when(F.col("error").isNull(), item_count(F.col("_items"))))
            .drop("_items"))


def apply_handler(work_items: DataFrame, handler: Callable[[Mapping[str, Any]], Mapping[str, Any]],
                  inputs: Mapping[str, str], outputs: T.StructType,
                  required: Sequence[str] = (), key: str = "id") -> DataFrame:
    """Run a user's work-item handler on every row and bind its results.

    ``inputs`` maps handler parameter names to input columns; ``outputs`` is the
    schema of the result fields the handler returns. Rows missing a required
    parameter are not passed to the handler. A handler failure is caught and
    reported in the ``error`` column of its row, so one bad item does not fail
    the job. Rows travel to Python in Arrow batches (``mapInPandas``); Spark may
    retry a task, so handlers must be idempotent.
    """
    out_schema = T.StructType([work_items.schema[key], *outputs.fields,
                               T.StructField("error", T.StringType())])
    out_names = [f.name for f in outputs.fields]
    columns = {param: col for param, col in inputs.items()}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for record in batch.to_dict("records"):
                params = {p: _plain(record[c]) for p, c in columns.items()}
                result: dict[str, Any] = {key: record[key]}
                missing = [p for p in required if params.get(p) is None]
                if missing:
                    result["error"] = f"MISSING_{missing[0].upper()}"
                else:
                    try:
                        answer = handler(params) or {}
                        for n in out_names:
                            result[n] = answer.get(n)
                    except Exception as exc:  # reported per row, by design
                        result["error"] = getattr(exc, "code", None) or f"{type(exc).__name__}: {exc}"
                rows.append(result)
            yield _typed_frame(rows, out_schema)

    # Ship this module's code with the function, so Python workers need not have
    # the package installed to run the built-in handler and the row loop.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    selected = work_items.select(key, *sorted(set(columns.values()) - {key}))
    return selected.mapInPandas(run, out_schema)


# Nullable pandas dtypes for Spark types, so a column holding only NULLs keeps its type.
_PANDAS_DTYPES = {
    T.LongType: "Int64", T.IntegerType: "Int32", T.ShortType: "Int16", T.ByteType: "Int8",
    T.DoubleType: "Float64", T.FloatType: "Float32", T.BooleanType: "boolean",
    T.StringType: "string",
}


def _typed_frame(rows: list[dict[str, Any]], schema: T.StructType) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=schema.fieldNames())
    for f in schema.fields:
        dtype = _PANDAS_DTYPES.get(type(f.dataType))
        if dtype:
            frame[f.name] = frame[f.name].astype(dtype)
    return frame


class WorkItemError(Exception):
    """A handler failure with a short code, reported as the row's error."""

    def __init__(self, code: str, detail: str = ""):
        super().__init__(detail or code)
        self.code = code


def _no_constant(name: str) -> None:
    """NaN and infinities are not JSON, though Python reads them."""
    raise ValueError(f"{name} is not JSON")


def items_loader_handler(params: Mapping[str, Any]) -> dict[str, Any]:
    """The items loader as a work-item handler: decode the payload, count its items.

    Used with ``apply_handler`` it runs per row in Python workers; the same
    answer is computed in the JVM by ``loader_results``, which is the faster
    path for this loader. Raises ``WorkItemError`` with NULL_PAYLOAD, BAD_JSON
    or NOT_A_LIST.
    """
    payload = params.get("payload")
    if payload is None:
        raise WorkItemError("NULL_PAYLOAD")
    try:
        items = json.loads(payload.strip(" \t\n\r"), parse_constant=_no_constant)
    except ValueError as exc:
        raise WorkItemError("BAD_JSON", str(exc)) from None
    if not isinstance(items, list):
        raise WorkItemError("NOT_A_LIST")
    return {"no_of_items": len(items)}


def _plain(value: Any) -> Any:
    """Pandas missing values as None."""
    try:
        if value is None or (not isinstance(value, (list, dict, str)) and pd.isna(value)):
            return None
    except (TypeError, ValueError):
        return value
    return value
