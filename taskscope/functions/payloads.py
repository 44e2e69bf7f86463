"""Checks of JSON payload text, evaluated in the JVM.

Objects may repeat a key; the last value counts. ``NaN``, single quotes and text after
a value are not JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# White space around a JSON text: space, tab, line feed and carriage return.
JSON_WHITE_SPACE = " \t\n\r"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def strip_json_space(payload: Column) -> Column:
    """The text without surrounding JSON white space (``trim`` removes only spaces)."""
    return F.btrim(payload, F.lit(JSON_WHITE_SPACE))


def read_json(payload: Column, kind: str) -> Column:
    """The payload as a value of type ``kind``; NULL if it is not exactly one JSON value of it.

    Parsers stop at the end of the first value, so the text is read as a field of an
    object, where anything that follows breaks the syntax, and as the only item of a list,
    where it can't close the object itself.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = strip_json_space(payload)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.when(alone, F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), f"struct<value: {kind}>", STRICT)["value"])


def parsed(payload: Column) -> Column:
    """The payload as a VARIANT; NULL if it is not valid JSON."""
    return read_json(payload, "variant")


def array_items(payload: Column) -> Column:
    """The elements of a payload that is a JSON array as ``array<variant>``, else NULL."""
    return read_json(payload, "array<variant>")


def item_count(items: Column) -> Column:
    """Number of ``array_items``; NULL if there is no array."""
    return F.when(items.isNotNull(), F.size(items))


def payload_error(payload: Column, items: Column) -> Column:
    """Why a payload has no ``array_items``: NULL_PAYLOAD, BAD_JSON or NOT_A_LIST; NULL if it has.

    Only payloads without items are parsed again to tell the last two apart.
    """
    other = F.coalesce(parsed(payload).isNotNull() | (strip_json_space(payload) == "null"), F.lit(False))
    return F.when(items.isNull(), F.when(payload.isNull(), "NULL_PAYLOAD").when(other, "NOT_A_LIST").otherwise("BAD_JSON"))
