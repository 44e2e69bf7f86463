"""Work-item payload jobs: item decoding with quarantine, loader results, item counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from taskscope.functions.payloads import array_items, item_count
from taskscope.operators import items as it
from taskscope.session import work_dir
from taskscope.sources.tables import read_table


def load_work_item_items(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one row per item of every valid payload, quarantine the rest; return the items."""
    items, quarantine = it.decode_items(read_table(spark, data_dir, "item_payload"))
    out = out_dir or work_dir(spark, "work_item_items")
    items.write.parquet(f"{out}/items")
    quarantine.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/items")


def items_loader_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loader's item count or first failure for every work item."""
    results = it.loader_results(read_table(spark, data_dir, "item_payload"))
    return results.select("id", "work_item_id", "no_of_items", "error")


def json_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of top-level items of every payload that is a JSON array."""
    payloads = read_table(spark, data_dir, "item_payload")
    return payloads.select("id", item_count(array_items(payloads["payload"])).alias("item_count"))


JSON_ITEM_COUNT_SQL = """
SELECT id, CASE WHEN json_valid(trim(payload)) AND json_type(trim(payload)) = 'ARRAY'
                THEN CAST(json_array_length(trim(payload)) AS INTEGER) END AS item_count
FROM item_payload
"""

ITEMS_LOADER_RESULTS_SQL = """
SELECT id, work_item_id,
  CASE WHEN name IS NOT NULL AND payload IS NOT NULL AND json_valid(trim(payload))
        AND json_type(trim(payload)) = 'ARRAY'
       THEN CAST(json_array_length(trim(payload)) AS INTEGER) END AS no_of_items,
  CASE WHEN name IS NULL THEN 'MISSING_NAME'
       WHEN payload IS NULL THEN 'NULL_PAYLOAD'
       WHEN NOT json_valid(trim(payload)) THEN 'BAD_JSON'
       WHEN json_type(trim(payload)) <> 'ARRAY' THEN 'NOT_A_LIST' END AS error
FROM item_payload
"""

LOAD_WORK_ITEM_ITEMS_SQL = """
WITH arr AS (
  SELECT id, CAST(trim(payload) AS JSON) AS j FROM item_payload
  WHERE payload IS NOT NULL AND json_valid(trim(payload)) AND json_type(trim(payload)) = 'ARRAY'
), el AS (
  SELECT id, CAST(g.i AS INTEGER) AS pos, json_extract(j, '$[' || g.i || ']') AS e
  FROM arr, generate_series(0, CAST(json_array_length(j) AS BIGINT) - 1) AS g(i)
)
SELECT id, pos,
  TRY_CAST(json_extract_string(e, '$.seq') AS BIGINT) AS seq,
  json_extract_string(e, '$.code') AS code,
  json_extract_string(e, '$.title') AS title,
  TRY_CAST(json_extract_string(e, '$.qty') AS BIGINT) AS qty,
  TRY_CAST(json_extract_string(e, '$.price') AS DOUBLE) AS price,
  CAST(json_extract(e, '$.tags') AS VARCHAR[]) AS tags
FROM el
"""


def work_item_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the items loader as a Python work-item handler over every work item:
    the name is required, failures are reported per row."""
    out = T.StructType([T.StructField("no_of_items", T.IntegerType())])
    return it.apply_handler(read_table(spark, data_dir, "item_payload"), it.items_loader_handler,
                            {"name": "name", "payload": "payload"}, out, required=["name"])


WORK_ITEM_ENRICH_SQL = f"SELECT id, no_of_items, error FROM ({ITEMS_LOADER_RESULTS_SQL}) r"
