"""Payload checks accept exactly one JSON value."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taskscope.functions.payloads import array_items, item_count
from taskscope.operators import filters as flt
from taskscope.operators import items as it


@pytest.mark.parametrize("payload, count", [
    ("[1,2]", 2), (" [ ]\n", 0), ("[1][2]", None), ("[1,2] junk]", None), ("[NaN]", None),
    ("null", None), ("{}", None), ("[1", None), ("1],[2", None), (None, None), ("['x']", None), ("[1]],[[2]", None),
    ('[{"a": 1, "a": 2}]', 1), ('[1]}{"w":[2]', None)])
def test_item_count(spark, payload, count):
    rows = spark.createDataFrame([(payload,)], "payload string")
    assert rows.select(item_count(array_items(F.col("payload")))).first()[0] == count


def test_backslash_in_a_like_pattern_stands_for_itself(spark):
    rows = spark.createDataFrame([("a\\b",), ("ab",)], "name string")
    spec = {"query-params": [{"cond-column": "name", "cond-operator": "LIKE_TO", "cond-values": ["a\\%"]}]}
    assert [r.name for r in flt.where(rows, spec).collect()] == ["a\\b"]


def test_both_loaders_agree_and_the_last_of_repeated_keys_counts(spark):
    texts = ['[{"seq": 1, "seq": 2}]', "[NaN]", "null", "[1] x", "[1,2]", None, '{"a": 1}', "", '"[1]"']
    rows = spark.createDataFrame([(i, "n", t) for i, t in enumerate(texts)], "id long, name string, payload string")
    answers = it.loader_results(rows).select("id", "no_of_items", "error")
    handled = it.apply_handler(rows, it.items_loader_handler, {"payload": "payload"},
                               T.StructType([T.StructField("no_of_items", T.IntegerType())]))
    assert sorted(map(tuple, answers.collect())) == sorted(map(tuple, handled.collect()))
    items, quarantine = it.decode_items(rows)
    assert [r.seq for r in items.where("id = 0").collect()] == [2]
    assert {r.id for r in quarantine.collect()} == {1, 2, 3, 5, 6, 7, 8}
