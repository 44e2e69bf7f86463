"""Streaming jobs over tables stored as folders, and over the same state again."""

import os

from taskscope.jobs import streams, variables
from taskscope.sources.tables import read_table
from tests.helpers import multiset


def test_table_stored_as_folder_is_streamed_and_resumed(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    rows = read_table(spark, source, "task_variable")
    early, late = rows.where("id % 2 = 0"), rows.where("id % 2 = 1")
    folder, state = f"{scratch}/tables/task_variable.parquet", f"{scratch}/state"
    early.repartition(3).write.parquet(folder)
    streams.stream_latest_task_variable(spark, f"{scratch}/tables", state)
    late.write.mode("append").parquet(folder)
    got = streams.stream_latest_task_variable(spark, f"{scratch}/tables", state)
    want = variables.latest_task_variable(spark, source)
    assert multiset(tuple(r) for r in got.select(*want.columns).collect()) == multiset(tuple(r) for r in want.collect())
