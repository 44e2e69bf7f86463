"""File helpers the stores rely on, and the shared checkpoint folder."""

import os

from taskscope import session


def test_write_once_keeps_a_committed_folder(spark, scratch):
    path = f"{scratch}/once"
    first = spark.createDataFrame([(1,)], "x int")
    assert session.write_once(first, path) is True
    assert session.is_complete(spark, path)
    second = spark.createDataFrame([(2,)], "x int")
    assert session.write_once(second, path) is False  # committed: a replay leaves it as it is
    assert [r.x for r in spark.read.parquet(path).collect()] == [1]


def test_listing_sizes_and_removal(spark, scratch):
    spark.createDataFrame([(i,) for i in range(10)], "x int").write.parquet(f"{scratch}/t/a=1")
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{scratch}/t/a=2")
    assert session.list_folder(spark, f"{scratch}/t") == ["a=1", "a=2"]
    assert session.list_folder(spark, f"{scratch}/missing") == []
    assert session.path_size(spark, f"{scratch}/t") > 0
    assert session.path_size(spark, f"{scratch}/missing") == 0
    session.remove_folder(spark, f"{scratch}/t/a=1")
    assert not session.path_exists(spark, f"{scratch}/t/a=1")
    assert session.path_exists(spark, f"{scratch}/t/a=2")


def test_work_dirs_are_fresh_under_the_checkpoint_root(spark):
    root = session.checkpoint_root(spark)
    a, b = session.work_dir(spark, "job"), session.work_dir(spark, "job")
    assert a != b and a.startswith(root.rstrip("/")) and "/taskscope/job/" in a
    assert not os.path.exists(a.replace("file:", ""))  # created only when a job writes there
