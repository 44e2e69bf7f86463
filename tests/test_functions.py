"""Column functions on hand-picked values."""

import datetime as dt

from pyspark.sql import functions as F

from taskscope.functions import declared, instants, release

UTC = dt.timezone.utc


def test_number_reads_only_plain_decimals(spark):
    texts = [" 12 ", "12", "-3.5", "+4.", ".25", "1e5", "n/a", "", "NaN", "Infinity", "0x1F",
             "1,000", None, "\t7\t", " 2\t", "\n8\r\n", "4 5"]
    df = spark.createDataFrame([(t,) for t in texts], "counter string")
    got = [r.counter for r in declared.declare(df, {"COUNTER": "NUMBER"}).collect()]
    assert got == [12.0, 12.0, -3.5, 4.0, 0.25, None, None, None, None, None, None, None, None, 7.0,
                   2.0, 8.0, None]


def test_declare_matches_names_loosely_and_passes_others(spark):
    df = spark.createDataFrame([(27, "5", 1632837600000, "x")],
                               "task_id long, counter string, due_ms long, other string")
    typed = declared.declare(df, {"TASKID": "NUMBER", "Counter": "NUMBER", "DUE_MS": "DATE",
                                  "MISSING": "LABEL"})
    row = typed.first()
    assert typed.schema["task_id"].dataType.simpleString() == "bigint"
    assert row.counter == 5.0 and row.other == "x"
    assert typed.schema["due_ms"].dataType.simpleString() == "timestamp"
    assert typed.select(instants.to_millis("due_ms")).first()[0] == 1632837600000


def test_instants_round_down_and_back(spark):
    t = dt.datetime(2026, 3, 1, 12, 0, 0, 999_999, tzinfo=UTC)
    df = spark.createDataFrame([(t, dt.datetime(2026, 3, 3, 11, 0, tzinfo=UTC))], "a timestamp, b timestamp")
    row = df.select(instants.to_millis("a").alias("ms"),
                    instants.from_millis(instants.to_millis("a")).alias("back"),
                    instants.seconds_between("a", "b").alias("s"),
                    instants.days_between("a", "b").alias("d")).first()
    assert row.ms == int(t.timestamp() * 1000)
    assert row.s == 2 * 86400 - 3600 - 1 and row.d == 1


def test_release_keys(spark):
    df = spark.createDataFrame([("org.example", "review-rules", " 2.1.0 ", "ip-10-0-12-7")],
                               "g string, a string, v string, s string")
    row = df.select(release.coordinates(F.col("g"), F.col("a"), F.col("v")).alias("gav"),
                    release.container_id(F.col("a"), F.col("v")).alias("cid"),
                    release.private_ip(F.col("s")).alias("ip"),
                    release.server_id(release.private_ip(F.col("s"))).alias("sid"),
                    release.same_version(F.col("v"), F.lit("2.1.0")).alias("same")).first()
    assert (row.gav, row.cid, row.ip, row.sid, row.same) == \
        ("org.example:review-rules:2.1.0", "review-rules_2.1.0", "10.0.12.7", "ip-10-0-12-7", True)


def test_job_catalog_lists_every_job_once():
    from taskscope.__main__ import main
    from taskscope.jobs.catalog import jobs

    catalog = jobs()
    assert {"task_inbox", "skip_tasks", "stream_inbox_upsert", "release_plan"} <= set(catalog)
    assert "load_inbox" not in catalog and "inbox_buckets" not in catalog and len(catalog) >= 73
    assert main(["list"]) == 0


def test_command_line_runs_a_job_and_writes_its_result(spark, sf001, scratch, capsys):
    from taskscope.__main__ import main

    out = f"{scratch}/counts"
    assert main(["run", "task_status_counts_by_container", sf001, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["container_id", "status", "tasks"] and written.count() > 0
    assert main(["run", "no_such_job", sf001]) == 2
    assert "unknown job" in capsys.readouterr().err
