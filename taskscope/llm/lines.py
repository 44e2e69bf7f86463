"""Removing lines that many documents share, such as menus, licence texts and notices.

The keys of all lines seen so far are kept in sorted runs. Each batch of documents
adds a run of its own: one row per key, with the number of documents that have it
and the greatest of their ids. Two runs of one level are merged into a run of the
next, so a key is rewritten once a level, and both levels and runs grow with the
logarithm of the number of batches. Runs are tables bucketed and sorted by key with one
bucket count, so merge joins read them bucket by bucket, without a shuffle.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taskscope.llm.ascii import lower_ascii, strip_ascii
from taskscope.llm.storage import discard, read_corpus, stored

KEY = ["key", "key_2"]


def split_lines(text: str | Column) -> Column:
    """The lines of a text; null and the empty text have one empty line."""
    text = F.col(text) if isinstance(text, str) else text
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(docs: DataFrame, least_length: int) -> DataFrame:
    """``id``, ``text_hash``, ``place`` (from 0) and a 128-bit key of every line that is long enough.

    Lines are alike if they are equal without white space at both ends and
    without the case of A-Z. ``text_hash`` tells rows of one id apart.
    """
    lines = docs.select("id", F.xxhash64("text").alias("text_hash"), F.posexplode(split_lines("text")).alias("place", "line"))
    bare = lines.withColumn("line", strip_ascii(F.col("line"))).where(F.length("line") >= least_length)
    return bare.withColumn("line", lower_ascii(F.col("line"))).select(
        "id", "text_hash", "place", F.xxhash64("line").alias("key"), F.xxhash64(F.lit(1), "line").alias("key_2"))


class LineRuns:
    """Counts of line keys over batches of documents, in levels of sorted runs.

    The runs are tables of the current database. ``drop`` removes them; until
    then batches may be added and cleaned in any order.
    """

    def __init__(self, spark: SparkSession, least_length: int = 40, buckets: int | None = None) -> None:
        self.spark, self.least_length = spark, least_length
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[str | None] = []

    def add(self, docs: DataFrame) -> DataFrame:
        """Adds a batch (``id``, ``text``) as a run and returns the stored keys of its lines.

        A document may not be spread over batches, or it counts once in each.
        """
        lines = stored(line_keys(docs, self.least_length), "lines")
        # A line in very many documents is spread by id first, then counted before the shuffle.
        once = lines.select(*KEY, "id").distinct()
        counts = once.groupBy(*KEY).agg(F.count("*").alias("docs"), F.max("id").alias("last_id"))
        self._put(0, counts.repartition(self.buckets, *KEY))
        return lines

    def counts(self) -> DataFrame:
        """Every key with its number of documents ``docs`` and their greatest id ``last_id``."""
        first, *others = [self.spark.table(run) for run in self.levels if run]
        return reduce(merged, others, first)

    def drop(self) -> None:
        """Removes the tables of all runs."""
        self._remove(*(run for run in self.levels if run))
        self.levels = []

    def _put(self, level: int, rows: DataFrame) -> None:
        run = f"line_run_{uuid.uuid4().hex}"
        rows.write.bucketBy(self.buckets, *KEY).sortBy(*KEY).format("parquet").saveAsTable(run)
        if level == len(self.levels):
            self.levels.append(None)
        earlier, self.levels[level] = self.levels[level], None if self.levels[level] else run
        if earlier:
            self._put(level + 1, merged(self.spark.table(earlier), self.spark.table(run)))
            self._remove(earlier, run)

    def _remove(self, *runs: str) -> None:
        for run in runs:
            self.spark.sql(f"DROP TABLE {run}")


def merged(run: DataFrame, other: DataFrame) -> DataFrame:
    """The keys of two runs with their counts added up.

    A join rather than a union: Spark 4.1 groups the union of bucketed tables bucket by
    bucket without bringing equal buckets together.
    """
    more = other.select(*KEY, F.col("docs").alias("more"), F.col("last_id").alias("other_id"))
    return run.join(more, KEY, "full_outer").select(
        *KEY, (F.coalesce("docs", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("docs"),
        F.greatest("last_id", "other_id").alias("last_id"))


def without_shared_lines(batches: list[DataFrame], least_docs: int = 5, least_length: int = 40) -> DataFrame:
    """Documents without the lines that at least ``least_docs`` of them share.

    Each batch has ``id`` and ``text``; other columns are left out. A shared line stays in the
    document with the greatest id, however often it stands there, and goes everywhere
    else. Lines of fewer than ``least_length`` characters stay. Returns ``id``, ``text``
    (the other lines, joined again), ``n_lines`` before and ``n_dropped``.

    Null and empty texts have one empty line. Rows of one id count as one
    document, null ids too; all repeated rows are returned. No batches, or
    empty ones, give no rows.
    """
    runs = LineRuns(batches[0].sparkSession, least_length)
    lines = [runs.add(batch) for batch in batches]
    shared = runs.counts().where(F.col("docs") >= least_docs)
    found = [
        stored(keys.join(shared, KEY).where(~F.col("id").eqNullSafe(F.col("last_id")))
               .groupBy("id", "text_hash").agg(F.array_sort(F.collect_set("place")).alias("dropped")), "dropped")
        for keys in lines]
    runs.drop()
    discard(*lines)
    kept = [_without(batch, dropped) for batch, dropped in zip(batches, found, strict=True)]
    return reduce(DataFrame.unionAll, kept)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents without the lines at the places in ``dropped``."""
    docs = docs.select("id", "text", F.xxhash64("text").alias("text_hash"))
    places = dropped.select(F.col("id").alias("in_id"), F.col("text_hash").alias("in_text"), "dropped").hint("merge")
    rows = docs.join(places, F.col("id").eqNullSafe(F.col("in_id")) & (F.col("text_hash") == F.col("in_text")), "left").select(
        "id", "text", split_lines("text").alias("lines"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))
    # What lies between two dropped lines is copied as a whole, so the cost is linear.
    ends = rows.withColumn("ends", F.concat(F.array(F.lit(-1)), "dropped", F.array(F.size("lines"))))
    between = F.transform(F.sequence(F.lit(1), F.size("ends") - 1), lambda k: F.slice(
        "lines", F.get("ends", k - 1) + 2, F.get("ends", k) - F.get("ends", k - 1) - 1))
    return ends.select(
        "id", F.when(F.size("dropped") == 0, F.coalesce("text", F.lit(""))).otherwise(
            F.array_join(F.flatten(between), "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"), F.size("dropped").cast("long").alias("n_dropped"))


def file_batches(spark: SparkSession, docs: DataFrame, most: int) -> list[DataFrame]:
    """The files of a table as up to ``most`` batches of about equally many files."""
    files = sorted(docs.inputFiles())
    size = max(1, -(-len(files) // most))
    return [spark.read.schema(docs.schema).parquet(*files[at:at + size]) for at in range(0, len(files), size)] or [docs]


def deduplicated_lines(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Digests of all documents without the lines that five or more of them share."""
    docs = read_corpus(spark, data_dir, "documents")
    parts = [b.select(F.col("doc_id").alias("id"), "text") for b in file_batches(spark, docs, batches)]
    return without_shared_lines(parts).select(
        F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
