"""Mixing document sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taskscope.llm.storage import WORD, read_corpus, stored

LAYERS_PER_DOUBLING = 32
SPREAD = 64


def word_count(text: str | Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, total_share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source: ``source``, ``source_size`` and ``weight``.
    The targets share ``total_share`` of all words by weight; none exceeds
    ``most`` times its source, and what a full source leaves goes to the others
    by weight. Sources fill up in the order of capacity over weight, so one
    running sum over that order finds all full sources at once.
    """
    capacity = F.col("source_size") * F.lit(most)
    order = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * F.lit(total_share)
    return (
        sizes.withColumn("_ratio", capacity / F.col("weight"))
        .withColumn("_level", (total - F.coalesce(F.sum(capacity).over(before), F.lit(0.0))) / F.sum("weight").over(rest))
        .withColumn("_full", F.col("_ratio") <= F.col("_level"))
        # The level at the first source that doesn't fill up holds for all after it.
        .withColumn("_level", F.min(F.when(~F.col("_full"), F.struct("_ratio", "source", "_level"))).over(everything)["_level"])
        .select("source", "source_size", "weight",
                F.when(F.col("_full"), capacity).otherwise(F.col("weight") * F.col("_level")).alias("target")))


def copies(docs: DataFrame, weights: DataFrame, total_share: float = 1.5, most: int = 2, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``weights`` gives each ``source`` (null included) its ``weight``. Returns
    ``row`` (the packed input row), ``source``, ``size``, ``source_size``,
    ``target`` and ``copies``.

    Within a source every document has the same expected number of copies c. In
    the order of size, the documents stand at multiples of c, shifted by one
    offset drawn from ``seed``, and each is taken once per whole number it
    crosses. No document is taken more than ``most`` times, and since
    neighbours are alike in size, the words taken stay near the target.

    A source's order is built from layers of like size, each spread over many
    groups: places are counted inside a group and added to the sizes of the
    groups before it, so that no source has to pass through one task.
    """
    rows = docs.select(F.struct("*").alias("row"), "source", word_count("text").alias("size"))
    placed = rows.select(
        "*", F.floor(F.log2(F.col("size") + 1) * LAYERS_PER_DOUBLING).alias("_layer"),
        F.pmod(F.xxhash64("row.doc_id", "size"), F.lit(SPREAD)).alias("_part"))
    group = ["source", "_layer", "_part"]
    groups = stored(placed.groupBy(*group).agg(F.count("*").alias("_n"), F.sum("size").alias("_size")), "mixing")
    sizes = groups.groupBy("source").agg(F.sum("_size").alias("source_size"), F.sum("_n").alias("_documents"))
    targets = source_targets(
        sizes.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")))
        .select("s.source", "source_size", "weight"), total_share, most)
    before = Window.partitionBy("source").orderBy("_layer", "_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = groups.select(*group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    numbered = placed.withColumn("_place", F.row_number().over(
        Window.partitionBy(*group).orderBy("size", "row.doc_id", F.xxhash64("row.text"))) - 1)

    def same(left: str, right: str, names: list[str]) -> Column:
        out = F.lit(True)
        for name in names:
            out = out & F.col(f"{left}.{name}").eqNullSafe(F.col(f"{right}.{name}"))
        return out

    per_source = (targets.alias("t").join(sizes.alias("z"), same("t", "z", ["source"]))
                  .select("t.source", "t.source_size", "t.target",
                          F.when(F.col("t.source_size") > 0, F.col("t.target") / F.col("t.source_size"))
                          .otherwise(0.0).alias("_rate")))
    joined = (numbered.alias("d").join(offsets.alias("o"), same("d", "o", group))
              .join(per_source.alias("t"), same("d", "t", ["source"])))
    start = (F.pmod(F.xxhash64("d.source", F.lit(seed)), F.lit(1_000_003)) + 0.5) / 1_000_003
    place = F.col("o._before") + F.col("d._place")
    crossed = F.floor((place + 1) * F.col("_rate") + start) - F.floor(place * F.col("_rate") + start)
    return joined.select("d.row", "d.source", "d.size", "t.source_size", "t.target",
                         F.least(crossed, F.lit(most)).cast("int").alias("copies"))


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Weights given to the sources in turn, by code point, null last."""
    names = docs.select("source").distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return names.select("source", F.get(F.array(*[F.lit(float(w)) for w in cycle]),
                                        (place % len(cycle)).cast("int")).alias("weight"))


def mix(docs: DataFrame, weights: DataFrame, total_share: float = 1.5, most: int = 2, seed: int = 0) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, with its own columns.

    The mix is drawn on narrow rows, and whole documents are shuffled once, to meet
    their number of copies. Rows that are equal in every column share theirs evenly.
    """
    keyed = docs.withColumn("_key", F.xxhash64(*docs.columns))
    drawn = copies(keyed, weights, total_share, most, seed).select(F.col("row._key").alias("_key"), "copies")
    taken = drawn.groupBy("_key").agg(F.sum("copies").alias("_copies"), F.count("*").alias("_rows")).where("_copies > 0")
    # Always a merge join, so that the work grows evenly whatever the size of the mix.
    placed = keyed.join(taken.hint("merge"), "_key").withColumn("_place", F.row_number().over(Window.partitionBy("_key").orderBy("_key")))
    share = F.expr("_place * _copies div _rows - (_place - 1) * _copies div _rows")
    return placed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), share.cast("int")))).select(*docs.columns)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of one and a half times the corpus takes of each document.

    Sources weigh 5, 2 and 1 in turn and give at most twice their words.
    """
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "source", "text")
    return copies(docs, cycled_weights(docs)).select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
