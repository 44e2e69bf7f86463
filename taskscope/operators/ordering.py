"""Sorting, paging, global positions and skew-safe previous-row lookups.

Sorting exposes one column with an explicit direction, NULLS LAST and a unique
tie-break, so pages are stable. Shallow pages use a top-k
(``TakeOrderedAndProject``: every partition keeps only ``offset + limit`` rows).
Deep pages and whole exports use global positions computed with a range-
partitioned sort: partitions are balanced by sampling even when a sort key value
is hot, and the only data brought together is one count per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskscope.session import checkpointed

# Pages ending beyond this many rows are cut from global positions instead of
# a top-k, so no task ever holds more than this many candidate rows.
TOP_K_ROW_LIMIT = 100_000


def sort_key(column: str, ascending: bool = True) -> Column:
    """A sort key with NULLS LAST in either direction."""
    c = F.col(column)
    return c.asc_nulls_last() if ascending else c.desc_nulls_last()


def order_columns(by: str, ascending: bool, tie_break: Sequence[str]) -> list[Column]:
    """Keys for sorting on one exposed column, then ascending tie-break columns."""
    return [sort_key(by, ascending)] + [sort_key(c) for c in tie_break if c != by]


def order(df: DataFrame, by: str, ascending: bool = True,
          tie_break: Sequence[str] = ()) -> DataFrame:
    """Sort on one column (NULLS LAST), then on the tie-break columns."""
    return df.orderBy(*order_columns(by, ascending, tie_break))


def with_position(df: DataFrame, keys: Sequence[Column], name: str = "position") -> DataFrame:
    """Add the 1-based place of every row in the order of ``keys``.

    The rows are range-partitioned and sorted (``orderBy``), each row gets its
    partition index and its index inside the partition, and a table of one
    count per partition supplies the offsets. That table has exactly as many
    rows as there are partitions, so broadcasting it is bounded. The result
    keeps the sorted partitions: positions grow with the partition index.
    """
    mono_bits = 33  # monotonically_increasing_id keeps the row index in the low 33 bits
    tagged = checkpointed(df.orderBy(*keys).select(
        "*",
        F.spark_partition_id().alias("__part"),
        F.monotonically_increasing_id().alias("__mono"),
    ))
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part")
                          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("__n")).alias("__offset"))
    local = F.col("__mono") - F.shiftleft(F.col("__part").cast("long"), mono_bits)
    return (tagged.join(F.broadcast(offsets), "__part")
            .withColumn(name, F.col("__offset") + local + F.lit(1))
            .drop("__part", "__mono", "__offset"))


def page(df: DataFrame, keys: Sequence[Column], page_number: int = 0, page_size: int = 10,
         position: str | None = None) -> DataFrame:
    """Rows of one zero-based page in the order of ``keys``.

    ``position`` adds each row's 1-based place in the whole order.
    """
    if page_number < 0 or page_size <= 0:
        raise ValueError("page must be >= 0 and page_size > 0")
    start = page_number * page_size
    if start + page_size <= TOP_K_ROW_LIMIT:
        rows = df.orderBy(*keys).offset(start).limit(page_size)
        if position is None:
            return rows
        # At most page_size rows reach this single-partition window.
        place = F.row_number().over(Window.orderBy(*keys)).cast("long") + F.lit(start)
        return rows.withColumn(position, place)
    placed = with_position(df, keys, position or "_position")
    rows = placed.where(F.col(position or "_position").between(start + 1, start + page_size))
    return rows if position else rows.drop("_position")


def previous_value(df: DataFrame, group: Sequence[str], order_col: str, value: str,
                   alias: str = "previous_value", has_previous: str = "has_previous") -> DataFrame:
    """Add the ``value`` of the previous row of the same group in ``order_col`` order.

    A window partitioned by the group would send a hot group to one task.
    Instead the rows are range-partitioned and sorted on (group, order), which
    spreads a hot group over balanced partitions; the previous row is taken
    inside each partition (a window keyed by the partition index), and the
    first row of a partition takes the last row of the nearest earlier
    non-empty partition from a table with one row per partition.
    ``has_previous`` tells a first row from one whose previous value is NULL.
    """
    keys = [F.col(g).asc_nulls_last() for g in group] + [F.col(order_col).asc_nulls_last()]
    tagged = checkpointed(df.orderBy(*keys).select(
        "*", F.spark_partition_id().alias("__part"), F.monotonically_increasing_id().alias("__mono")))
    carried = F.struct(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)],
                       F.col(value).alias("_v"))
    inside = tagged.withColumn(
        "__prev_row", F.lag(carried).over(Window.partitionBy("__part").orderBy("__mono")))
    lasts = tagged.groupBy("__part").agg(F.max_by(carried, "__mono").alias("__last"))
    # One row per non-empty partition: bounded by the partition count.
    carry = lasts.select("__part", F.lag("__last").over(Window.orderBy("__part")).alias("__carry"))
    joined = inside.join(F.broadcast(carry), "__part", "left")
    prev = F.coalesce(F.col("__prev_row"), F.col("__carry"))
    same = F.lit(True)
    for i, g in enumerate(group):
        same = same & F.col(g).eqNullSafe(prev[f"_g{i}"])
    return (joined
            .withColumn(has_previous, F.coalesce(prev.isNotNull() & same, F.lit(False)))
            .withColumn(alias, F.when(F.col(has_previous), prev["_v"]))
            .drop("__part", "__mono", "__prev_row", "__carry"))


def running(df: DataFrame, group: Sequence[str], order_by: Sequence[str], value: Column, name: str,
            fold: Callable[[Column], Column] = F.max,
            combine: Callable[[Column, Column], Column] = F.greatest) -> DataFrame:
    """Add what ``fold`` gives over the rows of a row's group up to that row.

    Rows are ordered by ``order_by``, NULLS FIRST, and the order must be unique where it
    matters. As in ``previous_value``, a hot group is spread over range partitions: each
    partition folds its own rows, and the first group of a partition takes what earlier
    partitions hold of it from a table with one row per partition. ``combine`` joins the
    two parts; neither may be NULL where the other has a value.
    """
    tagged = checkpointed(df.withColumn("__value", value).orderBy(*group, *order_by).select(
        "*", F.struct(*group).alias("__group"), F.spark_partition_id().alias("__part"),
        F.monotonically_increasing_id().alias("__mono")))
    so_far = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = tagged.withColumn("__inside", fold("__value").over(
        so_far.partitionBy("__part", "__group").orderBy("__mono")))
    ends = tagged.groupBy("__part").agg(F.min_by("__group", "__mono").alias("first"), F.max_by("__group", "__mono").alias("last"))
    last = F.col("__group").eqNullSafe(F.col("last"))
    totals = tagged.join(F.broadcast(ends), "__part").where(last).groupBy("__part", F.col("last").alias("__group")).agg(
        fold("__value").alias("total"))
    # Two rows per partition: what it adds to its last group, and the first group that asks for earlier parts.
    steps = totals.withColumn("asks", F.lit(False)).unionByName(
        ends.select("__part", F.col("first").alias("__group"), F.lit(True).alias("asks")), allowMissingColumns=True)
    earlier = steps.withColumn("__earlier", fold("total").over(
        Window.partitionBy("__group").orderBy("__part", F.col("asks").desc()).rowsBetween(Window.unboundedPreceding, -1)))
    carried = earlier.where("asks and __earlier is not null").select("__part", F.col("__group").alias("__from"), "__earlier")
    joined = inside.join(F.broadcast(carried), "__part", "left")
    continues = F.col("__earlier").isNotNull() & F.col("__group").eqNullSafe(F.col("__from"))
    return (joined.withColumn(name, F.when(continues, combine(F.col("__earlier"), F.col("__inside"))).otherwise(F.col("__inside")))
            .drop("__value", "__group", "__part", "__mono", "__inside", "__from", "__earlier"))


def position_in_group(df: DataFrame, group: Sequence[str], order_by: Sequence[str], name: str = "position") -> DataFrame:
    """Add the 1-based place of every row in its group, in ascending order of ``order_by``."""
    return running(df, group, order_by, F.lit(1).cast("long"), name, F.sum, lambda earlier, inside: earlier + inside)
