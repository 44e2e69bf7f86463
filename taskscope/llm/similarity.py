"""Documents that share most of their word shingles: an exact n-gram Jaccard join.

Shingles are hashed into groups, and a document's point counts its shingles by
group. Two documents share at most the sum of the smaller coordinates of their
points, so a tree over the points tells which pairs can reach the threshold; only
those are compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taskscope.llm import shingles
from taskscope.llm.components import components
from taskscope.llm.python_code import ship
from taskscope.llm.storage import discard, read_corpus, stored

GROUPS = 128
BITS = 2048
FANOUT = 16
MARKS = 4
PROMISING = 2
BLOCK = 4096
COMMON = 1 << 20
SENT = 1 << 19
CELL = 2000
_FACTORS = np.random.default_rng(3).integers(1, 1 << 63, MARKS, np.uint64) | np.uint64(1)


class CountTree:
    """An R-tree over count vectors, loaded in the order of their totals.

    A node keeps the largest value of each coordinate and the smallest total
    below it, which bound what a query can share with any point under the node.
    """

    def __init__(self, points: np.ndarray, labels: np.ndarray, percent: int):
        self.percent, self.labels = percent, labels
        self.order = np.argsort(points.sum(1), kind="stable")
        self.points = points.astype(np.int16) if points.max(initial=0) < 1 << 15 else points
        self.totals = points.sum(1)
        self.levels = [(self.points[self.order], self.totals[self.order])]
        while len(self.levels[-1][0]) > 1:
            upper, least = self.levels[-1]
            cuts = np.arange(0, len(upper), FANOUT)
            self.levels.append((np.maximum.reduceat(upper, cuts), np.minimum.reduceat(least, cuts)))

    def pairs(self, step: int = 64) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Places of points with different labels that may reach the threshold, and what they may share.

        Each pair comes in both directions; those of one first point come together.
        """
        for at in range(0, len(self.points), step):
            q = np.arange(at, min(at + step, len(self.points)))
            node = np.zeros(len(q), np.int64)
            for depth in range(len(self.levels) - 1, -1, -1):
                upper, least = self.levels[depth]
                if not depth:
                    differ = self.labels[q] != self.labels[self.order[node]]
                    q, node = q[differ], node[differ]
                shared = np.minimum(self.points[q], upper[node]).sum(1, dtype=np.int64)
                # overlap / (a + b - overlap) >= percent / 100
                fits = (100 + self.percent) * shared >= self.percent * (self.totals[q] + least[node])
                q, node, shared = q[fits], node[fits], shared[fits]
                if depth:
                    below = len(self.levels[depth - 1][0])
                    q, node = np.repeat(q, FANOUT), (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                    q, node = q[node < below], node[node < below]
            yield q, self.order[node], shared


def _common_shingles(texts: DataFrame, most: int) -> np.ndarray:
    """Sorted hashes of the shingles that many documents hold, ``most`` at the most.

    They only set the order in which shingles are tried, never the result: each
    task reports what it saw at least four times, and of the sums those are kept
    that reach 16 and a share of all of them that at most ``most`` can reach.
    """
    def count(batches):
        for batch in batches:
            sets = list(shingles.shingle_sets(batch.column(0)))
            values, n = np.unique(np.concatenate(sets) if sets else np.zeros(0, np.uint64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values[n >= 4].view(np.int64)), pa.array(n[n >= 4])], ["key", "n"])

    sums = stored(texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "common-shingles")
    total = sums.agg(F.sum("n")).first()[0] or 0
    kept = sums.where(F.col("n") >= max(16, -(-total // most))).select("key").toPandas()["key"].to_numpy(np.int64)
    return np.sort(kept.view(np.uint64))


def _signatures(docs: DataFrame, percent: int, common: np.ndarray) -> DataFrame:
    """Per row: id, hash of its text, hash and size of its shingle set, its point, bits, keys and marks.

    Two sets that reach the threshold share one of the first ``n - needed + 1``
    shingles of any common order; the order puts common shingles last. Marks are
    the least shingles in a few random orders, which near copies tend to share.
    Bits tell which of ``BITS`` places the shingles fall on.
    """
    common = docs.sparkSession.sparkContext.broadcast(common)

    def sign(batches):
        last = common.value
        for batch in batches:
            rows = []
            for s in shingles.shingle_sets(batch.column(1)):
                n = len(s)
                if not n:
                    rows.append((0, 0, None, None, None, None))
                    continue
                often = last[np.minimum(np.searchsorted(last, s), len(last) - 1)] == s if len(last) else np.zeros(n, bool)
                keys = np.concatenate([s[~often], s[often]])[:n - -(-percent * n // 100) + 1]
                turned = shingles.mixed(s[:, None] * _FACTORS)
                whole = shingles.mixed(np.array([s.sum() + np.uint64(n), np.bitwise_xor.reduce(turned[:, 0])]))
                rows.append((int((whole[0] ^ (whole[1] << np.uint64(1))).view(np.int64)), n,
                             np.bincount((s >> np.uint64(57)).astype(np.int64), minlength=GROUPS), _bits(s),
                             keys.view(np.int64), turned.min(0).view(np.int64)))
            ids, sizes, points, bits, keys, marks = zip(*rows, strict=True) if rows else ((),) * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(points, pa.list_(pa.int32())),
                 pa.array(bits, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(marks, pa.list_(pa.int64()))],
                ["id", "text_hash", "set_id", "n", "point", "bits", "keys", "marks"])

    return docs.mapInArrow(sign, "id long, text_hash long, set_id long, n long, point array<int>, bits binary, keys array<long>, marks array<long>")


def _bits(shingle_set: np.ndarray) -> bytes:
    places = np.zeros(BITS, bool)
    places[(shingle_set & np.uint64(BITS - 1)).astype(np.int64)] = True
    return np.packbits(places).tobytes()


def _close(a: np.ndarray, b: np.ndarray, bits: np.ndarray, totals: np.ndarray, percent: int, step: int = 1 << 15) -> np.ndarray:
    """Which pairs of sets may still reach the threshold by their bits.

    Every place that only one set of a pair falls on is a shingle that the other lacks.
    """
    kept = np.zeros(len(a), bool)
    for at in range(0, len(a), step):
        x, y = a[at:at + step], b[at:at + step]
        both = np.bitwise_count(bits[x] & bits[y]).sum(1, dtype=np.int64)
        shared = np.minimum(totals[x] - np.bitwise_count(bits[x]).sum(1, dtype=np.int64),
                            totals[y] - np.bitwise_count(bits[y]).sum(1, dtype=np.int64)) + both
        kept[at:at + step] = (100 + percent) * shared >= percent * (totals[x] + totals[y])
    return kept


def _may_reach(a: str, b: str, percent: int) -> Column:
    """Whether two points allow the threshold: the bound of the tree as a column."""
    shared = F.aggregate(F.zip_with(f"{a}.point", f"{b}.point", lambda x, y: F.least(x, y)), F.lit(0).cast("long"), lambda s, x: s + x)
    return (100 + percent) * shared >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _numbered(groups: np.ndarray) -> np.ndarray:
    """Sorted 16-bit groups made distinct: the second shingle of a group differs from its first."""
    groups = groups.view(np.uint16)
    return groups.astype(np.int64) << 32 | np.arange(len(groups)) - np.searchsorted(groups, groups)


def _reaching(pairs: DataFrame, sets: DataFrame, percent: int, cell_sets: int, grouped: bool = False) -> DataFrame:
    """The pairs (``a``, ``b``) whose ``items`` in ``sets`` reach the threshold.

    The pairs are dealt out over a square of cells with about ``cell_sets`` sets
    a side, and each cell gets a set once for all its pairs there. ``grouped``
    items are 16-bit groups of shingles, of which a set may have several alike.
    """
    side = 1 + sets.count() // cell_sets
    placed = pairs.withColumn("cell", F.pmod(F.hash("a"), F.lit(side)) * side + F.pmod(F.hash("b"), F.lit(side)))
    needed = (placed.select("cell", F.col("a").alias("set_id")).union(placed.select("cell", "b")).distinct()
              .join(sets, "set_id").withColumnRenamed("cell", "room"))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        known = {i: _numbered(x) if grouped else x for i, x in zip(right["set_id"], right["items"], strict=True)}
        kept = np.zeros(len(left), bool)
        for k, (a, b) in enumerate(zip(left["a"], left["b"], strict=True)):
            x, y = known[a], known[b]
            shared = len(np.intersect1d(x, y, assume_unique=True))
            kept[k] = (100 + percent) * shared >= percent * (len(x) + len(y))
        return left.loc[kept, ["a", "b"]]

    return placed.groupBy("cell").cogroup(needed.groupBy("room")).applyInPandas(compare, "a long, b long")


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingle sets reach the threshold, stored.

    Most pairs that the points allow fail by little. Counts over 65,536 groups
    bound the shared part far closer and take a quarter of the room of shingles,
    so only the pairs that pass these are compared shingle by shingle.
    """
    pairs = stored(pairs, "pairs")
    ids = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    wanted = stored(sets.select("id", "text_hash", "set_id").join(ids, "set_id"), "wanted-sets")
    few = wanted.count() <= SENT  # a few megabytes: the texts then needn't be shuffled to find these
    found = (F.broadcast(wanted) if few else wanted).alias("w")
    same = F.col("d.id").eqNullSafe(F.col("w.id")) & (F.col("d.text_hash") == F.col("w.text_hash"))
    texts = docs.alias("d").join(found, same).select("set_id", "text").dropDuplicates(["set_id"])

    def full(batches):
        for batch in batches:
            items = [s.view(np.int64) for s in shingles.shingle_sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(items, pa.list_(pa.int64()))], ["set_id", "items"])

    full_sets = stored(texts.mapInArrow(full, "set_id long, items array<long>"), "shingle-sets")
    groups = full_sets.select("set_id", F.transform("items", lambda x: F.shiftright(x, 48).cast("short")).alias("items"))
    close = stored(_reaching(pairs, groups, percent, 4 * CELL, grouped=True), "close-pairs")
    links = stored(_reaching(close, full_sets, percent, CELL), "links")
    discard(pairs, wanted, full_sets, close)
    return links


def _labelled(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """The sets with the ``component`` they are in so far."""
    return sets.join(groups, F.col("set_id") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "set_id")).drop("node")


def _star_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Each set with the least set that shares one of its marks, if the points allow a link."""
    marked = sets.select("set_id", F.posexplode("marks").alias("i", "mark"))
    hubs = marked.groupBy("i", "mark").agg(F.min("set_id").alias("a"), F.count("*").alias("m")).where("m > 1")
    pairs = marked.join(hubs, ["i", "mark"]).where("set_id <> a").select("a", F.col("set_id").alias("b")).distinct()
    points = sets.select("set_id", "n", "point")
    return (pairs.join(points.alias("x"), F.col("a") == F.col("x.set_id")).join(points.alias("y"), F.col("b") == F.col("y.set_id"))
            .where(_may_reach("x", "y", percent)).select("a", "b"))


def _best(q: np.ndarray, shared: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` entries of each value of ``q`` that may share most."""
    order = np.lexsort((-shared, q))
    starts = np.flatnonzero(np.diff(q[order], prepend=-1))
    return order[np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order)))) < most]


def _shared_keys(sets: DataFrame) -> DataFrame:
    """``key`` and ``set_id`` of the keys that more than one set has: few of all keys.

    Counting and selecting read the same shuffled rows.
    """
    keyed = sets.select(F.explode("keys").alias("key"), "set_id").repartition("key")
    shared = keyed.groupBy("key").agg(F.min("set_id").alias("c"), F.max("set_id").alias("d")).where("c <> d").select("key")
    return keyed.join(shared, "key", "left_semi")


def _block_pairs(sets: DataFrame, keyed: DataFrame, groups: DataFrame, percent: int, most: int | None = None) -> DataFrame:
    """Pairs of sets that share a key, lie in different components and whose points allow a link.

    Keys whose sets all lie in one component are done. The others' sets are
    searched with a tree per key; a key with many sets is dealt out over pairs
    of parts, so that each task holds a bounded number of them.

    With ``most``, each set is paired with its most promising partners only:
    enough to find most links, not all.
    """
    keyed = keyed.join(_labelled(sets.select("set_id"), groups), "set_id")
    # Keys with the same sets, such as those of one shared passage, are searched once.
    open_keys = (keyed.groupBy("key").agg(
        F.count("*").alias("m"), F.min("component").alias("c"), F.max("component").alias("d"),
        *[F.bit_xor(F.xxhash64("set_id", F.lit(k))).alias(f"same{k}") for k in range(2)])
        .where("c <> d").groupBy("m", "same0", "same1").agg(F.min("key").alias("key"))
        .select("key", F.ceil(F.col("m") / BLOCK).cast("int").alias("parts")))
    part = F.pmod(F.hash("set_id"), F.col("parts"))
    members = (keyed.join(open_keys, "key").withColumn("part", part)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .select("key", "set_id", "component", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")))
    members = stored(members, "blocks")
    tasks = 1 + members.count() // 50_000
    rows = members.join(sets.select("set_id", "point", "bits"), "set_id").withColumn(
        "task", F.pmod(F.hash("key", "i", "j"), F.lit(tasks)))

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (_, i, j), block in frame.groupby(["key", "i", "j"], sort=False):
            ids, component, part = (block[c].to_numpy() for c in ("set_id", "component", "part"))
            points = np.stack(block["point"].to_numpy()).astype(np.int64)
            bits = np.frombuffer(b"".join(block["bits"]), np.uint64).reshape(len(block), -1)
            totals = points.sum(1)
            for q, p, shared in CountTree(points, component, percent).pairs():
                new = np.flatnonzero((i == j) | (part[q] != part[p]))
                new = new[_close(q[new], p[new], bits, totals, percent)]
                if most is not None:
                    new = new[_best(q[new], shared[new], most)]
                a, b = ids[q[new]], ids[p[new]]
                found.append(np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1), axis=0))
        found = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.int64)
        return pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})

    return rows.groupBy("task").applyInPandas(search, "a long, b long").distinct()


def similar_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``id``, ``n_shingles`` and ``group`` for every row of ``docs`` (``id`` long, ``text``).

    Two texts are linked if the shared part of their distinct 5-word shingles is
    at least ``percent`` of all they have; the group is the smallest id that
    links reach. Texts without words have no shingles and are linked with nothing.
    Rows with a null id are grouped like others, and a group of such rows only has
    a null ``group``.

    Equal sets count as one. Near copies are first linked to a common hub each,
    then to their most promising partners, so that large families are joined by
    few comparisons. At last every pair of different groups that can reach the
    threshold is compared, so no link between groups is lost.
    """
    ship(shingles.__name__, __name__)
    docs = docs.select("id", "text", F.xxhash64("text").alias("text_hash"))
    signed = stored(_signatures(docs, percent, _common_shingles(docs.select("text"), COMMON)), "signatures")
    sized = stored(signed.select("id", "set_id", "n"), "sizes")
    sets = stored(signed.where("n > 0").dropDuplicates(["set_id"]), "sets")
    discard(signed)
    links = _verified(_star_pairs(sets, percent), sets, docs, percent)
    keyed = stored(_shared_keys(sets), "shared-keys")
    for most in (PROMISING, None):
        links = links.union(_verified(_block_pairs(sets, keyed, components(links), percent, most), sets, docs, percent))
    discard(sets, keyed)
    first = sized.where("n > 0").groupBy("set_id").agg(F.min("id").alias("id"))
    groups = components(links)
    linked = first.join(groups, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "id", F.coalesce("component", "set_id").alias("component"))
    smallest = linked.groupBy("component").agg(F.min("id").alias("group"))
    by_set = linked.join(smallest, "component").select("set_id", "group")
    return sized.join(by_set, "set_id", "left").select(
        "id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("group")).otherwise(F.col("id")).alias("group"))


def one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text`` and others) without near copies: one of each group stays.

    Rows are told apart by id and text, so repeated ids with other texts count as other documents.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("id"), "text")
    kept = similar_groups(keyed.select("id", "text"), percent).where("id = group").select("id").distinct()
    return keyed.select("row", "id").join(kept, "id").dropDuplicates(["id"]).select("row.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their 5-word shingles."""
    docs = read_corpus(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return similar_groups(docs).select(F.col("id").alias("doc_id"), "n_shingles", F.col("group").alias("component_id"))
