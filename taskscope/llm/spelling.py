"""Grouping words that differ by one typing error under their most frequent spelling.

Pairs of near words are found by chunks. A word is cut in two, and each half
in two again. One inserted, deleted or replaced character leaves one half whole
and one part of the other half, so the rest of the word around one quarter
stays as it is: two disjoint chunks, one at each end. The shorter word writes
its four pairs of chunks; the other word writes its grams at the same places,
counted from the start for the first chunk and from the end for the second, which
allows for a shift by one. An equi-join of both gives the candidates, and an
edit distance confirms them.

A half alone would do, but joins all words in ``-tion`` with each other; with
a quarter left open the candidates grow little faster than the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskscope.llm.ascii import lower_ascii
from taskscope.llm.storage import discard, stored

LETTERS = r"[A-Za-zÀ-ÿ]"
# Counts grow by a factor of at least two from a word to its form, so a long
# integer allows at most 63 steps: as many as six doublings cover.
_DOUBLINGS = 6


def text_words(docs: DataFrame, least_length: int = 6) -> DataFrame:
    """``id`` and ``word`` of every run of Latin letters of ``text``, A-Z lower-cased.

    Shorter words are left out. Texts that are null or empty have no words, and
    repeated rows count again. Other columns are ignored.
    """
    runs = docs.select(F.col("id"), F.explode(F.split("text", LETTERS.replace("[", "[^", 1) + "+")).alias("run"))
    return runs.where(F.length("run") >= least_length).select("id", lower_ascii(F.col("run")).alias("word"))


def _open_quarters(word: Column, size: Column) -> Column:
    """What is left of ``word`` around each quarter of a word of ``size`` characters.

    Places of the second chunk are counted from the end.
    """
    half = F.floor(size / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((size - half) / 2), size]
    return F.array(*[
        F.concat_ws(" ", size, F.lit(k), F.substring(word, F.lit(1), a.cast("int")),
                    F.substring(word, (F.length(word) - size + b + 1).cast("int"), F.length(word)))
        for k, (a, b) in enumerate(zip(cuts, cuts[1:]))])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct ``word`` values that one edit turns into each other.

    An edit inserts, deletes or replaces one character. Each pair comes once,
    with the shorter word as ``a``, or the smaller one if they are equally long.
    """
    size = F.length("word")
    chunks = words.select(F.col("word").alias("a"), F.explode(_open_quarters(F.col("word"), size)).alias("chunks"))
    grams = words.select(F.col("word").alias("b"), F.explode(F.concat(
        _open_quarters(F.col("word"), size), _open_quarters(F.col("word"), size - 1))).alias("chunks"))
    longer = F.length("b") > F.length("a")
    return (chunks.join(grams, "chunks").where(longer | (F.col("a") < F.col("b")))
            .where(F.levenshtein("a", "b", 1) == 1).select("a", "b").distinct())


def spelling_groups(words: DataFrame, least_length: int = 6, least_count: int = 5, factor: int = 5) -> DataFrame:
    """Every frequent word with its near words and the spelling that it is a variant of.

    ``words`` has a row for each occurrence in column ``word``; nulls and words
    of fewer than ``least_length`` characters are ignored, and so are words that
    occur fewer than ``least_count`` times. Returns ``word``, its count ``n``, the
    number of its near words ``n_near``, and ``form``, the near word with the
    largest count ``form_n`` (the smallest by code points if several have it), if
    that is at least ``factor`` times the word's own; else both are null. ``root``
    follows the forms to the last one. An empty table gives no rows.

    Occurrences are counted before the shuffle, so a word that makes up a third of
    a corpus costs one row a task.
    """
    if factor < 2:
        raise ValueError("factor must be at least 2")
    counts = stored(words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
                    .where(F.col("n") >= least_count), "words")
    pairs = near_words(counts)
    both = pairs.unionAll(pairs.select("b", "a")).toDF("word", "near")
    # The smallest (-n, word) is the most frequent near word and the first of equal ones.
    best = both.join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    rows = counts.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
    rows = rows.withColumn("varies", F.coalesce(F.col("form_n") >= factor * F.col("n"), F.lit(False)))
    forms = stored(rows.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("varies"), F.col("best.near")).alias("form"), F.when(F.col("varies"), F.col("form_n")).alias("form_n")), "forms")
    discard(counts)
    links = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for doubling in range(_DOUBLINGS):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        if doubling:
            discard(links)
        links = followed
    return forms.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
