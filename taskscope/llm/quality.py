"""Document quality by weak supervision: rules vote, expectation-maximisation weighs them."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taskscope.llm.storage import SPACE, read_corpus, stored

WINDOW = 8
BAD, ABSTAIN, GOOD = 0, 1, 2
BAD_CLASS, GOOD_CLASS = 0, 1

# Frequent function words of English, German, French and Spanish: running text holds some.
COMMON_WORDS = ("the of and to in is that for with der die und von zu den mit ist "
                "le la les des et une que pour el los las del y por con una").split()
# What the texts with these words are written with tells whether another text is in one of their languages.
FAMILIAR_WORDS = 10_000


def _doubled(hashes: Column, step: int) -> Column:
    """From hashes of runs of ``step`` words, by start, those of the runs of twice as many.

    Shifting one side makes the hash depend on the order of the words. The last
    ``step`` entries, whose run would pass the end, are cut.
    """
    n = F.greatest(F.size(hashes) - step, F.lit(0))
    return F.zip_with(F.slice(hashes, 1, n), F.slice(hashes, step + 1, n),
                      lambda x, y: F.shiftright(x, step).bitwiseXOR(y))


def _repeated_words(windows: Column) -> Column:
    """Words lying in a window whose hash occurs at least twice; ``windows``: hashes by start."""
    def starts(order: Column) -> Column:
        def start(x, j):
            before = F.get(order, j - 1)["h"] == x["h"]
            after = F.get(order, j + 1)["h"] == x["h"]
            return F.when(F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False)), x["i"])
        return F.sort_array(F.array_compact(F.transform(order, start)))

    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # ``transform`` over a one-element array names the sorted hashes, so they are sorted once.
    return F.aggregate(
        F.transform(F.array(placed), starts)[0], F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n")),
        lambda s: s["n"])


def _plain_words(text: str) -> Column:
    """The words in lower case, without digits, marks and symbols."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}]+"), "")


def familiar_words(docs: DataFrame, text: str = "text") -> list[str]:
    """The words that most texts use which hold many common words.

    A word counts only if most of the texts it occurs in are such texts, so the
    words of other languages stay out, however many texts those have.
    """
    common = F.size(F.filter("words", lambda w: w.isin(COMMON_WORDS)))
    found = (docs.select(_plain_words(text).alias("words"))
             .select((common * 20 >= F.size("words")).cast("int").alias("running"), F.array_distinct("words").alias("words"))
             .select("running", F.explode("words").alias("word"))
             .where(F.length("word") > 1)
             .groupBy("word").agg(F.sum("running").alias("running"), F.count("*").alias("n"))
             .where((F.col("running") > 1) & (2 * F.col("running") > F.col("n")))
             .orderBy(F.desc("running"), "word").limit(FAMILIAR_WORDS).collect())
    return [r["word"] for r in found]


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each row packed as ``row``, with statistics of its whole text.

    Packing keeps the input's columns apart from the statistics, whatever they
    are called. A null text counts as empty: all statistics are zero. Reads the
    texts twice: first for the words that are familiar in them.
    """
    def count_of(characters: str) -> Column:
        return F.regexp_count("marked", F.lit(characters)).cast("long")

    # The hashes of the common words, as they are and capitalised.
    common = [F.xxhash64(F.lit(w)) for word in COMMON_WORDS for w in (word, word.capitalize())]
    # One literal, split when the query is planned: thousands of single ones slow planning down.
    familiar = F.split(F.lit(" ".join([*COMMON_WORDS, *familiar_words(docs, text)])), " ")
    return (
        docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
        .select("row", "text", F.array_remove(F.split("text", SPACE), "").alias("words"),
                F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
                # Only the characters that are counted, so each count reads a short string.
                F.regexp_replace("text", "[^A-Z!?#*$%&|<>]+", "").alias("marked"))
        .select("row", "text",
                F.size("words").cast("long").alias("n_words"),
                F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
                count_of("[#*$%&|<>]").alias("n_symbols"),
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                F.size("lines").cast("long").alias("n_lines"),
                count_of("[A-Z]").alias("n_capitals"),
                count_of("[!?]").alias("n_marks"),
                F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
        .withColumn("n_distinct", F.size(F.array_distinct("hashes")).cast("long"))
        .withColumn("n_common", F.size(F.filter("hashes", lambda h: h.isin(common))).cast("long"))
        # Few common words say something only in a language that has some, or where no word has letters.
        .withColumn("text", F.when(F.col("n_common") * 50 < F.col("n_words"), F.array_distinct(_plain_words("text"))))
        .withColumn("lacks_common", F.coalesce(F.transform(
            F.array("text"), lambda t: 5 * F.size(F.array_intersect(t, familiar)) >= F.size(t))[0], F.lit(False)))
        .drop("text")
        .withColumn("hashes", _doubled(F.col("hashes"), 1))
        .withColumn("hashes", _doubled(F.col("hashes"), 2))
        # A window of eight words repeats only if its first four do: most texts end here.
        .withColumn("n_repeat_words", F.when(
            F.size(F.array_distinct("hashes")) < F.size("hashes"),
            _repeated_words(_doubled(F.col("hashes"), 4))).otherwise(0).cast("long"))
        .drop("hashes"))


def base_failed() -> Column:
    """The fixed rule: fewer than 20 words, or over 30 % of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def rule_votes() -> dict[str, Column]:
    """The rules: each reads the statistics and votes bad or good, or abstains.

    Shares are written as products, so an empty text divides by nothing.
    """
    c = F.col
    return {
        "length": _vote(c("n_words") < 20, c("n_words") >= 20),
        "symbols": _vote(c("n_symbols") * 5 > c("n_words"), c("n_symbols") * 50 <= c("n_words")),
        "repeats": _vote(c("n_repeat_words") * 10 > c("n_words") * 3, c("n_repeat_words") * 50 <= c("n_words")),
        "lines": _vote(c("n_dup_lines") * 10 > c("n_lines") * 4, c("n_dup_lines") * 20 <= c("n_lines")),
        "capitals": _vote(c("n_capitals") * 10 > c("word_chars") * 3, c("n_capitals") * 10 <= c("word_chars")),
        "marks": _vote(c("n_marks") * 5 > c("n_words"), c("n_marks") * 50 <= c("n_words")),
        "variety": _vote(c("n_distinct") * 10 < c("n_words"), c("n_distinct") * 5 >= c("n_words")),
        "common words": _vote(c("lacks_common"), c("n_common") * 20 >= c("n_words")),
    }


def _log_share(votes: Sequence[float], vote: int) -> float:
    """Log of the share of ``vote`` among the votes cast; 0 for an abstention."""
    return 0.0 if vote == ABSTAIN else math.log(votes[vote] / (votes[BAD] + votes[GOOD]))


class LabelModel:
    """How accurate each rule's votes are on good and on bad documents.

    ``log_odds[r][v]`` is what vote ``v`` of rule ``r`` adds to the log odds of
    good; an abstention adds nothing. ``prior`` is the log odds before any vote.
    """

    def __init__(self, prior: float, log_odds: Sequence[Sequence[float]]):
        self.prior, self.log_odds = prior, [list(x) for x in log_odds]

    @classmethod
    def fit(cls, patterns: Mapping[tuple[int, ...], int], rounds: int = 50, smoothing: float = 1.0) -> LabelModel:
        """Expectation-maximisation over the counts of vote patterns.

        There are at most 3 ** rules patterns, however many documents. The first
        guess takes a document for good unless a rule objects. Without
        documents the model answers even odds.
        """
        total = sum(patterns.values())
        if not total:
            return cls(0.0, [])
        n_rules = len(next(iter(patterns)))
        good = {p: 0.95 if BAD not in p else 0.5 ** (1 + p.count(BAD)) for p in patterns}
        model = cls(0.0, [])
        for _ in range(rounds):
            seen = [[[smoothing] * 3 for _ in range(2)] for _ in range(n_rules)]
            mass = [smoothing, smoothing]
            for p, count in sorted(patterns.items()):
                for k, share in enumerate((count * (1 - good[p]), count * good[p])):
                    mass[k] += share
                    for r, v in enumerate(p):
                        seen[r][k][v] += share
            model = cls(math.log(mass[1] / mass[0]), [
                [_log_share(s[GOOD_CLASS], v) - _log_share(s[BAD_CLASS], v) for v in range(3)] for s in seen])
            good = {p: model.probability(p) for p in patterns}
        return model

    def probability(self, votes: Sequence[int]) -> float:
        odds = self.prior + sum(w[v] for w, v in zip(self.log_odds, votes, strict=False))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))

    def posterior(self, votes: Sequence[Column]) -> Column:
        """The same probability as a column."""
        odds = F.lit(self.prior)
        for weights, vote in zip(self.log_odds, votes, strict=False):
            odds = odds + F.when(vote == BAD, weights[BAD]).when(vote == GOOD, weights[GOOD]).otherwise(weights[ABSTAIN])
        return 1 / (1 + F.exp(-odds))


def judge(statistics: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``quality`` (posterior probability), ``base_failed`` and ``kept`` to statistics.

    Reads the statistics twice: once to count the vote patterns of all
    documents, once to judge each; pass a stored table.
    """
    votes = rule_votes()
    counted = statistics.groupBy(*[v.alias(f"v{i}") for i, v in enumerate(votes.values())]).count().collect()
    model = LabelModel.fit({tuple(r)[:-1]: r["count"] for r in counted})
    return (statistics.withColumn("quality", model.posterior(list(votes.values())))
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` judged good, with their own columns only."""
    return judge(stored(text_statistics(docs), "quality")).where("kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document.

    A document is kept if it passes the fixed rule and its posterior quality is
    at least one half. Null and empty texts have no words and fail.
    """
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    statistics = text_statistics(docs).withColumn("row", F.struct(F.col("row.doc_id")))
    return judge(stored(statistics, "quality")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality")
