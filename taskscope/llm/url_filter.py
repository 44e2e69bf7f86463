"""URL filtering: host and path rules, and a classifier for what no rule covers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taskscope.llm.storage import read_corpus

# (rule, verdict): a rule is a host and the start of a path.
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block"))

# The labelled examples: words that hosts of unwanted and of ordinary sites are made of.
UNWANTED = ("casino win poker bet jackpot slots roulette adult sex porn xxx escort camgirl hookup nude "
            "spam farm linkfarm pills viagra pharma-cheap payday-loan malware phish warez torrent crack "
            "keygen clickbait scam freemoney replica-watches").split()
ORDINARY = ("news school library museum weather recipes garden science history travel music sports health "
            "university journal council theatre bakery railway harbour forest village college gazette "
            "kitchen bicycle orchestra heritage research community bookshop mountain river teacher painting "
            "astronomy chemistry carpenter fisher winter summer northern eastern thatcher matthew athens "
            "thornton anthology mathematics weathervane thermal ethnography thousand this-and-that there then "
            "another-nation national international edition station lantern antenna entrance restaurant "
            "transport engine reader onion trees inner letter winner-stories sherwood honest").split()
SITE_FORMS = ("https://www.{}.example.org/en/1", "http://{}.example.net/de/20.html", "https://m.{}-online.example/fr/300?page=2",
              "https://blog.{}.example.com/es/4/")

BUCKETS = 1 << 18


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for null or without ``://``."""
    parts = r"^.*?://([^/?#]*)([^?#]*)"
    dotall = "(?s)" + parts
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    host = F.translate(F.regexp_extract(url, dotall, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, dotall, 2)


def matching_rule(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """Struct ``rule`` and ``verdict`` of the longest rule that fits, or null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    Of rules of one length the one later by code point wins. Every url is held
    against every rule, which suits rule lists of some hundred entries.
    """
    found = []
    for rule, verdict in rules:
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found.append(F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"),
                                           F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*found)) if found else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def _pieces(host: Column, path: Column) -> Column:
    """The character 3- to 5-grams of host and path."""
    def grams(characters: Column) -> Column:
        return F.flatten(F.transform(F.array(*map(F.lit, (3, 4, 5))), lambda n: F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(characters) - n + 1, F.lit(1))),
            lambda i: F.array_join(F.slice(characters, i, n), ""))))

    text = F.concat(F.lit("^"), host, F.lit("$"), path, F.lit("$"))
    # As the item of a list, the characters are split once and not for every n-gram.
    return F.flatten(F.transform(F.array(F.split(text, "")), grams))


def labelled_sites(spark: SparkSession) -> DataFrame:
    """The labelled urls shipped with the filter: ``url`` and ``label`` (1: unwanted)."""
    words = F.array(*[F.struct(F.lit(word).alias("word"), F.lit(label).alias("label"))
                      for label, words in ((1, UNWANTED), (0, ORDINARY)) for word in words])
    return (spark.range(1).select(F.explode(words).alias("w"))
            .select("w", F.explode(F.array(*map(F.lit, SITE_FORMS))).alias("form"))
            .select(F.replace("form", F.lit("{}"), F.col("w.word")).alias("url"), "w.label"))


def train(labelled: DataFrame, strength: float = 0.01, ordinary_weight: float = 4.0) -> PipelineModel:
    """Logistic regression on the hashed n-grams of a small labelled table of urls.

    ``labelled``: ``url`` and ``label`` (1: block). ``strength`` is the L2
    penalty. Ordinary urls count ``ordinary_weight`` times, so that a url of
    unknown n-grams is allowed.
    """
    rows = labelled.select(F.col("label").cast("double").alias("label"), _pieces(*host_and_path("url")).alias("pieces"),
                           F.when(F.col("label") == 1, 1.0).otherwise(ordinary_weight).alias("weight"))
    return Pipeline(stages=[
        HashingTF(inputCol="pieces", outputCol="features", numFeatures=BUCKETS, binary=True),
        LogisticRegression(weightCol="weight", regParam=strength, standardization=False, maxIter=50),
    ]).fit(rows.coalesce(1))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], model: PipelineModel,
               threshold: float = 0.5) -> DataFrame:
    """Each row packed as ``row``, with ``host``, ``path``, ``rule``, ``score`` and ``verdict``.

    Where a rule fits, its verdict holds; else a url is blocked if the
    classifier's probability reaches ``threshold``. A url without a host is allowed.
    """
    host, path = host_and_path("row.url")
    split = pages.select(F.struct("*").alias("row")).select("row", host.alias("host"), path.alias("path"))
    scored = model.transform(split.select(
        "*", matching_rule(F.col("host"), F.col("path"), rules).alias("found"),
        _pieces(F.col("host"), F.col("path")).alias("pieces")))
    score = F.when(F.col("host") == "", 0.0).otherwise(vector_to_array("probability")[1])
    own = F.when(F.col("score") >= threshold, "block").otherwise("allow")
    return scored.withColumn("score", score).select(
        "row", "host", "path", F.col("found.rule").alias("rule"), "score",
        F.coalesce("found.verdict", own).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's url by the standing rules and the shipped examples."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, RULES, train(labelled_sites(spark))).select(
        "row.page_id", "host", "path", "rule", "verdict", "score")
