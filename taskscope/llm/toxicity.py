"""Toxicity: a linear classifier of character n-grams scaled by naive Bayes ratios."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskscope.llm.python_code import ship
from taskscope.llm.storage import read_corpus

BITS = 20
LENGTHS = (4, 5, 6)
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[[9, 10, 11, 12, 13]] = 32


def _grams(text: str) -> np.ndarray:
    """Hash buckets of all character n-grams, lower-cased, with a space at both ends."""
    data = _LOWER[np.frombuffer(f" {text} ".encode("utf-8", "replace"), np.uint8)]
    out, rolled = [], np.zeros(len(data), np.uint32)
    for n in range(1, max(LENGTHS) + 1):
        if len(data) < n:
            break
        rolled = rolled[:len(data) - n + 1] * np.uint32(0x01000193) + data[n - 1:] + np.uint32(1)
        if n in LENGTHS:
            out.append((rolled * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))
    return np.concatenate(out) if out else np.zeros(0, np.uint32)


@dataclass
class Classifier:
    """``place`` gives each bucket its number among the features, or the number of features."""

    place: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: str, size: int = 1 << 20) -> float:
        """Probability of label 1; runs of ``size`` characters at a time, overlapping by an n-gram."""
        seen = np.zeros(len(self.weights) + 1, bool)
        for at in range(0, max(len(text), 1), size):
            seen[self.place[_grams(text[max(0, at - max(LENGTHS)):at + size])]] = True
        return float(1 / (1 + np.exp(-(self.intercept + self.weights @ seen[:-1]))))


def train(examples: list[tuple[np.ndarray, int]], features: int = 1024, strength: float = 1e-3,
          rounds: int = 1000) -> Classifier:
    """Fit on distinct buckets and label (0 or 1) of each example.

    A bucket's naive Bayes ratio is the log of its share among label 1 over that
    among label 0. The ``features`` buckets that speak most for either label are
    kept; logistic regression weighs their ratios, with an L2 penalty of
    ``strength``. Both labels count alike in it, however rare one is. With examples of one label or none, every text scores its share.
    """
    labels = np.array([y for _, y in examples], float)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    none = np.zeros(1 << BITS, np.int16)
    if not 0 < labels.sum() < len(labels):
        return Classifier(none, np.zeros(0), float(np.log(share / (1 - share))))
    counts = np.zeros((2, 1 << BITS))
    for grams, label in examples:
        counts[label, grams] += 1
    sizes = np.array([len(labels) - labels.sum(), labels.sum()])
    ratio = np.log((counts[1] + 0.5) / (sizes[1] + 1)) - np.log((counts[0] + 0.5) / (sizes[0] + 1))
    gain = np.abs(counts[1] / sizes[1] - counts[0] / sizes[0]) * np.abs(ratio)
    kept = np.argsort(-gain, kind="stable")[:features]
    place = np.full(1 << BITS, features, np.int16)
    place[kept] = np.arange(features)
    x = np.zeros((len(examples), features + 1), np.float32)
    for row, (grams, _) in zip(x, examples, strict=True):
        row[place[grams]] = 1
    x = x[:, :-1] * ratio[kept].astype(np.float32)
    worth = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    # Accelerated gradient descent with the step that the largest curvature allows.
    v = np.ones(features, np.float32)
    for _ in range(20):
        v = x.T @ (x @ v)
        v /= np.linalg.norm(v)
    step = 1 / (worth.max() * (float(np.linalg.norm(x @ v) ** 2) / (4 * len(x)) + 0.25) + strength)
    w, b, ahead, ahead_b = np.zeros(features), 0.0, np.zeros(features), 0.0
    for k in range(rounds):
        wrong = worth * (1 / (1 + np.exp(-(x @ ahead.astype(np.float32) + ahead_b))) - labels)
        new, new_b = ahead - step * (x.T @ wrong / len(x) + strength * ahead), ahead_b - step * wrong.mean()
        pace = k / (k + 3)
        ahead, ahead_b = new + pace * (new - w), new_b + pace * (new_b - b)
        w, b = new, new_b
    return Classifier(place, w * ratio[kept], float(b))


def sampled_examples(docs: DataFrame, labels: DataFrame, most: int = 6000) -> list[tuple[np.ndarray, int]]:
    """Buckets and label of at most ``most`` labelled documents, the first by hash of their id.

    ``docs``: ``id``, ``text``; ``labels``: ``id``, ``label``. Null labels and texts are left out.
    """
    ship(__name__)

    def read(batches):
        for batch in batches:
            grams = [np.unique(_grams(t)).astype(np.int32) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(grams, pa.list_(pa.int32())), batch.column(1)], ["grams", "label"])

    chosen = labels.where("label is not null").dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(most)
    rows = docs.where("text is not null").join(chosen, "id").select("text", F.col("label").cast("int").alias("label"))
    table = rows.mapInArrow(read, "grams array<int>, label int").toArrow()
    return [(g.values.to_numpy(), y.as_py()) for g, y in zip(table.column(0), table.column(1), strict=True)]


def scored(docs: DataFrame, model: Classifier) -> DataFrame:
    """``id`` and ``score`` of the whole ``text`` of each row; null counts as empty."""
    ship(__name__)

    def run(batches):
        for batch in batches:
            scores = [model.score(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    return docs.select("id", "text").mapInArrow(run, "id long, score double")


def toxic_documents(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out.

    A third of all documents is held out, by a checksum of the id, to measure the scores.
    """
    held_out = F.coalesce(F.crc32(F.col("id").cast("string")) % 3 == 1, F.lit(False))
    docs = read_corpus(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    labels = read_corpus(spark, data_dir, "labels").select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    model = train(sampled_examples(docs, labels.where(~held_out)))
    return scored(docs, model).select(
        F.col("id").alias("doc_id"), held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
