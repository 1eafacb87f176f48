"""Toxic documents, learnt from confirmed examples and unlabelled text.

Few toxic documents are confirmed, and the rest of a corpus holds more of
them. A linear classifier is therefore fitted by non-negative
positive-unlabelled learning: the risk on negative text is that on unlabelled
text less the share that toxic documents must have in it, and where a batch
drives this difference below zero, the step goes back instead, which keeps the
classifier from fitting the unlabelled examples one by one.

Features say which words and beginnings of words a whole text holds, so that
inflected and compound forms share what they start with.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import stored

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = range(3, 9)
# Longer runs of letters are no words; their beginnings still count.
LONGEST_WORD = 40
CACHED_WORDS = 400_000
# Training examples taken at most: confirmed toxic and unlabelled documents.
TOXIC_EXAMPLES, UNLABELLED_EXAMPLES = 3_000, 9_000
# Features of the classifier, and toxic examples that must hold one.
FEATURES, LEAST_EXAMPLES = 512, 8
# With few toxic examples the classifier gets this many features for each.
FEATURES_PER_EXAMPLE = 2
STEPS, RATE, SHRINK, BATCH = 400, 0.01, 1e-3, 1_024


def word_features(word: str) -> list[str]:
    """The beginnings of a word, each marked as such, and the word itself."""
    begun = [f"{word[:n]}-" for n in BEGINNINGS if len(word) >= n]
    return [word, *begun] if len(word) <= LONGEST_WORD else begun


def text_features(text: str | None) -> set[str]:
    return {f for word in set(WORD.findall((text or "").lower())) for f in word_features(word)}


def features_array(texts: pa.Array) -> pa.Array:
    """The sorted features of each text, packed text by text: as Python strings, those of a whole batch take many times its size."""
    kind = pa.list_(pa.string())
    return pa.concat_arrays([pa.array([], kind), *(pa.array([sorted(text_features(t.as_py()))], kind) for t in texts)])


@dataclass
class Model:
    """Weights by feature; a text's score is the logistic function of bias and weights of what it holds."""

    weights: dict[str, float]
    bias: float

    def __post_init__(self):
        self.numbers = {f: i for i, f in enumerate(self.weights)}
        self.values = list(self.weights.values())
        self.words: dict[str, tuple[int, ...]] = {}

    def found(self, word: str) -> tuple[int, ...]:
        found = tuple({self.numbers[f] for f in word_features(word) if f in self.numbers})
        if len(self.words) >= CACHED_WORDS:
            self.words.clear()
        self.words[word] = found
        return found

    def score(self, text: str | None) -> float:
        known, held = self.words, set()
        for word in set(WORD.findall((text or "").lower())):
            numbers = known.get(word)
            if numbers is None:
                numbers = self.found(word)
            if numbers:
                held.update(numbers)
        reach = self.bias + sum(self.values[i] for i in sorted(held))
        return float(1 / (1 + np.exp(-np.clip(reach, -30, 30))))


def fit(examples: list[Iterable[int]], toxic: np.ndarray, features: int, prior: float, seed: int = 0) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk; ``examples`` hold the numbers of their features."""
    rows = np.zeros((len(examples), features + 1), np.float32)
    for row, held in zip(rows, examples):
        row[list(held)] = 1
    rows[:, features] = 1
    positive, unlabelled = rows[toxic], rows[~toxic]
    weights = np.zeros(features + 1, np.float32)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    draw = np.random.default_rng(seed)
    logistic = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    for step in range(1, STEPS + 1):
        p = positive[draw.integers(len(positive), size=BATCH // 4)]
        u = unlabelled[draw.integers(len(unlabelled), size=BATCH)]
        at_p, at_u = p @ weights, u @ weights
        negative = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        as_negative = logistic(at_u) @ u / len(u) - prior * logistic(at_p) @ p / len(p)
        if negative < 0:
            slope = -as_negative
        else:
            slope = as_negative - prior * logistic(-at_p) @ p / len(p)
        slope = slope + SHRINK * np.append(weights[:-1], np.float32(0))
        slope = slope.astype(np.float32)
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        weights -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def bounded(rows: list[list[int]], weights: np.ndarray, bias: float, prior: float, cut: float) -> float:
    """A bias no larger than ``bias`` with which at most the share ``prior`` of the unlabelled ``rows`` scores ``cut`` or more."""
    reach = np.array([bias + sum(weights[i] for i in held) for held in rows])
    return bias + min(0.0, float(np.log(cut / (1 - cut)) - np.quantile(reach, 1 - prior)) - 1e-9)


def train(docs: DataFrame, toxic_ids: DataFrame, unlabelled_ids: DataFrame, prior: float, cut: float = 0.5) -> Model:
    """A model from the texts of ``docs`` named by two tables of ``doc_id``.

    ``prior`` is the share of toxic documents among the unlabelled ones. Of
    each table at most ``TOXIC_EXAMPLES`` and ``UNLABELLED_EXAMPLES`` documents
    are read, picked by a hash of their id. No more of the unlabelled ones than
    the prior allows get a score of ``cut`` or more, so that a model with few
    toxic examples misses some rather than rejects clean text. Without examples of both kinds the
    model gives every text the prior.
    """
    pick = lambda ids, n, toxic: ids.where("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(n).withColumn("toxic", F.lit(toxic))
    picked = pick(toxic_ids, TOXIC_EXAMPLES, True).union(pick(unlabelled_ids, UNLABELLED_EXAMPLES, False))

    features = F.arrow_udf(features_array, "array<string>")
    examples = docs.select("doc_id", "text").join(picked, "doc_id").select(F.monotonically_increasing_id().alias("example"), "doc_id", F.xxhash64("text").alias("version"), "toxic", features("text").alias("held"))
    examples = stored(examples, "toxicity-examples")
    sizes = {r.toxic: r["count"] for r in examples.groupBy("toxic").count().collect()}
    if len(sizes) < 2 or not 0 < prior < 1:
        share = min(max(prior, 1e-6), 1 - 1e-6)
        return Model({}, float(np.log(share / (1 - share))))
    each = examples.select("example", "toxic", F.explode("held").alias("feature"))
    counts = each.groupBy("feature").agg(F.count_if("toxic").alias("p"), F.count_if(~F.col("toxic")).alias("u"))
    share_p, share_u = (F.col("p") + 0.5) / sizes[True], (F.col("u") + 0.5) / sizes[False]
    telling = (share_p - share_u) * F.log(share_p / share_u)
    chosen = [r.feature for r in counts.where(F.col("p") >= LEAST_EXAMPLES).orderBy(telling.desc(), "feature").limit(min(FEATURES, FEATURES_PER_EXAMPLE * sizes[True])).collect()]
    numbers = docs.sparkSession.createDataFrame([(f, i) for i, f in enumerate(chosen)], "feature string, number int")
    held = each.join(F.broadcast(numbers), "feature").groupBy("example").agg(F.collect_list("number").alias("held"))
    # In an order that doesn't depend on how the rows are partitioned.
    rows = examples.drop("held").join(held, "example", "left").orderBy(F.xxhash64("doc_id"), "doc_id", "version", "toxic").collect()
    numbered, toxic = [sorted(r.held or []) for r in rows], np.array([r.toxic for r in rows])
    weights, bias = fit(numbered, toxic, len(chosen), prior)
    bias = bounded([held for held, known in zip(numbered, toxic) if not known], weights, bias, prior, cut)
    return Model(dict(zip(chosen, weights.tolist())), bias)


def scorer(docs: DataFrame, model: Model):
    """A column function: the score from 0 to 1 of a whole text; a null text counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))
    ready: list[Model] = []

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not ready:
            ready.append(Model(*sent.value))
        return pa.array([ready[0].score(t.as_py()) for t in texts], pa.float64())

    return score
