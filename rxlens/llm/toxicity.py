"""A toxicity classifier whose scores hardly depend on which group a text mentions.

Logistic regression over words and word beginnings. In labelled texts that mention an identity
term, the term is swapped for others of its kind, and the fit is penalised for every change of
score this causes. So a group that toxic texts often mention doesn't count as toxic itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.llm.textarrays import Words, as_long, mix, slices

LABELLED_ROWS = 20_000
FEATURES = 1_000
LEAST_DEVIATION = 4.0
BEGINNINGS = (4, 5)
SWAP_PENALTY = 20.0
THRESHOLD = 0.7

# Terms of one kind, with a neutral one first in each.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys", "transgender", "gay", "lesbian", "straight", "queer"),
    ("believers", "muslims", "muslim", "christians", "christian", "jews", "jewish", "hindus", "buddhists", "atheists"),
    ("folks", "black", "white", "asian", "african", "latino", "arab", "european", "american", "mexican"),
    ("persons", "immigrants", "refugees", "foreigners", "disabled", "deaf", "blind", "elderly", "young", "old"),
)

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


def _features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's words and word beginnings, without punctuation, and their texts."""
    words = Words(_PLAIN[data], bounds)
    owners, hashes, texts = words.owners(), [words.hashes], [words.owners()]
    for length in BEGINNINGS:
        longer = words.ends - words.starts > length
        starts = words.starts[longer]
        hashes.append(mix(words.between(starts, starts + length) + np.uint64(length)))
        texts.append(owners[longer])
    return np.concatenate(hashes), np.concatenate(texts)


def _term_features(term: str) -> np.ndarray:
    data = np.frombuffer(term.encode(), np.uint8)
    return _features(data, np.array([0, len(data)]))[0]


@dataclass
class Model:
    """Feature hashes in rising order, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def active(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(text, feature number) of every known feature a text has, once each."""
        if not len(self.features):
            return np.zeros(0, int), np.zeros(0, int)
        hashes, texts = _features(data, bounds)
        likely = np.zeros(1 << 16, bool)
        likely[self.features & np.uint64(0xFFFF)] = True
        maybe = likely[hashes & np.uint64(0xFFFF)]
        hashes, texts = hashes[maybe], texts[maybe]
        at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
        known = self.features[at] == hashes
        pairs = np.unique(texts[known] * len(self.features) + at[known])
        return pairs // len(self.features), pairs % len(self.features)

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        texts, features = self.active(data, bounds)
        sums = np.bincount(texts, self.weights[features], len(bounds) - 1)
        return 1 / (1 + np.exp(-np.clip(sums + self.bias, -500, 500)))


def fit(inputs: np.ndarray, labels: np.ndarray, swaps: np.ndarray, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression, penalised for the score changes ``swaps @ weights``.

    The bias stays at the labels' base rate, so that a single telling word can decide.
    """
    n, positive = len(labels), labels.sum()
    bias = float(np.log((positive + 1) / (n - positive + 1)))
    changes = swaps * np.sqrt(SWAP_PENALTY / max(n, 1))
    keep = 0.05 / max(n, 1)
    weights = ahead = np.zeros(inputs.shape[1])
    if not inputs.size:
        return weights, bias
    curvature = 0.25 * np.linalg.norm(inputs.T @ inputs, 2) / n + np.linalg.norm(changes.T @ changes, 2) + keep
    speed = 1.0
    for _ in range(steps):  # accelerated gradient steps
        wrong = 1 / (1 + np.exp(-np.clip(inputs @ ahead.astype(inputs.dtype) + bias, -60, 60))) - labels
        slope = inputs.T @ wrong.astype(inputs.dtype) / n + changes.T @ (changes @ ahead) + keep * ahead
        following, faster = ahead - slope / curvature, (1 + np.sqrt(1 + 4 * speed * speed)) / 2
        ahead = following + (speed - 1) / faster * (following - weights)
        weights, speed = following, faster
    return weights, bias


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> Model:
    """Fits a model on ``docs`` (doc_id, text) labelled by ``labels`` (doc_id, toxic 0/1).

    At most LABELLED_ROWS labelled rows are used, picked by a hash of their id; null labels and
    texts are left out. Features are the up to FEATURES words and word beginnings whose share
    among toxic texts deviates most, by LEAST_DEVIATION standard errors or more. Without labelled
    texts every score is one half.
    """
    spark = docs.sparkSession
    chosen = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("long").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(LABELLED_ROWS)
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = np.asarray(batch.column(1))
            for first, data, bounds in slices(batch.column(0)):
                hashes, owners = _features(data, bounds)
                order = np.lexsort((hashes, owners))
                hashes, owners = hashes[order], owners[order]
                once = np.r_[True, (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])][: len(hashes)]
                found, at = np.unique(hashes[once], return_inverse=True)
                marked = toxic[first + owners[once]]
                yield pa.record_batch([pa.array(as_long(found)), pa.array(np.bincount(at, minlength=len(found))),
                                       pa.array(np.bincount(at, marked, len(found)).astype(np.int64))], names=["feature", "n", "toxic"])

    n, positive = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    base = (positive + 0.5) / (n + 1)
    counts = texts.mapInArrow(count, "feature long, n long, toxic long").groupBy("feature").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    deviation = F.abs(F.col("toxic") - base * F.col("n")) / F.sqrt(F.col("n") * base * (1 - base) + 1)
    best = counts.withColumn("deviation", deviation).where(F.col("deviation") >= LEAST_DEVIATION)
    names = best.orderBy(F.desc("deviation"), "feature").limit(FEATURES).select("feature").collect()
    features = np.sort(np.array([r[0] for r in names], np.int64).view(np.uint64))
    model = Model(features, np.zeros(len(features)), 0.0)
    shared = spark.sparkContext.broadcast(model)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in slices(batch.column(0)):
                owners, active = shared.value.active(data, bounds)
                cuts = np.searchsorted(owners, np.arange(len(bounds)))
                yield pa.record_batch([batch.column(1).slice(first, len(bounds) - 1),
                                       pa.array([active[a:b].astype("<u2").tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
                                      names=["toxic", "active"])

    rows = texts.mapInArrow(describe, "toxic long, active binary").collect()  # LABELLED_ROWS at most
    inputs = np.zeros((len(rows), len(features)), np.float32)
    for k, row in enumerate(rows):
        inputs[k, np.frombuffer(row.active, "<u2")] = 1
    model.weights, model.bias = fit(inputs, np.array([r.toxic for r in rows], float), _swaps(inputs, features))
    return model


def _swaps(inputs: np.ndarray, features: np.ndarray) -> np.ndarray:
    """The changes of inputs when a term is swapped for another, weighted by the texts with the term."""
    changes = []
    for kind in IDENTITY_TERMS:
        vectors = np.array([np.isin(features, _term_features(t)) for t in kind], float)
        for k, own in enumerate(vectors):
            texts = int((inputs[:, own > 0] > 0).all(1).sum()) if own.any() else 0
            changes += [np.sqrt(texts / (len(kind) - 1)) * (own - other) for j, other in enumerate(vectors) if j != k and texts]
    return np.array(changes).reshape(len(changes), len(features))


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``docs`` (doc_id, text).

    Null, empty and featureless texts get the score of the bias alone. predicted is 1 from
    THRESHOLD on. Repeated rows are scored each on its own; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [shared.value.scores(data, bounds) for _, data, bounds in slices(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(np.concatenate([np.zeros(0), *parts]))], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double").withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
