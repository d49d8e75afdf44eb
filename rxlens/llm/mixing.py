"""Samples documents so that the mix of sources, languages and topics meets target shares.

Iterative proportional fitting rakes the token totals of (source, language, topic) cells until
every margin has its target; what a cell's total is multiplied by is its weight, and the weights,
scaled to 1 at most, are the documents' chances of being kept. Weights are bounded, so that a small
cell with odd company can't make all others scarce.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlens.llm.staging import staged, summed_vector, vector_rows
from rxlens.llm.textarrays import Words, slices

TOPICS = 8
BUCKETS = 512
PASSES = 2
LOCAL_CELLS = 50_000
FLATTENING = 0.9
LARGEST_WEIGHT = 2.0
MARGINS = ("source", "lang", "topic")


def _profiles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's damped word counts by bucket, scaled to length 1, and its number of words."""
    words = Words(data, bounds)
    texts = len(bounds) - 1
    bucket = words.owners() * BUCKETS + (words.hashes % np.uint64(BUCKETS)).astype(np.int64)
    counts = np.sqrt(np.bincount(bucket, minlength=texts * BUCKETS).reshape(texts, BUCKETS))
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9), np.diff(words.bounds)


def learn_topics(docs: DataFrame) -> np.ndarray:
    """Centres of TOPICS groups of texts with similar words, by k-means passes over all of ``docs``.

    The first pass deals the texts out by random directions.
    """
    centres = np.random.default_rng(7).standard_normal((TOPICS, BUCKETS))
    for _ in range(PASSES):
        shared = docs.sparkSession.sparkContext.broadcast(centres)

        def add(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros((TOPICS, BUCKETS))
            for batch in batches:
                for _, data, bounds in slices(batch.column(0)):
                    profiles, _ = _profiles(data, bounds)
                    nearest = np.eye(TOPICS)[(profiles @ shared.value.T).argmax(1)]
                    total += nearest.T @ profiles
            rows = list(vector_rows(np.rint(total.ravel() * 1000).astype(np.int64)))
            yield pa.record_batch([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], names=["block", "counts"])

        sums = summed_vector(docs.select("text").mapInArrow(add, "block int, counts binary"), TOPICS * BUCKETS).reshape(TOPICS, BUCKETS)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def rake(totals: np.ndarray, members: list[np.ndarray], targets: list[np.ndarray],
         most: float = np.inf, rounds: int = 500) -> np.ndarray:
    """Weights of the cells that give every margin its target share.

    ``members`` has the category of each cell for each margin, ``targets`` the shares by category.
    No weight exceeds ``most``; other cells make up for those that are held back, so the targets
    are still met where that is possible.
    """
    start = totals / max(totals.sum(), 1e-9)
    fitted = start
    for _ in range(rounds):
        before = fitted
        for own, target in zip(members, targets):
            sums = np.bincount(own, fitted, len(target))
            fitted = fitted * (target / np.maximum(sums, 1e-300))[own]
        fitted = np.minimum(fitted, most * start)
        if np.abs(fitted - before).max(initial=0) < 1e-12:
            break
    return fitted / np.maximum(start, 1e-300)


def raised(total):
    """What a category's target is in proportion to: its total, an array or a column, to the power FLATTENING."""
    return total ** FLATTENING


def flattened(totals: np.ndarray) -> np.ndarray:
    """Target shares that lift rare categories a little."""
    return _shares(raised(np.maximum(totals, 0.0)))


def _shares(values: np.ndarray) -> np.ndarray:
    return values / max(values.sum(), 1e-300)


def _local_weights(cells: pd.DataFrame, targets) -> np.ndarray:
    members, shares = [], []
    for name in MARGINS:
        own, names = pd.factorize(cells[name], sort=True)
        members.append(own)
        shares.append(_shares(targets(np.bincount(own, cells["n"], len(names)))))
    return rake(cells["n"].to_numpy(float), members, shares, LARGEST_WEIGHT)


def _joined_weights(cells: DataFrame, targets, rounds: int = 500) -> DataFrame:
    """``cells`` with the column weight, raked like :func:`rake` by sums and joins for each margin.

    Ends when no weight changes by a thousandth in a round.
    """
    total = float(max(cells.agg(F.sum("n")).first()[0] or 0, 1))
    wanted = {}
    for name in MARGINS:
        parts = staged(cells.groupBy(name).agg(targets(F.sum("n").cast("double")).alias("part")), "mix-targets")
        whole = float(max(parts.agg(F.sum("part")).first()[0] or 0, 1e-300))
        wanted[name] = parts.select(name, (F.col("part") / whole * total).alias("wanted"))
    fitted = cells.withColumn("weight", F.lit(1.0))
    for _ in range(rounds):
        fitted = fitted.withColumn("before", F.col("weight"))
        for name in MARGINS:
            sums = fitted.groupBy(name).agg(F.sum(F.col("n") * F.col("weight")).alias("sum"))
            factors = sums.join(wanted[name], name).select(name, (F.col("wanted") / F.greatest("sum", F.lit(1e-300))).alias("factor"))
            fitted = staged(fitted.join(factors, name).withColumn("weight", F.col("weight") * F.col("factor")).drop("factor"), "mix-weights")
        fitted = fitted.withColumn("weight", F.least("weight", F.lit(LARGEST_WEIGHT)))
        change = fitted.where("n > 0").agg(F.max(F.abs(F.col("weight") - F.col("before")))).first()[0]
        fitted = fitted.drop("before")
        if (change or 0) < 1e-3:
            break
    return fitted


def sampling_plan(docs: DataFrame, targets=raised) -> DataFrame:
    """``docs`` (doc_id, text, lang, source) as a column ``document``, with each row's mixing decision.

    Further columns: topic, n_tokens (words), source_group, lang_group, probability and selected.
    ``targets`` turns the token totals of a margin's categories, an array or a column, into values
    that their target shares are in proportion to. Every source and language has its own target;
    nulls are a category of their own. Up to LOCAL_CELLS cells are raked at once, more of them by
    joins. Null and empty texts have no tokens and
    the chances of their cell, or 1 if all of it is empty. The decision depends on doc_id alone
    within a cell, so repeated rows stay or go together. No rows give no rows.
    """
    centres = learn_topics(docs)
    shared = docs.sparkSession.sparkContext.broadcast(centres)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topics, tokens = np.zeros(len(batch), np.int32), np.zeros(len(batch), np.int64)
            for first, data, bounds in slices(batch.column(1)):
                profiles, words = _profiles(data, bounds)
                topics[first : first + len(words)] = (profiles @ shared.value.T).argmax(1)
                tokens[first : first + len(words)] = words
            yield pa.record_batch([batch.column(0), pa.array(topics), pa.array(tokens)], names=["document", "topic", "n_tokens"])

    def placed(columns: list[str]) -> DataFrame:
        rows = docs.select(F.struct(*columns).alias("document"), "text")
        return rows.mapInArrow(place, f"document {rows.schema['document'].dataType.simpleString()}, topic int, n_tokens long")

    def category(name: str) -> Column:
        return F.coalesce(F.col(f"document.{name}").cast("string"), F.lit(""))

    cells = staged(placed(["source", "lang"]).groupBy(category("source").alias("source"), category("lang").alias("lang"), "topic").agg(
        F.sum("n_tokens").alias("n")), "mix-cells")
    local = cells.limit(LOCAL_CELLS + 1).toPandas()
    if len(local) > LOCAL_CELLS:
        weighted = _joined_weights(cells, targets)
    else:
        local["weight"] = _local_weights(local, targets)
        weighted = docs.sparkSession.createDataFrame(
            [tuple(r) for r in local[[*MARGINS, "n", "weight"]].itertuples(index=False)],
            "source string, lang string, topic int, n long, weight double")
    largest = float(weighted.where("n > 0").agg(F.max("weight")).first()[0] or 1.0)
    table = weighted.select(F.col("source").alias("source_group"), F.col("lang").alias("lang_group"), "topic",
                            F.when(F.col("n") > 0, F.col("weight") / largest).otherwise(1.0).alias("probability"))
    if len(local) <= LOCAL_CELLS:
        table = F.broadcast(table)
    chance = F.pmod(F.xxhash64(F.col("document.doc_id"), F.lit("mix")), F.lit(1 << 53)) / float(1 << 53)
    whole = placed(docs.columns).withColumns({"source_group": category("source"), "lang_group": category("lang")})
    return whole.join(table, ["source_group", "lang_group", "topic"]).withColumn("selected", chance < F.col("probability"))


def mixed(docs: DataFrame, targets=raised) -> DataFrame:
    """The rows of ``docs`` that :func:`sampling_plan` selects, with their own columns."""
    return sampling_plan(docs, targets).where("selected").select("document.*")
