"""Language identification with bit-sliced Bloom filters over byte n-grams.

One filter cell holds a bit for each language, so looking an n-gram up returns all languages that
contain it. A text's language is the one most of its n-grams are found in, after the finds
expected by chance are taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlens.llm.textarrays import LOWER, mix, slices

NGRAM = 4
CELLS = 1 << 20
HASHES = 3
PER_LANGUAGE = 60_000
UNKNOWN = "und"

# Bytes that are no part of a word count as one space; bytes above 127 belong to letters.
_LETTER = LOWER.copy()
_LETTER[[b for b in range(128) if not chr(b).isalpha()]] = 0x20


def _ngrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every text's n-grams of NGRAM bytes, with a space before and after it, and their bounds."""
    sizes = np.diff(bounds)
    starts = bounds[:-1] + NGRAM * np.arange(len(sizes))
    padded = np.full(len(data) + NGRAM * (len(sizes) + 1), 0x20, np.uint32)
    padded[np.arange(len(data)) + np.repeat(starts - bounds[:-1] + 1, sizes)] = _LETTER[data]
    ends = np.r_[starts, starts[-1:] + sizes[-1:] + NGRAM]
    count = int(ends[-1])
    grams = padded[:count] | padded[1 : count + 1] << 8 | padded[2 : count + 2] << 16 | padded[3 : count + 3] << 24
    return grams, ends


@dataclass
class Filters:
    """The bit-sliced filter: ``cells`` x words of 64 languages, and each language's chance of a false find."""

    languages: list[str]
    cells: np.ndarray
    chance: np.ndarray

    @staticmethod
    def places(grams: np.ndarray) -> Iterator[np.ndarray]:
        scrambled = mix(grams.astype(np.uint64) + np.uint64(1))
        for k in range(HASHES):
            yield (scrambled >> np.uint64(20 * k) & np.uint64(CELLS - 1)).astype(np.int64)

    def found(self, grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """(texts, languages): corrected share of each text's n-grams found in each language."""
        sizes = np.diff(bounds)
        shares = np.zeros((len(sizes), len(self.languages)))
        for group in range(self.cells.shape[0]):
            masks = None
            for place in self.places(grams):
                cells = self.cells[group][place]
                masks = cells if masks is None else masks & cells
            for bit in range(min(64, len(self.languages) - 64 * group)):
                hits = np.add.reduceat((masks >> masks.dtype.type(bit)) & masks.dtype.type(1), bounds[:-1], dtype=np.int64)
                chance = self.chance[64 * group + bit]
                shares[:, 64 * group + bit] = (hits / sizes - chance) / (1 - chance)
        return np.clip(shares, 0, 1)


def learn_filters(docs: DataFrame) -> Filters:
    """Filters of the PER_LANGUAGE most frequent n-grams of each language in ``docs`` (text, lang).

    All texts count; rows without text or lang are left out. The result has a fixed size for each
    language. An n-gram is taken for a language only if it is not ten times rarer there than in
    another, which keeps out foreign passages.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch.column(1).unique().to_pylist():
                texts = batch.column(0).filter(pc.equal(batch.column(1), language))
                for _, data, bounds in slices(texts, 4 << 20):
                    grams = np.sort(_ngrams(data, bounds)[0])
                    first = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
                    yield pa.record_batch([pa.array([language] * len(first)), pa.array(grams[first].astype(np.int64)),
                                           pa.array(np.diff(np.r_[first, len(grams)]))], names=["lang", "gram", "n"])

    known = docs.where("text is not null and lang is not null").select("text", F.col("lang").cast("string"))
    counts = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rates = counts.join(F.broadcast(totals), "lang").withColumn("rate", F.col("n") / F.col("total"))
    rates = rates.withColumn("most", F.max("rate").over(Window.partitionBy("gram"))).where("10 * rate >= most")
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = rates.withColumn("place", F.row_number().over(best)).where(F.col("place") <= PER_LANGUAGE).select("lang", "gram").toPandas()

    languages = sorted(rows["lang"].unique())
    groups = -(-len(languages) // 64)
    kind = next(t for t, bits in ((np.uint8, 8), (np.uint16, 16), (np.uint32, 32), (np.uint64, 1 << 30)) if len(languages) <= bits)
    cells, chance = np.zeros((groups, CELLS), kind), np.zeros(len(languages))
    for k, language in enumerate(languages):
        grams = rows.loc[rows["lang"] == language, "gram"].to_numpy()
        used = np.zeros(CELLS, bool)
        for place in Filters.places(grams):
            used[place] = True
        cells[k // 64][used] |= kind(1 << k % 64)
        chance[k] = used.mean() ** HASHES
    return Filters(languages, cells, chance)


def identified(docs: DataFrame, filters: Filters) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text).

    ``score`` is the best language's part of all languages' corrected finds. Null texts and texts
    without a letter get ``und`` and 0, as do all if nothing was learned. A text whose n-grams no
    language has gets the first language and 0. Equal finds go to the first language by name.
    Repeated rows are judged each on its own; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            best, score = np.zeros(len(batch), int), np.zeros(len(batch))
            for first, data, bounds in slices(batch.column(1)):
                shares = known.found(*_ngrams(data, bounds))
                rows = slice(first, first + len(shares))
                best[rows] = shares.argmax(1)
                score[rows] = shares.max(1) / np.maximum(shares.sum(1), 1e-9)
            yield pa.record_batch([batch.column(0), pa.array(known.languages, pa.string()).take(pa.array(best)), pa.array(score)],
                                  names=["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    texts = docs.select(F.struct("doc_id", lettered.alias("lettered")).alias("doc_id"), "text")
    if not filters.languages:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    judged = texts.mapInArrow(judge, f"doc_id struct<doc_id: {kind}, lettered: boolean>, lang_pred string, score double")
    sure = F.col("doc_id.lettered")
    return judged.select("doc_id.doc_id", F.when(sure, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                         F.when(sure, F.col("score")).otherwise(0.0).alias("score"))
