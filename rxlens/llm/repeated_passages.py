"""Removes passages that an earlier document already has.

Passages are compared by windows of words. Every window has a landmark, a symbol of the recompressed
text that depends on the window's words alone. Windows are compared only if their landmark is in
several documents, and first in runs: a run of windows under one landmark that is equal in two
documents needs no further look. Only where runs differ are single windows compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.llm.recompression import landmarks
from rxlens.llm.staging import staged
from rxlens.llm.textarrays import Words, as_long, mix, range_hasher, slices

WINDOW = 50


def _ranges(column: pa.Array, first: int, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first, last) of every range in lists of structs, for ``texts`` rows from ``first`` on."""
    part = column.slice(first, texts)
    sizes = part.value_lengths().fill_null(0).to_numpy()
    flat = part.flatten()
    names = ("first", "last")
    return np.repeat(np.arange(texts), sizes), *(flat.field(k).to_numpy().astype(np.int64) for k in names)


def _steps(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers of all ranges, both ends included."""
    sizes = last - first + 1
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


def _kept_text(data: np.ndarray, words: Words, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept words of each text with a space between them, as bytes and their bounds."""
    chosen = np.flatnonzero(kept)
    owners = words.owners()[chosen]
    inner = np.r_[owners[1:] == owners[:-1], False][: len(chosen)]  # a space follows
    change = np.zeros(len(data) + 2, np.int32)
    np.add.at(change, words.starts[chosen], 1)
    np.add.at(change, words.ends[chosen] + inner, -1)
    taken = np.cumsum(change[: len(data)]) > 0
    out = data.copy()
    out[words.ends[chosen[inner]]] = 0x20
    sizes = np.bincount(owners, words.ends[chosen] - words.starts[chosen] + inner, len(words.bounds) - 1)
    return out[taken], np.r_[0, np.cumsum(sizes)].astype(np.int64)


def without_repeated_passages(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for every row of ``docs`` (doc_id, text).

    A word is removed if it lies in a window of ``width`` words that a document with a smaller doc_id
    has too. Windows are judged on the input, not on what is left. Words are compared as they stand.
    text has the kept words, with one space between them; null, empty and blank texts give an empty
    one. Rows with one doc_id are one document: they don't remove words from each other. Rows
    without a doc_id neither lose words nor take any from others. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.withColumn("text_key", F.xxhash64("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, bounds in slices(batch.column(2)):
                words = Words(data, bounds, cased=True)
                texts, first, last, landmark = landmarks(words.hashes, words.bounds, width)
                covered = range_hasher(words.hashes)(first, last + width)
                offset = words.bounds[texts]
                rows = pa.array(start + texts)
                yield pa.record_batch([
                    batch.column(0).take(rows), batch.column(1).take(rows), pa.array(as_long(landmark)),
                    pa.array(as_long(mix(covered + (last - first).astype(np.uint64)))), pa.array((first - offset).astype(np.int32)), pa.array((last - offset).astype(np.int32)),
                ], names=["doc_id", "text_key", "landmark", "passage", "first", "last"])

    readable = keyed.where("doc_id is not null and text is not null").select("doc_id", "text_key", "text")
    runs = staged(readable.mapInArrow(
        describe, f"doc_id {kind}, text_key long, landmark long, passage long, first int, last int"), "window-runs")
    # Each list of keys is written before it meets the runs, so that Spark can split very frequent ones over tasks.
    holders = runs.groupBy("landmark").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
    shared = staged(holders.where("a < b").select("landmark"), "shared-landmarks")
    common = staged(runs.join(shared, "landmark", "left_semi"), "common-runs")
    origins = staged(common.groupBy("landmark", "passage").agg(F.min("doc_id").alias("origin")), "passage-origins")
    differing = staged(origins.groupBy("landmark").agg(F.count("*").alias("n")).where("n > 1").select("landmark"), "differing-landmarks")
    placed = common.join(origins, ["landmark", "passage"])
    repeats = placed.where("doc_id > origin").select("doc_id", "text_key", "first", "last")

    def gathered(rows: DataFrame) -> DataFrame:
        """The ranges of each text."""
        return rows.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))

    # of equal runs, the one in the earliest document stands for all
    open_runs = gathered(placed.where("doc_id = origin").join(differing, "landmark", "left_semi"))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, bounds in slices(batch.column(2)):
                words = Words(data, bounds, cased=True)
                texts, first, last = _ranges(batch.column(3), start, len(bounds) - 1)
                at = _steps(first, last)
                texts = np.repeat(texts, last - first + 1)
                begin = at + words.bounds[texts]
                rows = pa.array(start + texts)
                yield pa.record_batch([
                    batch.column(0).take(rows), batch.column(1).take(rows), pa.array(as_long(range_hasher(words.hashes)(begin, begin + width))), pa.array(at.astype(np.int32)),
                ], names=["doc_id", "text_key", "window", "first"])

    texts = readable.join(open_runs, ["doc_id", "text_key"]).select("doc_id", "text_key", "text", "ranges")
    windows = staged(texts.mapInArrow(spell, f"doc_id {kind}, text_key long, window long, first int"), "windows")
    earliest = windows.groupBy("window").agg(F.min("doc_id").alias("origin"), F.max("doc_id").alias("latest"))
    earliest = staged(earliest.where("origin < latest").select("window", "origin"), "window-origins")
    later = windows.join(earliest, "window").where("doc_id > origin").select("doc_id", "text_key", "first", F.col("first").alias("last"))
    removed = staged(gathered(repeats.unionByName(later)), "repeated-passages")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, bounds in slices(batch.column(1)):
                words = Words(data, bounds, cased=True)
                texts, first, last = _ranges(batch.column(2), start, len(bounds) - 1)
                change = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(change, first + words.bounds[texts], 1)
                np.add.at(change, last + words.bounds[texts] + width, -1)
                kept = np.cumsum(change[:-1]) == 0
                text, ends = _kept_text(data, words, kept)
                gone = np.add.reduceat(np.append(~kept, False).astype(np.int64), words.bounds[:-1]) * (np.diff(words.bounds) > 0)
                yield pa.record_batch([
                    batch.column(0).slice(start, len(bounds) - 1), pa.array(np.diff(words.bounds)), pa.array(gone),
                    pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(ends), pa.py_buffer(text)).cast(pa.string()),
                ], names=["doc_id", "n_words", "n_removed", "text"])

    whole = keyed.join(removed, ["doc_id", "text_key"], "left").select("doc_id", "text", "ranges")
    return whole.mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, text string")
