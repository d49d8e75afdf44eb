"""Drops lines that recur across documents, also when some of their fields vary.

Every line is put in a tree of fixed depth: by its number of words, then by its leading words.
In its leaf it belongs to templates in which words with digits, and one part of the other words, may
be anything. A template found in enough documents is boilerplate. Copies of one document count as
one: documents are compared by word pairs of their lines, in which a line weighs as the square root
of its words. So neither many short notices nor one long notice make different documents alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.llm.ngram_join import similar_documents
from rxlens.llm.staging import staged
from rxlens.llm.textarrays import Words, as_long, mix, slices

LEADING_WORDS = 2
PARTS = 3
LEAST_WORDS = 5  # shorter lines vary in words with digits only
DOCUMENTS = 5
COPY_PERCENT = 60

_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True


def _templates(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every line with words: its text, number in the text, PARTS templates, and the bounds of its
    range in the last array, which has the smallest hashes of each line's word pairs, as many as the
    square root of its words.

    Lines of less than LEAST_WORDS words have one template, given PARTS times.
    """
    breaks = np.flatnonzero(data == 10)
    before_text = np.searchsorted(breaks, bounds[:-1])
    words = Words(data, bounds)
    if not len(words.hashes):
        return np.zeros(0, int), np.zeros(0, int), np.zeros((0, PARTS), np.uint64), np.zeros(1, int), np.zeros(0, int)
    line = np.searchsorted(breaks, words.starts)
    owner = words.owners()
    first = np.flatnonzero(np.r_[True, (line[1:] != line[:-1]) | (owner[1:] != owner[:-1])])
    sizes = np.diff(np.r_[first, len(line)])
    digits = np.r_[0, np.cumsum(_DIGIT[data])]
    hashes = np.where(digits[words.ends] > digits[words.starts], np.uint64(7), words.hashes)

    place = np.arange(len(line)) - np.repeat(first, sizes)
    size = np.repeat(sizes, sizes)
    placed = mix(hashes + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    part = np.where(place < LEADING_WORDS, -1, (place - LEADING_WORDS) * PARTS // np.maximum(size - LEADING_WORDS, 1))
    templates = np.empty((len(first), PARTS), np.uint64)
    for k in range(PARTS):
        fixed = (part != k) | (size < LEAST_WORDS)
        sums = np.add.reduceat(np.where(fixed, placed, np.uint64(0)), first)
        templates[:, k] = mix(sums + sizes.astype(np.uint64) + np.where(sizes < LEAST_WORDS, 0, k).astype(np.uint64) * np.uint64(1 << 32))

    following = np.r_[words.hashes[1:], np.uint64(0)]
    following[np.r_[first[1:], len(line)] - 1] = 0
    pairs = mix(words.hashes * np.uint64(0x9E3779B97F4A7C15) + following) >> np.uint64(28)
    pairs = np.sort(np.repeat(np.arange(len(first), dtype=np.uint64), sizes) << np.uint64(36) | pairs)
    weights = np.ceil(np.sqrt(sizes)).astype(int)
    pairs = (pairs[place < np.repeat(weights, sizes)] & np.uint64((1 << 36) - 1)).astype(np.int64)
    return owner[first], line[first] - before_text[owner[first]], templates, np.r_[0, np.cumsum(weights)], pairs


def without_recurring_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with recurring lines taken out of text.

    A line goes if one of its templates is in DOCUMENTS or more documents that aren't copies of one
    another. Copies, also with small changes, have COPY_PERCENT of their lines' chosen word pairs in
    common. A text with no other lines than recurring ones is left whole,
    for a comparison of whole documents.
    Null texts stay null, texts without such lines stay as they are, repeated rows are treated
    alike. The number of lines taken out is in a further column, dropped_lines, which replaces one
    of that name.
    """
    keyed = docs.withColumn("__text_key", F.xxhash64("doc_id", "text"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in slices(batch.column(1)):
                owners, numbers, templates, ranges, pairs = _templates(data, bounds)
                flat = pa.array(as_long(templates).ravel())
                yield pa.record_batch([
                    batch.column(0).take(pa.array(first + owners)), pa.array(numbers.astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, PARTS, dtype=np.int32)), flat),
                    pa.ListArray.from_arrays(pa.array(ranges.astype(np.int32)), pa.array(pairs)),
                ], names=["text_key", "line", "templates", "pairs"])

    texts = keyed.where("text is not null").select(F.col("__text_key").alias("text_key"), "text")
    lines = staged(texts.mapInArrow(parse, "text_key long, line int, templates array<long>, pairs array<long>"), "lines")
    rows = lines.select("text_key", "line", F.explode(F.array_distinct("templates")).alias("template"))

    # The found templates are written before they meet the lines again, so that Spark can split the
    # rows of a very frequent template over many tasks.
    ends = rows.groupBy("template").agg(F.min("text_key").alias("a"), F.max("text_key").alias("b"))
    repeated = staged(ends.where("a <> b").select("template"), "repeated-templates")
    shared = staged(rows.join(repeated, "template"), "shared-lines")
    users = shared.select("template", "text_key").distinct()
    frequent = staged(users.groupBy("template").count().where(F.col("count") >= DOCUMENTS).select("template"), "frequent-templates")
    users = staged(users.join(frequent, "template"), "template-users")
    outlines = lines.join(users.select("text_key").distinct(), "text_key").groupBy("text_key").agg(
        F.array_join(F.flatten(F.collect_list("pairs")), " ").alias("text"), F.countDistinct("line").alias("lines"))
    outlines = staged(outlines, "outlines")
    copies = similar_documents(outlines.withColumnRenamed("text_key", "doc_id"), width=1, percent=COPY_PERCENT)
    groups = copies.select(F.col("doc_id").alias("text_key"), "component_id")
    spread = users.join(groups, "text_key").select("template", "component_id").distinct().groupBy("template").count()
    recurring = staged(spread.where(F.col("count") >= DOCUMENTS).select("template"), "recurring-templates")
    dropped = shared.join(recurring, "template").groupBy("text_key").agg(F.collect_set("line").alias("__lines"))
    dropped = dropped.join(outlines, "text_key").where(F.size("__lines") < F.col("lines")).select("text_key", "__lines")
    joined = keyed.join(dropped.withColumnRenamed("text_key", "__text_key"), "__text_key", "left")
    kept = F.filter(F.split("text", "\n"), lambda x, k: ~F.array_contains("__lines", k))
    return joined.withColumns({
        "text": F.when(F.col("__lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
        "dropped_lines": F.coalesce(F.size("__lines"), F.lit(0)),
    }).drop("__text_key", "__lines")
