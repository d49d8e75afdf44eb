"""A class-based bigram language model: words follow one another by class.

The probability of a word is that of its class after the class before, times that of the word in
its class. Exchange clustering assigns the classes: every unit in turn moves to the class that
makes the corpus likeliest. The first classes come from the most frequent words and, for all others,
groups by word ending. Then every training word moves to its own best class, by the classes before
and after it. A word that training texts don't have gets the class usual for its ending.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.llm.staging import staged, summed_vector, vector_rows
from rxlens.llm.textarrays import Words, as_long, slices

OWN_UNITS = 512
ENDINGS = 512
UNITS = OWN_UNITS + ENDINGS + 1
END_UNIT = UNITS - 1
CLASSES = 48
SWEEPS = 8
KNOWN_WORDS = 1 << 17
END = np.uint64(0x452821E638D01377)  # stands for the end of a text among word hashes
ADDED = 0.5
MOST_ROWS = 1 << 20  # counts held at a time in a task


def _tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with END after each text, their ending groups, and the bounds of the texts."""
    words = Words(data, bounds)
    group = OWN_UNITS + (words.between(np.maximum(words.starts, words.ends - 3), words.ends) % np.uint64(ENDINGS)).astype(np.int64)
    texts = len(bounds) - 1
    at = np.arange(len(words.hashes)) + words.owners()
    hashes, groups = np.full(len(at) + texts, END), np.full(len(at) + texts, END_UNIT)
    hashes[at], groups[at] = words.hashes, group
    return hashes, groups, words.bounds + np.arange(texts + 1)


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each unit, from the counts of units (rows) before units (columns).

    The last unit keeps class 0 for itself. Starts from units dealt out by frequency.
    """
    pairs = pairs.astype(float)
    units = len(pairs)
    frequent = np.argsort(-pairs.sum(0)[:-1], kind="stable")
    own = np.zeros(units, int)
    own[frequent] = 1 + np.arange(units - 1) % (classes - 1)
    table = np.zeros((classes, classes))
    np.add.at(table, (own[:, None], own[None, :]), pairs)
    diagonal = np.arange(classes)

    def weigh(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    for _ in range(sweeps):
        moved = 0
        for unit in frequent:
            after = np.bincount(own, pairs[unit], classes)
            before = np.bincount(own, pairs[:, unit], classes)
            twice, old = pairs[unit, unit], own[unit]
            if not after.sum() + before.sum():
                continue
            table[old] -= after
            table[:, old] -= before
            table[old, old] += twice
            after[old] -= twice
            before[old] -= twice
            rows, columns = weigh(table + after) - weigh(table), weigh(table + before[:, None]) - weigh(table)
            both = weigh(table[diagonal, diagonal] + after + before + twice) - weigh(table[diagonal, diagonal])
            gain = rows.sum(1) - rows[diagonal, diagonal] + columns.sum(0) - columns[diagonal, diagonal] + both
            for total, new in ((table.sum(1), after), (table.sum(0), before)):
                gain -= weigh(total + new.sum() + twice) - weigh(total)
            gain[0] = -np.inf
            best = int(gain.argmax())
            table[best] += after
            table[:, best] += before
            table[best, best] += twice
            own[unit] = best
            moved += best != old
        if not moved:
            break
    return own


def _summed(parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Rows of (word, group) counts, added up within a task as far as MOST_ROWS at a time allow."""
    def add_up(rows: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        words, groups, counts = map(np.concatenate, zip(*rows))
        order = np.lexsort((groups, words))
        words, groups = words[order], groups[order]
        first = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]) | (groups[1:] != groups[:-1])][: len(words)])
        return words[first], groups[first], np.add.reduceat(counts[order], first) if len(first) else counts

    def batch(rows: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(as_long(rows[0])), pa.array(rows[1].astype(np.int32)), pa.array(rows[2])], names=["word", "group", "n"])

    held: list[tuple[np.ndarray, ...]] = []
    for part in parts:
        held.append(part)
        if sum(len(r[0]) for r in held) > MOST_ROWS:
            held = [add_up(held)]
            if len(held[0][0]) > MOST_ROWS // 2:
                yield batch(held.pop())
    if held:
        yield batch(add_up(held))


@dataclass
class ClassModel:
    """``vocabulary`` (word, n, class) has a row for every training word and grows with the corpus; the
    arrays have fixed sizes: the KNOWN_WORDS most frequent words with their counts and classes, the
    classes of ending groups, and for each two classes the logarithm of transition over class size."""

    vocabulary: DataFrame | None
    tokens: int
    distinct: int
    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    endings: np.ndarray
    steps: np.ndarray

    def known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in ``words``, whether it is there) of each hash."""
        if not len(self.words):
            return np.zeros(len(hashes), int), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return at, self.words[at] == hashes

    def classified(self, hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """The class of each token, by its ending if the word isn't at hand."""
        at, known = self.known(hashes)
        classes = self.endings[groups]
        classes[known] = self.classes[at[known]]
        return classes


def _most_frequent(vocabulary: DataFrame, value: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the KNOWN_WORDS most frequent words in rising order, their counts and values, and their ranks."""
    top = vocabulary.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).select("word", "n", value).toPandas()
    words = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return words[order], top["n"].to_numpy(np.int64)[order], top[value].to_numpy(np.int64)[order], order


def learn_classes(docs: DataFrame) -> ClassModel:
    """Counts words and neighbours over all of ``docs`` (text; null: empty) and clusters the words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple[np.ndarray, ...]]:
            for batch in batches:
                for _, data, bounds in slices(batch.column(0)):
                    hashes, groups, _ = _tokens(data, bounds)
                    found, first, n = np.unique(hashes, return_index=True, return_counts=True)
                    yield found, groups[first], n
        return _summed(parts())

    counted = docs.select("text").mapInArrow(count, "word long, group int, n long")
    vocabulary = staged(counted.groupBy("word", F.col("group").alias("ending")).agg(F.sum("n").alias("n")), "vocabulary")
    sizes = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words, counts, endings, ranks = _most_frequent(vocabulary, "ending")

    # units: a number of its own for each of the most frequent words, and one for each ending
    units = endings.copy()
    own = np.flatnonzero((endings != END_UNIT) & (ranks <= OWN_UNITS))[:OWN_UNITS]
    units[own] = np.arange(len(own))
    plain = np.arange(UNITS)
    model = ClassModel(None, sizes[0], sizes[1], words, counts, units, plain, np.zeros((0, 0)))
    neighbours = _neighbours(docs, model, UNITS)
    first_classes = exchange(neighbours)
    model.classes, model.endings = first_classes[units], first_classes
    table = np.zeros((CLASSES, CLASSES))
    np.add.at(table, (first_classes[:, None], first_classes[None, :]), neighbours)

    classed = staged(vocabulary.join(_best_classes(docs, model, table), "word", "left").select(
        "word", "ending", "n", F.coalesce("class", F.lit(0)).alias("class")), "classes")  # only the end has none
    model.words, model.counts, model.classes, _ = _most_frequent(classed, "class")
    usual = np.zeros((UNITS, CLASSES))
    types, totals = np.zeros(CLASSES), np.zeros(CLASSES)
    for ending, own_class, n, distinct in classed.groupBy("ending", "class").agg(F.sum("n"), F.count("*")).collect():  # UNITS * CLASSES at most
        usual[ending, own_class] = distinct
        types[own_class] += distinct
        totals[own_class] += n
    model.endings = np.where(usual.any(1), usual.argmax(1), first_classes)
    table = _neighbours(docs, model, CLASSES)
    follow = (table + ADDED) / (table.sum(1, keepdims=True) + ADDED * CLASSES)
    model.steps = np.log10(follow) - np.log10(totals + ADDED * (types + 1))
    model.vocabulary = classed.select("word", "n", "class")
    return model


def _lookup(model: ClassModel) -> ClassModel:
    """The part of a model that tasks need."""
    return replace(model, vocabulary=None)


def _before(classes: np.ndarray, end: int) -> np.ndarray:
    """The class before each token; a text starts after an end."""
    return np.r_[end, classes[:-1]][: len(classes)]


def _neighbours(docs: DataFrame, model: ClassModel, size: int) -> np.ndarray:
    """How often a class (row) comes before another (column)."""
    shared = docs.sparkSession.sparkContext.broadcast(_lookup(model))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        end = int(shared.value.endings[END_UNIT])
        for batch in batches:
            for _, data, bounds in slices(batch.column(0)):
                hashes, groups, _ = _tokens(data, bounds)
                classes = shared.value.classified(hashes, groups)
                np.add.at(total, _before(classes, end) * size + classes, 1)
        rows = list(vector_rows(total))
        yield pa.record_batch([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], names=["block", "counts"])

    return summed_vector(docs.select("text").mapInArrow(count, "block int, counts binary"), size * size).reshape(size, size)


def _best_classes(docs: DataFrame, model: ClassModel, table: np.ndarray) -> DataFrame:
    """(word, class): for every word the class that makes its neighbours likeliest, all others staying as they are."""
    weights = np.log(table + ADDED)
    before = weights - np.log(table.sum(0) + ADDED * CLASSES)
    after = (weights - np.log(table.sum(1, keepdims=True) + ADDED * CLASSES)).T
    gains = np.concatenate([before, after])
    gains[:, 0] = -np.inf  # the end's own class
    shared = docs.sparkSession.sparkContext.broadcast((_lookup(model), gains))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple[np.ndarray, ...]]:
            for batch in batches:
                for _, data, bounds in slices(batch.column(0)):
                    hashes, groups, _ = _tokens(data, bounds)
                    classes = shared.value[0].classified(hashes, groups)
                    words = np.flatnonzero(groups != END_UNIT)
                    yield hashes[words], _before(classes, 0)[words], np.ones(len(words), np.int64)
                    yield hashes[words], CLASSES + classes[words + 1], np.ones(len(words), np.int64)
        return _summed(parts())

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch.column(1)
            groups, counts = (near.flatten().field(k).to_numpy() for k in ("group", "n"))
            starts = np.r_[0, np.cumsum(near.value_lengths().to_numpy())][:-1]
            best = np.add.reduceat(counts[:, None] * shared.value[1][groups], starts).argmax(1) if len(batch) else np.zeros(0, int)
            yield pa.record_batch([batch.column(0), pa.array(best.astype(np.int32))], names=["word", "class"])

    near = docs.select("text").mapInArrow(count, "word long, group int, n long").groupBy("word", "group").agg(F.sum("n").alias("n"))
    lists = near.groupBy("word").agg(F.collect_list(F.struct("group", "n")).alias("near"))  # 2 * CLASSES at most
    return lists.mapInArrow(choose, "word long, class int")


def log_probabilities(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Scores every row of ``docs`` (doc_id, text).

    Returns doc_id, n_tokens (words and one end), n_known (of them in the training texts),
    train_tokens, base_score (log10 probability by word counts alone, ADDED to each) and score
    (that by classes). Null and empty texts are an end alone. Repeated rows are scored each on
    its own; other columns are ignored; an empty table gives no rows.

    Counts and classes of frequent words are at hand in every task; those of all other words are joined.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_lookup(model))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in slices(batch.column(1)):
                hashes, groups, ranges = _tokens(data, bounds)
                at, known = shared.value.known(hashes)
                classes = shared.value.classified(hashes, groups).astype(np.uint8)
                counts = np.zeros(len(hashes))
                counts[known] = np.log10(shared.value.counts[at[known]] + ADDED)
                rare = np.flatnonzero(~known)
                cuts = pa.array(np.r_[0, np.cumsum(~known)][ranges].astype(np.int32))
                places = rare - np.repeat(ranges[:-1], np.diff(np.searchsorted(rare, ranges)))
                others = pa.StructArray.from_arrays([pa.array(as_long(hashes[rare])), pa.array(places.astype(np.int32))], ["word", "place"])
                yield pa.record_batch([
                    batch.column(0).slice(first, len(bounds) - 1), pa.array(np.add.reduceat(counts, ranges[:-1])),
                    pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(ranges.astype(np.int32)), pa.py_buffer(classes)]),
                    pa.ListArray.from_arrays(cuts, others),
                ], names=["doc_id", "counts", "classes", "others"])

    parts = docs.select("doc_id", "text").mapInArrow(
        look_up, f"doc_id {kind}, counts double, classes binary, others array<struct<word:long,place:int>>")
    parts = staged(parts.withColumn("row", F.monotonically_increasing_id()), "token-classes")
    found = parts.select("row", F.inline("others")).join(model.vocabulary, "word").groupBy("row").agg(
        F.collect_list(F.struct("place", "class", "n")).alias("found"))
    joined = parts.withColumn("n_others", F.size("others")).join(found, "row", "left").select("doc_id", "counts", "classes", "n_others", "found")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = np.log10(shared.value.tokens + ADDED * (shared.value.distinct + 1))
        for batch in batches:
            sequences = batch.column(2)
            ranges = np.frombuffer(sequences.buffers()[1], np.int32)[sequences.offset : sequences.offset + len(batch) + 1].astype(int)
            classes = np.frombuffer(sequences.buffers()[2], np.uint8)[ranges[0] : ranges[-1]].astype(int) if len(batch) else np.zeros(0, int)
            ranges = ranges - ranges[0]
            n_found = batch.column(4).value_lengths().fill_null(0).to_numpy().astype(int)
            texts = np.repeat(np.arange(len(batch)), n_found)
            place, own, n = (batch.column(4).flatten().field(k).to_numpy() for k in ("place", "class", "n"))
            classes[ranges[texts] + place] = own
            before = _before(classes, 0)
            steps = np.add.reduceat(shared.value.steps[before, classes], ranges[:-1]) if len(batch) else np.zeros(0)
            unknown = batch.column(3).to_numpy() - n_found
            counts = batch.column(1).to_numpy() + np.bincount(texts, np.log10(n + ADDED), len(batch)) + unknown * np.log10(ADDED)
            tokens = np.diff(ranges)
            yield pa.record_batch([
                batch.column(0), pa.array(tokens), pa.array(tokens - unknown), pa.array(np.full(len(batch), shared.value.tokens)),
                pa.array(counts - whole * tokens), pa.array(counts + steps),
            ], names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return joined.mapInArrow(score, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
