"""Similarity join on word n-grams with prefix filters under several token orders.

Two sets with Jaccard similarity t or more share an n-gram among the first
``n - ceil(t * n) + 1`` of each, whatever order the n-grams are put in, and k n-grams if k - 1 more
are taken. Rare n-grams go first, so passages and phrases that many documents share hardly ever
make candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlens.llm.components import connected_components
from rxlens.llm.staging import staged, summed_vector, vector_rows
from rxlens.llm.textarrays import Words, as_long, mix, slices, windows

SKETCH = 1 << 20
ORDER_SEEDS = (0x243F6A8885A308D3, 0x13198A2E03707344, 0xA4093822299F31D0)
BLOCK_SHINGLES = 1_500_000
EXTRA_PERCENT = 2
FEW_SETS = 8


def _sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct n-gram hashes) of every text."""
    for first, data, bounds in slices(column):
        hashes, ranges = windows(Words(data, bounds), width)
        for k in range(len(ranges) - 1):
            yield first + k, np.unique(hashes[ranges[k] : ranges[k + 1]])


def _prefix_length(n: int, percent: int) -> int:
    return n - -(-percent * n // 100) + 1


def _meetings(postings: DataFrame) -> DataFrame:
    """(leader, set_id): sets that may be linked, grouped so that any such two have a leader in common.

    Sets under an n-gram that many have are grouped under the smallest of them. Under other n-grams
    they meet in pairs, and a pair counts only if it meets under as many n-grams as ``shared``, the
    number that linked sets of that size have in common among those posted.
    """
    under = Window.partitionBy("gram")
    following = under.orderBy("set_id")
    others = F.array(*(F.lead(F.struct("set_id", "shared"), k).over(following) for k in range(1, FEW_SETS)))
    posted = postings.select("set_id", "shared", F.count("*").over(under).alias("sets"), F.min("set_id").over(under).alias("first"), others.alias("others"))

    def meeting(leader: str, member: Column, least: Column) -> Column:
        return F.struct(F.col(leader).alias("leader"), member.alias("set_id"), least.alias("least"))

    grouped = F.array(meeting("first", F.col("set_id"), F.lit(1)))
    paired = F.transform(F.filter("others", lambda o: o.isNotNull()), lambda o: meeting("set_id", o["set_id"], F.least("shared", o["shared"])))
    met = posted.where("sets > 1").select(F.explode(F.when(F.col("sets") > FEW_SETS, grouped).otherwise(paired)).alias("m")).select("m.*")
    met = met.where("leader <> set_id").groupBy("leader", "set_id").agg(F.count("*").alias("met"), F.min("least").alias("least"))
    return met.where("met >= least").select("leader", "set_id")


def _set_id(grams: np.ndarray) -> np.uint64:
    return np.bitwise_xor.reduce(mix(grams + np.uint64(len(grams)))) if len(grams) else np.uint64(0)


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Documents whose sets of ``width``-word n-grams have a Jaccard similarity of ``percent`` / 100
    or more are linked; component_id is the smallest doc_id reachable over links. A-Z count as
    a-z. A text shorter than ``width`` words is one n-gram. Null, empty and blank texts have
    n_shingles 0 and are linked with nothing. Rows with one doc_id are taken as one document only
    in component_id. Rows without a doc_id make no links of their own: they have the component_id of
    documents with an equal set, or null. Other columns are ignored; an empty table gives no rows.

    Equal sets are one set from the start. The others are posted under their first n-grams in the
    first order, and sets that meet there form groups. Groups are compared in blocks of bounded
    size, and a comparison returns a tree of links, not the pairs. A group of very many different
    near copies is still compared block against block.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SKETCH, np.int64)
        for batch in batches:
            sizes, ids = np.zeros(len(batch), np.int32), np.zeros(len(batch), np.uint64)
            for first, data, bounds in slices(batch.column(1)):
                hashes, ranges = windows(Words(data, bounds), width)
                counts += np.bincount((hashes >> np.uint64(44)).astype(np.int64), minlength=SKETCH)
                for k in range(len(ranges) - 1):
                    grams = np.unique(hashes[ranges[k] : ranges[k + 1]])
                    sizes[first + k], ids[first + k] = len(grams), _set_id(grams)
            none = pa.nulls(len(batch))
            yield pa.record_batch([batch.column(0), pa.array(sizes), pa.array(as_long(ids)), none.cast(pa.int32()), none.cast(pa.binary())],
                                  names=["doc_id", "n_shingles", "set_id", "block", "counts"])
        rows = list(vector_rows(counts))
        none = pa.nulls(len(rows))
        yield pa.record_batch([none.cast(pa.int64()), none.cast(pa.int32()), none.cast(pa.int64()),
                               pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())],
                              names=["doc_id", "n_shingles", "set_id", "block", "counts"])

    signed = staged(docs.mapInArrow(sign, "doc_id long, n_shingles int, set_id long, block int, counts binary"), "sets")
    frequency = summed_vector(signed, SKETCH)
    shared_counts = docs.sparkSession.sparkContext.broadcast(np.minimum(frequency, (1 << 32) - 1).astype(np.uint32))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, posted = shared_counts.value, set()
        for batch in batches:
            grams_out, sets_out, shared_out = [], [], []
            for _, grams in _sets(batch.column(0), width):
                if not len(grams) or (name := _set_id(grams)) in posted:
                    continue
                if len(posted) > 1_000_000:
                    posted.clear()  # posting a set again only costs rows
                posted.add(name)
                keys = (order[grams >> np.uint64(44)].astype(np.uint64) << np.uint64(32)) | (mix(grams ^ np.uint64(ORDER_SEEDS[0])) >> np.uint64(32))
                shared = 1 + len(grams) * EXTRA_PERCENT // 100
                length = min(_prefix_length(len(grams), percent) + shared - 1, len(grams))
                chosen = grams[np.argpartition(keys, length - 1)[:length]] if length < len(grams) else grams
                grams_out.append(chosen)
                sets_out.append(np.full(len(chosen), name, np.uint64))
                shared_out.append(np.full(len(chosen), shared, np.int32))
            if grams_out:
                yield pa.record_batch([pa.array(as_long(np.concatenate(grams_out))), pa.array(as_long(np.concatenate(sets_out))),
                                       pa.array(np.concatenate(shared_out))], names=["gram", "set_id", "shared"])

    postings = docs.select("text").mapInArrow(post, "gram long, set_id long, shared int")
    met = staged(_meetings(postings), "groups")
    members = met.unionByName(met.select("leader", F.col("leader").alias("set_id")).distinct())

    documents = signed.where("block is null")
    sets = documents.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n"))
    by_size = Window.partitionBy("leader").orderBy("n", "first_id")
    placed = members.join(sets, "set_id").select("leader", "first_id", "n", F.lag("n").over(by_size).alias("less"), F.lead("n").over(by_size).alias("more"))
    # sets of one group with no other of fitting size have no link there
    placed = placed.where(f"100 * less >= {percent} * n or 100 * n >= {percent} * more").select("leader", "first_id", "n")
    placed = staged(placed, "members")
    blocks = placed.groupBy("leader").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = placed.join(blocks, "leader").withColumn("own", F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = placed.select("leader", "first_id", "own", other.alias("other")).select(
        "leader", "first_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    # a shuffle at every size: the sets to compare grow with the documents
    texts = docs.join(placed.hint("merge"), docs.doc_id == placed.first_id).select("leader", "low", "high", "first_id", "text")

    def compare(group: pa.Table) -> pa.Table:
        ids = np.asarray(group.column("first_id").combine_chunks())
        ids, rows = np.unique(ids, return_index=True)
        column = group.column("text").combine_chunks().take(pa.array(rows))
        roots = link_sets([grams for _, grams in _sets(column, width)], percent)
        linked = roots != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[roots[linked]]})

    links = texts.groupBy("leader", "low", "high").applyInArrow(compare, "a long, b long")
    components = connected_components(links)
    return (
        documents.join(sets.select("set_id", "first_id"), "set_id", "left")
        .join(components, F.col("first_id") == F.col("node"), "left")
        .select("doc_id", F.col("n_shingles").cast("long").alias("n_shingles"),
                F.when(F.col("n_shingles") > 0, F.coalesce("component", "first_id")).otherwise(F.col("doc_id")).alias("component_id"))
    )


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its component under links of ``percent`` / 100 similarity.

    A pair is verified only if it shares a first n-gram under every one of several orders, is of
    fitting sizes and not yet connected.
    """
    sizes = np.array([len(s) for s in sets])
    grams, numbers, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    bounds = np.r_[0, np.cumsum(sizes)]
    owners = np.repeat(np.arange(len(sets)), sizes)

    def index(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sets by n-gram, over the given positions."""
        by_gram = at[np.argsort(numbers[at], kind="stable")]
        return np.r_[0, np.cumsum(np.bincount(numbers[at], minlength=len(grams)))], owners[by_gram]

    def holders(lists: tuple[np.ndarray, np.ndarray], own: np.ndarray) -> np.ndarray:
        """The sets under each of the n-grams ``own``, one after the other."""
        first, length = lists[0][own], lists[0][own + 1] - lists[0][own]
        step = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        return lists[1][np.repeat(first, length) + step]

    orders = []
    for seed in ORDER_SEEDS:
        rank = np.empty(len(grams), np.int64)
        rank[np.lexsort((mix(grams ^ np.uint64(seed)), np.log2(counts).astype(int)))] = np.arange(len(grams))
        parts = []
        for k, n in enumerate(sizes):
            length = _prefix_length(n, percent)
            parts.append(bounds[k] + np.argsort(rank[numbers[bounds[k] : bounds[k + 1]]])[:length])
        at = np.concatenate(parts)
        orders.append((parts, index(at)))
    whole = index(np.arange(len(owners)))
    roots = np.arange(len(sets))
    for k, n in enumerate(sizes):
        candidates = (roots != roots[k]) & (100 * np.minimum(sizes, n) >= percent * np.maximum(sizes, n))
        candidates[: k + 1] = False
        for parts, lists in orders:
            if candidates.any():
                shares = np.zeros(len(sets), bool)
                shares[holders(lists, numbers[parts[k]])] = True
                candidates &= shares
        if candidates.any():
            both = np.bincount(holders(whole, numbers[bounds[k] : bounds[k + 1]]), minlength=len(sets))
            for j in np.unique(roots[candidates & (100 * both >= percent * (sizes + n - both))]):
                low, high = sorted((roots[k], j))
                roots[roots == high] = low
    return roots
