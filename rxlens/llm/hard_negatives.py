"""Hard negatives: for an anchor and each of its positives, the closest rows of other labels that score a little less.

Anchors and candidates meet in tiles of bounded size, whose scores are one integer matrix product.
Every tile keeps heaps of its best rows, first of positives and then of the rows in each positive's
score window. Heaps of one anchor merge into one, within a task and then across tasks.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlens.llm.staging import staged
from rxlens.llm.tile_products import product
from rxlens.llm.vectors import finite, matrix

TILE_ROWS = 4096
STEP_ROWS = 1024
NONE = np.iinfo(np.int64).min  # the score of an empty place in a heap

Heap = tuple[np.ndarray, np.ndarray]


def heap_of(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, size: int) -> Heap:
    """Of each row, the ``size`` highest allowed scores with their ids, which must rise with the columns."""
    scores = np.where(allowed, scores, NONE)
    best = np.full((2, len(scores), size), NONE)
    rows = np.arange(len(scores))
    for k in range(min(size, scores.shape[1])):
        at = scores.argmax(1)  # the first of equals has the smallest id
        best[0, :, k], best[1, :, k] = scores[rows, at], ids[at]
        scores[rows, at] = NONE
    return best[0], best[1]


def merged(a: Heap, b: Heap) -> Heap:
    """The heap of both heaps' rows."""
    scores, ids = np.concatenate([a[0], b[0]], 1), np.concatenate([a[1], b[1]], 1)
    order = np.lexsort((ids, ~scores))[:, : a[0].shape[1]]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _tiles(anchors: DataFrame, candidates: DataFrame, sizes: tuple[int, int]) -> DataFrame:
    """Anchors and candidates by tile: a row for each tile of the grid in which a vector takes part."""
    def placed(side: DataFrame, own: str, other: str, blocks: int, others: int, is_anchor: bool) -> DataFrame:
        return side.select(
            "*", F.lit(is_anchor).alias("is_anchor"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    a, c = (max(1, -(-n // TILE_ROWS)) for n in sizes)
    return placed(anchors, "across", "down", a, c, True).unionByName(
        placed(candidates, "down", "across", c, a, False), allowMissingColumns=True).groupBy("across", "down")


def _sides(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    tile = tile.sort_by("vec_id")
    return tile.filter(tile.column("is_anchor")), tile.filter(pa.compute.invert(tile.column("is_anchor")))


def _numbers(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy()


def hard_negatives(vectors: DataFrame, anchors: Column | None = None, scale: int = 256,
                   positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) over ``vectors``
    (vec_id, embedding, label).

    Entries become floor(scale * entry), and a score is the integer inner product with the anchor.
    Higher scores come first, then smaller ids. An anchor is a row for which ``anchors`` holds (by
    default, vec_id divisible by 100). Its positives are the best other rows of its label. Each
    positive gets the best rows of other labels that score from ``percent`` % of its own score up
    to that score, ranked from 1.

    Rows with a null id, label or vector, or an entry that is null or not finite, take no part. Of
    rows with one vec_id, that with the smallest label and vector counts. Shorter vectors end in
    zeros. Anchors without positives, and positives without such negatives, give no rows. Other
    columns are ignored.
    """
    anchors = F.col("vec_id") % 100 == 0 if anchors is None else anchors
    codes = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    valid = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite(F.col("embedding")))
    single = valid.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), codes.alias("codes"))).alias("row"))
    rows = staged(single.select("vec_id", "row.*"), "codes")
    chosen = rows.where(anchors)
    sizes = rows.agg(F.count("*"), F.count_if(anchors), F.coalesce(F.max(F.size("codes")), F.lit(0))).first()
    width = sizes[2]

    def find_positives(tile: pa.Table) -> pa.Table:
        own, others = _sides(tile)
        labels, their_labels = _numbers(own, "label"), _numbers(others, "label")
        found = []
        for label in np.intersect1d(labels, their_labels):
            mine, theirs = own.filter(pa.array(labels == label)), others.filter(pa.array(their_labels == label))
            names, left = _numbers(mine, "vec_id"), matrix(mine.column("codes").combine_chunks(), width)
            heaps = []
            for start in range(0, len(theirs), STEP_ROWS):
                part = theirs.slice(start, STEP_ROWS)
                ids = _numbers(part, "vec_id")
                scores = product(left, matrix(part.column("codes").combine_chunks(), width).T)
                heaps.append(heap_of(scores, ids, names[:, None] != ids, positives))
            scores, ids = reduce(merged, heaps)
            row, place = np.nonzero(scores != NONE)
            found.append(pa.table({"anchor_id": names[row], "positive_id": ids[row, place], "positive_score": scores[row, place]}))
        return pa.concat_tables(found) if found else pa.table({k: pa.array([], pa.int64()) for k in ("anchor_id", "positive_id", "positive_score")})

    best = _tiles(chosen, rows, (sizes[1], sizes[0])).applyInArrow(
        find_positives, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    best = best.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    lists = best.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    paired = chosen.join(lists, F.col("vec_id") == F.col("anchor_id")).select(
        "vec_id", "label", "codes", F.col("positives.positive_id").alias("positive_ids"), F.col("positives.positive_score").alias("positive_scores"))

    def find_negatives(tile: pa.Table) -> pa.Table:
        own, others = _sides(tile)
        names, labels, left = _numbers(own, "vec_id"), _numbers(own, "label"), matrix(own.column("codes").combine_chunks(), width)
        counts = own.column("positive_ids").combine_chunks().value_lengths().to_numpy()
        tops = matrix(own.column("positive_scores").combine_chunks(), positives)
        partners = matrix(own.column("positive_ids").combine_chunks(), positives)
        heaps: list[Heap | None] = [None] * positives
        for start in range(0, len(others), STEP_ROWS):
            part = others.slice(start, STEP_ROWS)
            ids = _numbers(part, "vec_id")
            scores = product(left, matrix(part.column("codes").combine_chunks(), width).T)
            differ = labels[:, None] != _numbers(part, "label")
            for k in range(positives):
                top = tops[:, k : k + 1]
                window = differ & (scores <= top) & (scores >= -(-percent * top // 100)) & (k < counts[:, None])
                heap = heap_of(scores, ids, window, negatives)
                heaps[k] = heap if heaps[k] is None else merged(heaps[k], heap)
        found = []
        for k, heap in enumerate(heaps):
            if heap is not None:
                row, place = np.nonzero(heap[0] != NONE)
                found.append(pa.table({"anchor_id": names[row], "positive_id": partners[row, k], "positive_score": tops[row, k],
                                       "negative_id": heap[1][row, place], "negative_score": heap[0][row, place]}))
        names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        return pa.concat_tables(found) if found else pa.table({k: pa.array([], pa.int64()) for k in names})

    mined = _tiles(paired, rows, (sizes[1], sizes[0])).applyInArrow(
        find_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return mined.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
