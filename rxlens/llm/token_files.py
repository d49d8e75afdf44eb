"""Corpora as files of packed token ids, in document order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxlens.llm.token_ids import encoder
from rxlens.llm.word_packing import BLOCK_IDS, pack, unpack

BATCH_CHARS = 1 << 20


def text_lists(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """(first row, texts) in runs of about a million characters; a null counts as an empty text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(column):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + BATCH_CHARS, "right")))
        yield first, pc.fill_null(column.slice(first, last - first), "").to_pylist()
        first = last


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encodes ``docs`` (doc_id, text) and writes the ids to a new folder ``path``.

    ``end_id`` closes every document; null and empty texts have that id alone. The files, taken
    by name, hold the documents by ascending doc_id (equal ones side by side). They are Parquet
    with a row for each document: its Simple-8b ``words``, the first word of each block
    (``block_starts``), its number of ids, the file's number and the ids before it in the file.
    An empty table gives files without rows. Other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, written = encoder(tokenizer), 0
        end = np.uint32(end_id).tobytes()
        for batch in batches:
            for first, texts in text_lists(batch.column(1)):
                ids = [x + end for x in code.encode(texts)]
                sizes = np.array([len(x) // 4 for x in ids])
                bounds = np.r_[0, np.cumsum(sizes)]
                words, blocks, starts = pack(np.frombuffer(b"".join(ids), "<u4"), bounds)
                cuts = starts[blocks]
                yield pa.record_batch([
                    batch.column(0).slice(first, len(texts)),
                    pa.array(written + bounds[:-1]),
                    pa.array(sizes),
                    pa.array([(starts[a:b] - s).astype("<u4").tobytes() for a, b, s in zip(blocks, blocks[1:], cuts)], pa.binary()),
                    pa.array([words[a:b].astype("<u8").tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                ], names=["doc_id", "before", "n_ids", "block_starts", "words"])
                written += int(bounds[-1])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.mapInArrow(encode, "doc_id long, before long, n_ids long, block_starts binary, words binary")
    encoded.withColumn("file", F.spark_partition_id()).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) from written files.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian unsigned 32-bit
    integers.
    """
    rows = spark.read.parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                sizes = np.asarray(part.column(2))
                words = [np.frombuffer(w, "<u8") for w in part.column(4).to_pylist()]
                starts = [np.frombuffer(s, "<u4") for s in part.column(3).to_pylist()]
                shift = np.cumsum([0, *map(len, words[:-1])])
                blocks = np.array([len(s) for s in starts])
                full = np.full(blocks.sum(), BLOCK_IDS)
                full[np.cumsum(blocks) - 1] = sizes - BLOCK_IDS * (blocks - 1)
                ids = unpack(np.concatenate(words), np.concatenate([s + k for s, k in zip(starts, shift)]), full)
                data, cuts = ids.astype("<u4").tobytes(), [0, *(4 * np.cumsum(sizes)).tolist()]
                yield pa.record_batch([part.column(0), part.column(1), part.column(2), part.column(5),
                                       pa.array([data[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())],
                                      names=["doc_id", "before", "n_tokens", "file", "ids"])

    files = rows.groupBy("file").agg(F.sum("n_ids").alias("held"))  # a row for each file
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("offset"))
    decoded = rows.select("doc_id", "before", "n_ids", "block_starts", "words", "file").mapInArrow(
        decode, "doc_id long, before long, n_tokens long, file int, ids binary")
    return decoded.join(F.broadcast(offsets), "file").select(
        "doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids")
