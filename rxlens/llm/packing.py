"""Training sequences of power-of-two lengths that never cross documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.llm.token_files import text_lists
from rxlens.llm.token_ids import encoder


def piece_lengths(n: int, longest: int) -> list[int]:
    """``n`` as pieces of the longest length and then the powers of two in the rest, falling."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def binary_sequences(docs: DataFrame, tokenizer: str, end_id: int, longest: int = 2048) -> DataFrame:
    """Cuts every document's ids into pieces of power-of-two length, each a sequence of its own.

    Takes (doc_id, text) and returns a row for each piece: doc_id, start (the document's ids
    before it), length, doc_tokens, sequence_id (unique), offset (0: a sequence is one piece) and
    ids (little-endian unsigned 32-bit integers). ``end_id`` closes a document; null and empty
    texts are that id alone. ``longest`` is a power of two. Sequences of one length form a bucket,
    which fills batches without padding: write the result partitioned by length, or filter on it.
    Repeated rows are cut each on its own, an empty table gives no rows, other columns are ignored.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, end = encoder(tokenizer), np.uint32(end_id).tobytes()
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, texts in text_lists(batch.column(1)):
                rows = []
                for k, data in enumerate(code.encode(texts), first):
                    data, start = data + end, 0
                    n = len(data) // 4
                    for length in piece_lengths(n, longest):
                        rows.append((ids[k], start, length, n, data[4 * start : 4 * (start + length)]))
                        start += length
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.binary()])],
                                      names=["doc_id", "start", "length", "doc_tokens", "ids"])

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary")
    return pieces.select("doc_id", "start", "length", "doc_tokens",
                         F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"), "ids")
