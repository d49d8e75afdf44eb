"""Dense surrogate ids in file order: 1..N, the same on every run and for every split size.

A global ``row_number()`` would pull the whole extract into one task, and
``monotonically_increasing_id`` has gaps that depend on the partitioning. Instead each row
keeps its segment (a file, or a CSV split inside a file) and its position inside that segment
from the scan. Only the small table of per-segment row counts needs a global running sum; the
resulting offsets are joined back onto the rows.

* Parquet: the segment is the file and the position is the file's row index, so the rows are
  never shuffled. The offset table has one row per input file, which the driver lists anyway,
  and is broadcast.
* CSV: the scan numbers rows in a row within each split, so a row's position is its number less
  the split's first one. The offset table has one row per split, and the rows aren't shuffled either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlens.sources.extracts import BLOCK_COL, FILE_COL, POS_COL, POSITION_COLS


def _offsets(counts: DataFrame, keys: list[str], *others: str) -> DataFrame:
    """Rows before each segment, in segment order (one row per segment)."""
    before = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        *keys, *others, F.coalesce(F.sum("n").over(before), F.lit(0)).cast("bigint").alias("_rx_offset")
    )


def with_file_order_id(
    df: DataFrame, id_col: str = "id", exact_positions: bool = True, input_files: int | None = None
) -> DataFrame:
    """Add ``id_col`` = the row's 1-based position in the extract and drop the scan columns.

    ``exact_positions`` is true when the position column is already the row index within the
    file (Parquet). ``input_files`` is the number of files scanned, when known: one file needs
    no offsets at all.
    """
    if exact_positions:
        if input_files == 1:
            rows = df.withColumn(id_col, F.col(POS_COL) + 1)
        else:
            counts = df.groupBy(FILE_COL).agg(F.count(F.lit(1)).alias("n"))
            rows = df.join(F.broadcast(_offsets(counts, [FILE_COL])), FILE_COL).withColumn(
                id_col, F.col("_rx_offset") + F.col(POS_COL) + 1
            )
    else:
        split = [FILE_COL, BLOCK_COL]
        counts = df.groupBy(*split).agg(F.count(F.lit(1)).alias("n"), F.min(POS_COL).alias("_rx_first"))
        offsets = _offsets(counts, split, "_rx_first")
        rows = df.join(F.broadcast(offsets), split).withColumn(
            id_col, F.col("_rx_offset") + F.col(POS_COL) - F.col("_rx_first") + 1
        )
    others = [c for c in df.columns if c not in POSITION_COLS and c != id_col]
    return rows.select(F.col(id_col).cast("bigint").alias(id_col), *others)
