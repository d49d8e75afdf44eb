"""Interval operators keyed by entity and time bin, so that no entity's history lands in one task.

The three analyses all compare rows of one patient in time: the previous fill of a drug, the
medications active at a visit, and prescriptions that overlap. Keying those steps by the
patient alone puts a patient with a very long history into one task, quadratically so for the
joins. Each operator here adds a time bin to the key (``bin_days`` wide, counted in calendar
days so that the session time zone never matters):

* :func:`previous_in_order` is an exact ``lag`` over (entity, time, tie-breaker). Rows are
  windowed in blocks of one time value and a bounded run of tie-breakers (so copies stacked at
  one instant are cut up too); one row per block is then lagged inside its day bin, and the
  first block of a bin takes the last value of the nearest earlier bin from a table with one
  row per (entity, bin). No window group grows with the size of an entity's history.
* :func:`point_in_interval_join` repeats each interval once per bin it covers and joins points
  on (entity, bin). A point has one bin, so each match is found exactly once.
* :func:`overlapping_pairs` looks up the later row's beginning in the earlier row's interval, so
  only one side is repeated per covered bin, and each pair is found exactly once.

No interval is repeated past the last point or beginning in the data, found by a scalar subquery
in the same plan; open-ended ones (null stop) reach that far. The point-in-interval join handles
them in a separate pass over yearly bins, so an open fill repeats about once a year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BIN_DAYS = 30
# Open-ended intervals are joined over these wider bins, so they repeat at most once a year.
OPEN_BIN_DAYS = 365
EPOCH = "1970-01-01"


def day_bin(ts: Column, bin_days: int) -> Column:
    """Calendar-day bin of a timestamp or date: floor(days since 1970-01-01 / bin_days)."""
    return F.floor(F.datediff(F.to_date(ts), F.lit(EPOCH)) / F.lit(bin_days)).cast("bigint")


def covered_bins(lo: Column, hi: Column) -> Column:
    """Array of bins lo..hi; empty when hi is below lo, null when either bound is null."""
    return F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))


DEFAULT_TIE_CHUNK = 100_000


def previous_in_order(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    tie_col: str,
    value_col: str,
    out_col: str,
    bin_days: int = 1,
    tie_chunk: int = DEFAULT_TIE_CHUNK,
) -> DataFrame:
    """Add ``out_col`` = ``value_col`` of the row just before, per ``keys``, in (time, tie) order.

    Equal to ``lag(value) over (partition by keys order by time, tie)``; ``tie_col`` must be a
    unique, non-null integer. Null when the row is first for its keys.

    Every window group is bounded. Rows are first windowed in groups of one time value and one
    block of ``tie_chunk`` consecutive tie values, so even a huge set of copies at one instant
    is cut into blocks. The last value of each block then takes its predecessor from the block
    before, found with :func:`_previous_by_day` over one row per block.
    """
    chunk = "_rx_chunk"
    fine = [*keys, time_col, chunk]
    rows = df.withColumn(chunk, F.expr(f"`{tie_col}` div {int(tie_chunk)}"))
    in_block = Window.partitionBy(*fine).orderBy(tie_col)
    windowed = rows.select(
        "*",
        F.lag(value_col).over(in_block).alias("_rx_in_lag"),
        F.lag(tie_col).over(in_block).isNull().alias("_rx_first"),
        F.lead(tie_col).over(in_block).isNull().alias("_rx_final"),
    )
    blocks = windowed.where(F.col("_rx_final")).select(*fine, F.col(value_col).alias("_rx_last"))
    carried = _previous_by_day(blocks, keys, time_col, chunk, "_rx_last", "_rx_block_prev", bin_days)
    joined = windowed.join(carried.select(*fine, "_rx_block_prev"), fine)
    return joined.withColumn(
        out_col, F.when(F.col("_rx_first"), F.col("_rx_block_prev")).otherwise(F.col("_rx_in_lag"))
    ).drop(chunk, "_rx_in_lag", "_rx_first", "_rx_final", "_rx_block_prev")


def _previous_by_day(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    tie_col: str,
    value_col: str,
    out_col: str,
    bin_days: int = 1,
) -> DataFrame:
    """The lag of :func:`previous_in_order`, computed per (keys, day bin) plus a carry table.

    Groups hold one entity's rows of one bin; the carry table holds one row per (entity, bin),
    at most (time range / bin width) per entity.
    """
    b = "_rx_bin"
    binned = df.withColumn(b, day_bin(F.col(time_col), bin_days))
    in_bin = Window.partitionBy(*keys, b).orderBy(time_col, tie_col)
    windowed = binned.select(
        "*",
        F.lag(value_col).over(in_bin).alias("_rx_in_lag"),
        F.lag(tie_col).over(in_bin).isNull().alias("_rx_first"),
        F.lead(tie_col).over(in_bin).isNull().alias("_rx_final"),
    )
    # The last row of each bin is known inside the same window, so the per-bin table needs no
    # second scan or aggregate: it is a filter over the windowed rows.
    last_per_bin = windowed.where(F.col("_rx_final")).select(*keys, b, F.col(value_col).alias("_rx_last"))
    carried = last_per_bin.select(
        *keys, b, F.lag("_rx_last").over(Window.partitionBy(*keys).orderBy(b)).alias("_rx_carry")
    )
    joined = windowed.join(carried, [*keys, b])
    return joined.withColumn(
        out_col, F.when(F.col("_rx_first"), F.col("_rx_carry")).otherwise(F.col("_rx_in_lag"))
    ).drop(b, "_rx_in_lag", "_rx_first", "_rx_final", "_rx_carry")


def point_in_interval_join(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    point_col: str,
    start_col: str,
    stop_col: str,
    bin_days: int = DEFAULT_BIN_DAYS,
    latest: DataFrame | None = None,
    open_bin_days: int = OPEN_BIN_DAYS,
) -> DataFrame:
    """Pairs of a point and an interval of the same ``key`` with start <= point <= stop.

    A null stop is open-ended; both ends are inclusive; an inverted interval (stop before
    start) contains no point. ``points`` and ``intervals`` must not share column names other
    than ``key``.

    Closed intervals are repeated over the ``bin_days`` bins they cover up to the latest point,
    however late they stop. Open-ended intervals
    would repeat up to the end of the data, so they are joined separately over coarse
    ``open_bin_days`` bins, up to the latest point. A point has one bin of each width, so each
    match is found exactly once. ``latest`` optionally gives a cheaper source of the latest
    point time (one column, at least as late as every point); by default it is ``points``.
    """
    source = latest if latest is not None else points.select(point_col)
    last_day = source.agg(F.max(F.to_date(source.columns[0]))).scalar()
    closed = intervals.where(F.col(stop_col).isNotNull() & (F.col(start_col) <= F.col(stop_col)))
    fine = closed.withColumn(
        "_rx_bin", F.explode(covered_bins(
            day_bin(F.col(start_col), bin_days), day_bin(F.least(F.to_date(stop_col), last_day), bin_days)))
    )
    fine_pairs = points.withColumn("_rx_bin", day_bin(F.col(point_col), bin_days)).join(fine, [key, "_rx_bin"]).where(
        (F.col(start_col) <= F.col(point_col)) & (F.col(point_col) <= F.col(stop_col))
    )
    rays = intervals.where(F.col(stop_col).isNull())
    coarse = rays.withColumn(
        "_rx_bin", F.explode(covered_bins(day_bin(F.col(start_col), open_bin_days), day_bin(last_day, open_bin_days)))
    )
    open_pairs = points.withColumn("_rx_bin", day_bin(F.col(point_col), open_bin_days)).join(
        coarse, [key, "_rx_bin"]
    ).where(F.col(start_col) <= F.col(point_col))
    return fine_pairs.unionByName(open_pairs).drop("_rx_bin")


def overlapping_pairs(
    a: DataFrame,
    b: DataFrame,
    keys: list[str],
    id_col: str,
    start_col: str,
    stop_col: str,
    bin_days: int = DEFAULT_BIN_DAYS,
) -> DataFrame:
    """Every two rows with equal ``keys`` whose closed intervals overlap, once, lower id first.

    ``a`` and ``b`` hold the same rows with unique ids. Their keys may differ, as long as two rows that meet as
    (a, b) also meet as (b, a). Overlap means ``(y.stop is null or x.start <= y.stop) and (x.stop is
    null or y.start <= x.stop)``, so touching ends overlap, a null stop is open-ended and an
    inverted row is compared as it is. The columns of ``b`` other than ``keys`` come back with the suffix
    ``_a`` for the row with the lower id and ``_b`` for the other; further columns of ``a`` keep their names.

    Of two overlapping rows, the later one begins within the earlier one. So ``a`` gives the earlier
    rows, repeated over the bins they cover up to the last beginning in the data (however late they
    stop), and ``b`` the later ones, each in the one bin where it begins. Rows that begin together
    are told apart by id.
    """
    shared = [c for c in b.columns if c not in keys]
    own = [c for c in a.columns if c not in keys and c not in shared]
    last_day = b.agg(F.max(F.to_date(start_col))).scalar()

    stop_day = F.least(F.to_date(stop_col), last_day)  # the last day if stop is null
    covered = covered_bins(day_bin(F.col(start_col), bin_days), day_bin(stop_day, bin_days))
    upright = F.col(stop_col).isNull() | (F.col(start_col) <= F.col(stop_col))  # others hold no beginning
    earlier = a.where(upright).select(
        *keys, *own, *[F.col(c).alias(f"_rx_earlier_{c}") for c in shared], F.explode(covered).alias("_rx_bin"))
    later = b.select(
        *keys, *[F.col(c).alias(f"_rx_later_{c}") for c in shared], day_bin(F.col(start_col), bin_days).alias("_rx_bin"))

    id_1, start_1, stop_1 = (F.col(f"_rx_earlier_{c}") for c in (id_col, start_col, stop_col))
    id_2, start_2, stop_2 = (F.col(f"_rx_later_{c}") for c in (id_col, start_col, stop_col))
    pairs = earlier.join(later, [*keys, "_rx_bin"]).where(
        ((start_1 < start_2) | ((start_1 == start_2) & (id_1 < id_2)))
        & (stop_1.isNull() | (start_2 <= stop_1))
        & (stop_2.isNull() | (start_1 <= stop_2))
    )

    def pick(c: str, lower: bool) -> Column:
        first, second = F.col(f"_rx_earlier_{c}"), F.col(f"_rx_later_{c}")
        return F.when(id_1 < id_2, first if lower else second).otherwise(second if lower else first)

    return pairs.select(
        *keys, *own, *[pick(c, True).alias(f"{c}_a") for c in shared], *[pick(c, False).alias(f"{c}_b") for c in shared])
