"""Scanning raw extracts, with each row's position in the extract kept for surrogate ids.

Extracts arrive as Parquet (all-text columns) or as headed CSV files. Either way the scan keeps
two hidden columns that locate the row in its input: the file path and the row's position.
For Parquet the position is the exact row index inside the file, which does not depend on how
the file is split across tasks. For CSV it is the split's start offset plus the row's sequence
inside the split, which :mod:`rxlens.sources.row_ids` turns into a dense position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_COL = "_rx_file"
BLOCK_COL = "_rx_block"
POS_COL = "_rx_pos"
POSITION_COLS = (FILE_COL, BLOCK_COL, POS_COL)


class MissingColumnError(ValueError):
    """An extract lacks a column that a job needs."""


def standardize_names(df: DataFrame) -> DataFrame:
    """Lower-case every header, so ``BIRTHDATE`` and ``birthdate`` name the same column."""
    return df.toDF(*[c.lower() for c in df.columns])


def require_columns(df: DataFrame, needed: list[str], label: str) -> None:
    """Fail before any job runs when ``df`` lacks one of ``needed``."""
    have = set(df.columns)
    missing = [c for c in needed if c not in have]
    if missing:
        raise MissingColumnError(f"{label} lacks column(s): {', '.join(missing)}")


def scan_parquet_extract(spark: SparkSession, path: str, with_position: bool = False) -> DataFrame:
    """All-text extract stored as Parquet; optionally with file path and row index."""
    raw = spark.read.parquet(path)
    cols = [F.col(f"`{c}`").alias(c.lower()) for c in raw.columns]
    if with_position:
        cols += [
            F.col("_metadata.file_path").alias(FILE_COL),
            F.lit(0).cast("bigint").alias(BLOCK_COL),
            F.col("_metadata.row_index").alias(POS_COL),
        ]
    return raw.select(*cols)


def scan_csv_extract(
    spark: SparkSession,
    path: str | list[str],
    columns: list[str] | None = None,
    with_position: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Headed CSV extract read as text, selecting ``columns`` by header name.

    Every field is read as a string. Quotes are doubled inside quoted values. A row with more
    or fewer fields than its header fails the read, and so does a needed header that is
    absent. Both null and the empty string come back as null. ``multi_line`` allows quoted
    line breaks but stops Spark from splitting a file across tasks, so it is opt-in.
    """
    paths = [path] if isinstance(path, str) else list(path)
    header_reader = spark.read.options(header=True, escape='"', multiLine=multi_line)
    header = standardize_names(header_reader.csv(paths)).columns
    needed = columns if columns is not None else header
    missing = [c for c in needed if c not in header]
    if missing:
        raise MissingColumnError(f"CSV extract lacks header(s): {', '.join(missing)}")
    # Reading every header column with a corrupt-record column makes ragged rows detectable;
    # the per-row check fails the job on the first one.
    schema = ", ".join(f"`{c}` string" for c in header) + ", `_rx_corrupt` string"
    df = (
        spark.read.options(
            header=True,
            escape='"',
            multiLine=multi_line,
            mode="PERMISSIVE",
            columnNameOfCorruptRecord="_rx_corrupt",
            enforceSchema=False,
        )
        .schema(schema)
        .csv(paths)
    )
    # The message also lists every header column's value. That keeps all columns in the scan's
    # required schema, so the parser checks each row's field count (with pruned columns it
    # would not notice a ragged row), and a scan never reads only the corrupt-record column,
    # which Spark refuses.
    checked = F.when(
        F.col("_rx_corrupt").isNotNull(),
        F.raise_error(F.concat(
            F.lit("malformed CSV row: "), F.col("_rx_corrupt"), F.lit(" parsed as: "),
            F.concat_ws("|", *[F.col(f"`{c}`") for c in header]),
        )),
    )
    cols = [F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in needed]
    extra = []
    if with_position:
        extra = [
            F.col("_metadata.file_path").alias(FILE_COL),
            F.col("_metadata.file_block_start").alias(BLOCK_COL),
            F.monotonically_increasing_id().alias(POS_COL),
        ]
    # The check column is projected first and dropped after, so no row escapes it.
    return (
        df.select(checked.alias("_rx_check"), *cols, *extra)
        .where(F.col("_rx_check").isNull())
        .drop("_rx_check")
    )


def scan_extract(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    columns: list[str] | None = None,
    with_position: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Raw extract in ``fmt`` ('parquet' or 'csv'), all columns text, headers lower case."""
    if fmt == "parquet":
        return scan_parquet_extract(spark, path, with_position)
    if fmt == "csv":
        return scan_csv_extract(spark, path, columns, with_position, multi_line)
    raise ValueError(f"unsupported extract format: {fmt}")


def extract_path(source_dir: str, extract: str, fmt: str = "parquet") -> str:
    """Location of one extract inside a source folder."""
    suffix = "parquet" if fmt == "parquet" else "csv"
    return f"{source_dir.rstrip('/')}/{extract}.{suffix}"
