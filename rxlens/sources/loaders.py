"""Typed loads of the seven extracts.

A load reads an extract, picks its columns by name (any order, any header case), turns every
missing marker into a null, parses dates, wall-clock timestamps, numbers and money, and adds
a surrogate id in file order where the extract has no id of its own. A needed column that is
absent fails before any job starts; a present value that cannot be read fails the job.
Repeated rows are kept: each gets its own id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.functions.missing import MISSING_TOKENS, clean_column, clean_missing_sql
from rxlens.functions.parse import parse_or_fail_sql, read_decimal_number
from rxlens.sources import specs
from rxlens.sources.extracts import extract_path, require_columns, scan_extract
from rxlens.sources.row_ids import with_file_order_id
from rxlens.sources.specs import SPARK_TYPES, Field, TableSpec


def typed_column(field: Field, label: str) -> Column:
    """The load expression for one declared column read from the extract."""
    if field.kind == "text":
        return clean_column(field.source).alias(field.name)
    text = clean_missing_sql(field.source)
    return F.expr(parse_or_fail_sql(text, SPARK_TYPES[field.kind], f"{label}.{field.source}")).alias(field.name)


def split_value(value: Column, tag: Column) -> tuple[Column, Column]:
    """Split a mixed observation value by its type tag.

    Only the exact tag ``numeric`` makes a number (null when the text is not a finite decimal
    number); any other tag, a missing one included, keeps the text as written.
    """
    numeric = tag.eqNullSafe("numeric")
    return (
        F.when(numeric, read_decimal_number(value)).alias("value_numeric"),
        F.when(~numeric, value).alias("value_text"),
    )


def needed_columns(spec: TableSpec) -> list[str]:
    cols = spec.source_columns
    if spec is specs.OBSERVATIONS:
        cols = cols + ["value", "type"]
    return cols


def raw_filter(keep: dict[str, tuple[str, ...]] | None) -> Column | None:
    """A predicate on raw extract columns keeping only rows whose text is one of the values.

    The values must be real values, not missing markers, so that the filter means the same on
    the raw text as on the cleaned column. On the raw column Spark can push it into the scan.
    """
    if not keep:
        return None
    cond = None
    for column, values in keep.items():
        bad = [v for v in values if v in MISSING_TOKENS]
        if bad:
            raise ValueError(f"{column}: {bad} are missing-value markers, not values")
        c = F.col(f"`{column}`").isin(*values)
        cond = c if cond is None else cond & c
    return cond


def load_extract(raw: DataFrame, spec: TableSpec, input_files: int | None = None,
                 exact_positions: bool = True, keep: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Type an already scanned extract (with scan position columns when ``spec`` needs ids).

    ``keep`` limits the rows by exact raw values (see :func:`raw_filter`); it is applied after
    the ids are assigned, so ids are positions in the whole extract either way.
    """
    require_columns(raw, needed_columns(spec), spec.extract)
    if spec.surrogate_id:
        raw = with_file_order_id(raw, "_rx_id", exact_positions, input_files)
    cond = raw_filter(keep)
    if cond is not None:
        raw = raw.where(cond)
    cols: list[Column] = []
    for f in spec.fields:
        if f.name == "id" and spec.surrogate_id:
            cols.append(F.col("_rx_id").alias("id"))
        elif f.name == "value_numeric":
            numeric, text = split_value(clean_column("value"), clean_column("type"))
            cols += [numeric, text]
        elif f.name == "value_text":
            continue
        else:
            cols.append(typed_column(f, spec.extract))
    return raw.select(*cols)


def load_table(spark: SparkSession, source_dir: str, spec: TableSpec, fmt: str = "parquet",
               keep: dict[str, tuple[str, ...]] | None = None, multi_line: bool = False) -> DataFrame:
    """Load one table from the extract named by ``spec`` inside ``source_dir``."""
    path = extract_path(source_dir, spec.extract, fmt)
    raw = scan_extract(spark, path, fmt, columns=needed_columns(spec), with_position=spec.surrogate_id,
                       multi_line=multi_line)
    files = len(raw.inputFiles()) if spec.surrogate_id else None
    return load_extract(raw, spec, files, exact_positions=(fmt == "parquet"), keep=keep)


def load_patients(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Sixteen analysis columns; names and direct identifiers are dropped."""
    return load_table(spark, source_dir, specs.PATIENTS, fmt)


def load_encounters(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Seven columns with a wall-clock timestamp span; billing columns are dropped."""
    return load_table(spark, source_dir, specs.ENCOUNTERS, fmt)


def load_conditions(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Diagnoses with a date span and a surrogate id in file order."""
    return load_table(spark, source_dir, specs.CONDITIONS, fmt)


def load_medications(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Prescription fills: timestamp span, nullable integer dispenses, surrogate id."""
    return load_table(spark, source_dir, specs.MEDICATIONS, fmt)


def load_observations(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Measured values with the mixed value split into a number or a text; surrogate id."""
    return load_table(spark, source_dir, specs.OBSERVATIONS, fmt)


def load_careplans(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Care plans with a date span; the extract's own id is kept."""
    return load_table(spark, source_dir, specs.CAREPLANS, fmt)


def load_allergies(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Allergies with both reactions kept side by side; surrogate id."""
    return load_table(spark, source_dir, specs.ALLERGIES, fmt)


def raw_extract(spark: SparkSession, source_dir: str, extract: str, fmt: str = "parquet",
                multi_line: bool = False) -> DataFrame:
    """An extract exactly as received (all text, headers lower case), for profiling."""
    return scan_extract(spark, extract_path(source_dir, extract, fmt), fmt, multi_line=multi_line)


class _TableSet:
    """Mapping of table name to loaded table, with shortcuts for the common tables."""

    spark: SparkSession

    def table(self, name: str) -> DataFrame:
        raise NotImplementedError

    def all(self) -> "_TableSet":
        """This object, which reads like a mapping of table name to loaded table."""
        return self

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)

    def __contains__(self, name: str) -> bool:
        return name in specs.BY_TABLE

    def keys(self) -> list[str]:
        return [s.table for s in specs.TABLES]

    @property
    def patients(self) -> DataFrame:
        return self.table("patients")

    @property
    def encounters(self) -> DataFrame:
        return self.table("encounters")

    @property
    def medications(self) -> DataFrame:
        return self.table("medications")

    @property
    def observations(self) -> DataFrame:
        return self.table("observations")


class Tables(_TableSet):
    """Lazily loaded typed tables and raw extracts of one source folder.

    Each table is loaded once per instance; the DataFrames are lazy, so a job only scans the
    columns it uses. ``multi_line`` allows line breaks inside quoted CSV values; Spark then reads
    each file in one task, so a large extract should come as several files.
    """

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet", multi_line: bool = False):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt
        self.multi_line = multi_line
        self._tables: dict[object, DataFrame] = {}
        self._raw: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = load_table(self.spark, self.source_dir, specs.BY_TABLE[name], self.fmt,
                                            multi_line=self.multi_line)
        return self._tables[name]

    def where(self, name: str, **keep: tuple[str, ...]) -> DataFrame:
        """Table ``name`` limited to rows whose extract column equals one of the given values.

        The limit is applied to the raw column, where the scan can use it (pushed filters,
        row-group skipping); it keeps exactly the rows an equality filter on the loaded column
        would keep.
        """
        key = (name, tuple(sorted((k, tuple(v)) for k, v in keep.items())))
        if key not in self._tables:
            spec = specs.BY_TABLE[name]
            self._tables[key] = load_table(self.spark, self.source_dir, spec, self.fmt, keep=dict(keep),
                                           multi_line=self.multi_line)
        return self._tables[key]

    def raw(self, extract: str) -> DataFrame:
        if extract not in self._raw:
            self._raw[extract] = raw_extract(self.spark, self.source_dir, extract, self.fmt, self.multi_line)
        return self._raw[extract]


class PublishedTables(_TableSet):
    """The typed tables of refresh run ``run_id`` below ``root``, by default the newest committed one.

    Reading published Parquet skips all text parsing; filters and column pruning go straight
    to the typed columns. Raw extracts are not part of a published run.
    """

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        from rxlens.plans.store import latest_run, run_dir

        base = run_dir(root, run_id) if run_id else latest_run(spark, root)
        if base is None:
            raise FileNotFoundError(f"no committed run below {root}")
        self.spark = spark
        self.base = base
        self._tables: dict[object, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            from rxlens.plans.store import table_paths

            spec = specs.BY_TABLE[name]
            self._tables[name] = self.spark.read.parquet(*table_paths(self.spark, self.base, name)).select(*spec.columns)
        return self._tables[name]

    def where(self, name: str, **keep: tuple[str, ...]) -> DataFrame:
        """Table ``name`` limited to rows whose column (named as in the extract) has one of the values."""
        spec = specs.BY_TABLE[name]
        loaded = {f.source: f.name for f in spec.fields if f.source}
        cond = None
        for column, values in keep.items():
            c = F.col(loaded[column]).isin(*values)
            cond = c if cond is None else cond & c
        return self.table(name) if cond is None else self.table(name).where(cond)

    def raw(self, extract: str) -> DataFrame:
        raise FileNotFoundError("a published run holds typed tables only, not raw extracts")


def open_tables(spark: SparkSession, source: str | _TableSet) -> _TableSet:
    """Typed tables from a folder of Parquet extracts, or ``source`` itself if it is a set of tables.

    Pass ``Tables(spark, folder, fmt="csv")`` for a CSV delivery and ``PublishedTables(spark, root)``
    for the newest published run.
    """
    return source if isinstance(source, _TableSet) else Tables(spark, source)
