"""Publishing a set of tables so that readers never see two runs mixed.

Each run writes every table below its own folder ``<root>/run=<run_id>/<table>`` and, last of
all, a small commit marker ``<root>/run=<run_id>/_committed``. Readers resolve the newest run
that has a marker. A run that stops midway leaves no marker and is invisible; it is simply
run again. Nothing is deleted: older runs stay readable until an operator removes them. A run may
take over files of earlier runs; its marker then names the files of every table, so remove a run
only when no later one needs it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.functions.constants import constant_table

MARKER = "_committed"


def new_run_id() -> str:
    """A run id that sorts by start time and is unique across concurrent runs."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def run_dir(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/run={run_id}"


def write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` as Parquet at a new ``path`` and return the rows written.

    The count is read back from the written files' footers, which holds exactly what was
    committed and costs no pass over the data.
    """
    df.write.mode("errorifexists").parquet(path)
    return int(df.sparkSession.read.parquet(path).count())


def publish(spark: SparkSession, frames: dict[str, DataFrame], root: str, run_id: str | None = None) -> dict[str, int]:
    """Write ``frames`` in order as one run, then commit it; returns rows written per table."""
    run_id = run_id or new_run_id()
    base = run_dir(root, run_id)
    counts: dict[str, int] = {}
    for name, df in frames.items():
        counts[name] = write_counted(df, f"{base}/{name}")
    commit(spark, base, counts)
    return counts


def commit(spark: SparkSession, base: str, counts: dict[str, int], files: dict[str, list[str]] | None = None) -> None:
    """Make the run in folder ``base`` visible; ``files`` names each table's files, from ``run=`` on."""
    run_id = base.rsplit("/run=", 1)[1]
    rows = [(run_id, name, n, (files or {}).get(name)) for name, n in counts.items()]
    marker = spark.createDataFrame(rows, "run_id string, table_name string, row_count bigint, files array<string>")
    marker.coalesce(1).write.mode("errorifexists").json(f"{base}/{MARKER}")


def table_paths(spark: SparkSession, base: str, name: str) -> list[str]:
    """Where the rows of table ``name`` lie for the committed run in folder ``base``."""
    marker = spark.read.schema("table_name string, files array<string>").json(f"{base}/{MARKER}")
    named = marker.where((F.col("table_name") == name) & F.col("files").isNotNull()).first()
    root = base.rsplit("/run=", 1)[0]
    return [f"{root}/{file}" for file in named.files] if named else [f"{base}/{name}"]


def latest_run(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed run below ``root``, or None when there is none."""
    try:
        markers = spark.read.schema("run_id string").json(f"{root.rstrip('/')}/run=*/{MARKER}")
        row = markers.agg(F.max("run_id").alias("r")).first()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return run_dir(root, row["r"]) if row and row["r"] else None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the newest committed run below ``root``."""
    base = latest_run(spark, root)
    if base is None:
        raise FileNotFoundError(f"no committed run below {root}")
    return spark.read.parquet(*table_paths(spark, base, name))
