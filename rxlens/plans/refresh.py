"""Full refresh: load all seven extracts, check every constraint, then replace the tables.

Nothing is written to the tables' location until the four constraint checks come back clean, so
a bad delivery leaves the previously published tables untouched. Each extract is parsed once
and staged as Parquet below ``spark.checkpoint.dir``; the checks and the write both read
that instead of re-parsing the raw text, and it is removed at the end. The seven typed tables are then written parents
first (patients, encounters, then the event tables) as one run of :mod:`rxlens.plans.store`,
which becomes visible to readers only once all seven are complete.

Reruns on the same extracts produce the same tables, surrogate ids included, because the ids
are positions in the extract files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.functions.constants import constant_table
from rxlens.plans import integrity
from rxlens.plans.store import publish
from rxlens.session import checkpoint_root, remove_own_folder
from rxlens.sources import specs
from rxlens.sources.loaders import open_tables


class ConstraintViolation(RuntimeError):
    """A delivery breaks a key or constraint; nothing was written."""


def constraint_findings(tables: dict[str, DataFrame], raw_patients: DataFrame) -> dict[str, int]:
    """Violations found by each of the four constraint checks (0 everywhere when clean)."""
    nn = integrity.not_null(tables).agg(F.coalesce(F.sum("violations"), F.lit(0))).first()[0]
    dom = integrity.domains(tables, raw_patients).agg(F.coalesce(F.sum("violations"), F.lit(0))).first()[0]
    pk = integrity.primary_keys(tables).count()
    fk = integrity.foreign_keys(tables).count()
    return {"not_null": int(nn), "primary_key": int(pk), "foreign_key": int(fk), "domain": int(dom)}


def full_refresh(spark: SparkSession, source, target_root: str, run_id: str | None = None) -> DataFrame:
    """Load, check, then publish the seven tables; returns (table_name, row_count) per table.

    Raises :class:`ConstraintViolation` (writing nothing) when a check finds violations, and
    fails on a missing column or an unreadable date, timestamp or number.
    """
    source = open_tables(spark, source)
    folder = f"{checkpoint_root(spark)}/rxlens-refresh-{uuid.uuid4().hex}"
    try:
        return _staged_refresh(spark, source, folder, target_root, run_id)
    finally:
        remove_own_folder(spark, folder)


def _staged_refresh(spark: SparkSession, source, folder: str, target_root: str, run_id: str | None) -> DataFrame:
    staged = stage_and_check(spark, source, folder)
    counts = publish(spark, {s.table: staged[s.table] for s in specs.TABLES}, target_root, run_id)
    return constant_table(spark, [(s.table, counts[s.table]) for s in specs.TABLES], "table_name string, row_count bigint")


def stage_and_check(spark: SparkSession, source, folder: str) -> dict[str, DataFrame]:
    """Stages the typed tables as Parquet in the new ``folder`` and runs the constraint checks there.

    Each extract is parsed once, and a check reads only its own columns. An unreadable value fails here.
    """
    staged = {}
    for s in specs.TABLES:
        source.table(s.table).write.parquet(f"{folder}/{s.table}")
        staged[s.table] = spark.read.parquet(f"{folder}/{s.table}")
    findings = constraint_findings(staged, source.raw("patient_extract"))
    broken = {k: v for k, v in findings.items() if v}
    if broken:
        raise ConstraintViolation(f"constraint violations, nothing written: {broken}")
    return staged
