"""Updates of published tables: same rows as a full load, unchanged rows and files kept."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rxlens import jobs
from rxlens.plans.increments import added_rows, changed_rows, removed_places, split_by_places
from rxlens.plans.refresh import ConstraintViolation
from rxlens.plans.store import latest_run
from rxlens.sources import specs
from rxlens.sources.loaders import PublishedTables, Tables


def test_update_equals_a_full_load(spark, data_root):
    source, folder = f"{data_root}/odd", tempfile.mkdtemp(prefix="rxlens-update-")
    root = f"{folder}/tables"
    for s in specs.TABLES:
        rows = spark.read.parquet(f"{source}/{s.extract}.parquet")
        rows = rows.where(~F.endswith(F.col("id" if s.table == "patients" else "patient"), F.lit("7")))
        if s.table == "conditions":  # once more than later
            rows = rows.unionByName(rows.limit(3)).repartition(4)
        rows.write.parquet(f"{folder}/{s.extract}.parquet")
    jobs.full_refresh(spark, folder, root)
    before = PublishedTables(spark, root)
    report = {r.table_name: r for r in jobs.incremental_refresh(spark, source, root).collect()}
    after = PublishedTables(spark, root)
    assert after.base != before.base
    for s in specs.TABLES:
        content = [c for c in s.columns if c != "id" or not s.surrogate_id]
        rows = [Counter(map(tuple, t.table(s.table).select(*content).collect())) for t in (before, after, Tables(spark, source))]
        assert rows[1] == rows[2]
        r = report[s.table]
        assert (r.added, r.removed, r.unchanged, r.row_count) == (
            (rows[1] - rows[0]).total(), (rows[0] - rows[1]).total(), (rows[0] & rows[1]).total(), rows[1].total())
        if s.surrogate_id:
            old, new = ({x.id: tuple(x) for x in t.table(s.table).collect()} for t in (before, after))
            assert len(new) == r.row_count
            assert sum(old.get(i) == x for i, x in new.items()) == r.unchanged and len(new.keys() - old.keys()) == r.added
    assert report["conditions"].removed == 3 and report["encounters"].removed == 0
    assert set(before["encounters"].inputFiles()) < set(after["encounters"].inputFiles())
    again = jobs.incremental_refresh(spark, source, root).collect()
    assert all(r.added == r.removed == 0 for r in again) and latest_run(spark, root) == after.base

    spark.read.parquet(f"{source}/patient_extract.parquet").limit(5).write.parquet(f"{folder}/broken/patient_extract.parquet")
    for s in specs.TABLES[1:]:
        spark.read.parquet(f"{source}/{s.extract}.parquet").write.parquet(f"{folder}/broken/{s.extract}.parquet")
    with pytest.raises(ConstraintViolation):
        jobs.incremental_refresh(spark, f"{folder}/broken", root)
    assert latest_run(spark, root) == after.base


def test_copies_of_one_row(spark):
    folder = tempfile.mkdtemp(prefix="rxlens-copies-") + "/run=1/t"
    spark.createDataFrame([("a", None)] * 7 + [(None, "a")] * 2, "x string, y string").repartition(3).write.parquet(folder)
    stored = spark.read.parquet(folder)
    new = spark.createDataFrame([("a", None)] * 4 + [(None, "a")] * 25_000, "x string, y string")
    changed = changed_rows(stored, new, ["x", "y"])
    assert sorted(tuple(r)[2:] for r in changed.collect()) == [(0, 24_998), (3, 0)]
    assert removed_places(stored, changed, ["x", "y"]).distinct().count() == 3
    assert added_rows(new, changed, ["x", "y"]).groupBy("x", "y").count().collect() == [(None, "a", 24_998)]


def test_rows_at_places_are_found_without_shuffling_rows(spark, monkeypatch):
    """Also when the row numbers are sent in several parts."""
    monkeypatch.setattr("rxlens.plans.increments.PLACES_AT_ONCE", 500)
    folder = tempfile.mkdtemp(prefix="rxlens-places-") + "/run=1/t"
    spark.range(9_000).repartition(3).write.parquet(folder)
    stored = spark.read.parquet(folder)
    place = "concat('run=', substring_index(_metadata.file_path, '/run=', -1)) file", "_metadata.row_index row"
    places = stored.where("id % 7 = 0").selectExpr(*place)
    for at_places in (True, False):
        parts = list(split_by_places(stored, places, at_places))
        assert len(parts) == 3 and not any("hashpartitioning(id" in p._jdf.queryExecution().toString() for p in parts)
        assert sorted(r.id for p in parts for r in p.collect()) == [i for i in range(9_000) if (i % 7 == 0) == at_places]
