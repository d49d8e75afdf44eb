"""Jobs read published typed tables exactly as they read the raw extracts."""

from __future__ import annotations

import tempfile

import pytest

from rxlens import jobs
from rxlens.sources.loaders import PublishedTables, Tables, open_tables

from comparison import rows_of

JOBS = ["medication_adherence", "adverse_events", "drug_interactions", "check_rates", "check_height",
        "constraint_foreign_key", "patient_safety_summary"]


@pytest.fixture(scope="module")
def published(spark, data_root):
    root = tempfile.mkdtemp(prefix="rxlens-published-") + "/tables"
    jobs.full_refresh(spark, f"{data_root}/sf0.01", root)
    return root


def test_a_folder_is_read_as_extracts(spark, data_root, published):
    tables = PublishedTables(spark, published)
    assert open_tables(spark, tables) is tables
    assert isinstance(open_tables(spark, f"{data_root}/sf0.01"), Tables)


@pytest.mark.parametrize("name", JOBS)
def test_job_on_published_tables_equals_job_on_extracts(spark, data_root, published, name):
    job = getattr(jobs, name)
    from_extracts = job(spark, f"{data_root}/sf0.01")
    from_published = job(spark, PublishedTables(spark, published))
    assert from_published.columns == from_extracts.columns
    assert rows_of(from_published.collect()) == rows_of(from_extracts.collect())
