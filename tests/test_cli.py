"""The command-line runner lists every job and runs one end to end."""

from __future__ import annotations

import tempfile

from rxlens.__main__ import job_names, main


def test_lists_every_job():
    names = job_names()
    assert {"medication_adherence", "adverse_events", "drug_interactions", "full_refresh"} <= set(names)
    assert len(names) == 77
    assert main(["--list"]) == 0


def test_runs_a_job_to_a_new_folder(spark, data_root):
    out = tempfile.mkdtemp(prefix="rxlens-cli-") + "/result"
    assert main(["interaction_overview", f"{data_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["pairs", "patients"]
