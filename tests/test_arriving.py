"""Issues logged on arrival equal those of the whole tables, across restarts."""

from __future__ import annotations

import tempfile

from rxlens.plans.arriving import log_arriving_issues, read_log
from rxlens.plans.quality import BY_KEY, issues
from rxlens.sources.loaders import open_tables

from comparison import rows_of

CHECKS = ("death_before_birth", "negative_amount", "age_at_death", "span_encounters", "span_careplans", "encounter_after_death")


def test_visits_before_their_patients_and_a_restart(spark, data_root):
    source, folder = f"{data_root}/odd", tempfile.mkdtemp(prefix="rxlens-arriving-")

    def arrive(extract, condition):
        records = spark.read.parquet(f"{source}/{extract}.parquet").where(condition)
        records.repartition(2).write.mode("append").parquet(f"{folder}/{extract}.parquet")

    def run():
        log_arriving_issues(spark, folder, f"{folder}/log", f"{folder}/progress", files_per_batch=1).awaitTermination()

    arrive("encounter_extract", "start < '2015'")
    arrive("careplan_extract", "true")
    arrive("patient_extract", "birthdate < '1900'")
    run()
    arrive("patient_extract", "birthdate >= '1900'")
    run()
    arrive("encounter_extract", "start >= '2015'")
    run()
    run()
    expected = issues(open_tables(spark, source), tuple(BY_KEY[c] for c in CHECKS))
    assert rows_of(read_log(spark, f"{folder}/log").collect()) == rows_of(expected.collect())
