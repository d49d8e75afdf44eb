"""One entry point per job: ``job(spark, source_dir) -> DataFrame``.

``source_dir`` is a folder holding the seven raw extracts as ``<extract>.parquet``
(``patient_extract``, ``encounter_extract``, ``condition_extract``, ``medication_extract``,
``observation_extract``, ``careplan_extract``, ``allergy_extract``). Jobs over typed tables
also accept the root written by ``full_refresh``: they then read the newest published run and
skip parsing altogether. Load, profiling and domain jobs always read the raw extracts. Each job loads what it
needs, lazily, and returns an unevaluated DataFrame except where the job's purpose is to write
(``full_refresh``, ``validation_log``). Jobs that write put their output below the session's
shared checkpoint folder unless a target is given.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rxlens.plans import adherence as A
from rxlens.plans import allergies, cascades, cohorts, combinations, dependencies
from rxlens.plans import exposure as E
from rxlens.plans import ingredients as G
from rxlens.plans import increments, integrity, linkage, matching
from rxlens.plans import interactions as I
from rxlens.plans import persistence as T
from rxlens.plans import profile as P
from rxlens.plans import quality as Q
from rxlens.plans import refresh as R
from rxlens.plans import summaries as S
from rxlens.plans import supply
from rxlens.plans.store import new_run_id, publish, run_dir
from rxlens.session import checkpoint_root, use_checkpoint_root
from rxlens.sources import loaders
from rxlens.sources.extracts import extract_path, scan_extract
from rxlens.sources.row_ids import with_file_order_id

# -- loads ---------------------------------------------------------------------------------


def load_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return loaders.open_tables(spark, source_dir).table("patients")


def load_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    return loaders.open_tables(spark, source_dir).table("encounters")


def load_conditions(spark: SparkSession, source_dir: str) -> DataFrame:
    return loaders.open_tables(spark, source_dir).table("conditions")


def load_medications(spark: SparkSession, source_dir: str) -> DataFrame:
    return loaders.open_tables(spark, source_dir).table("medications")


def load_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    return loaders.open_tables(spark, source_dir).table("observations")


def load_careplans(spark: SparkSession, source_dir: str) -> DataFrame:
    return loaders.open_tables(spark, source_dir).table("careplans")


def load_allergies(spark: SparkSession, source_dir: str) -> DataFrame:
    return loaders.open_tables(spark, source_dir).table("allergies")


def surrogate_key(spark: SparkSession, source_dir: str, extract: str = "medication_extract") -> DataFrame:
    """Every column of an extract, unchanged, plus its 1-based position in file order."""
    raw = scan_extract(spark, extract_path(source_dir, extract), with_position=True)
    return with_file_order_id(raw, "id", exact_positions=True, input_files=len(raw.inputFiles()))


def full_refresh(spark: SparkSession, source_dir: str, target_root: str | None = None) -> DataFrame:
    """Load, check and publish the seven typed tables; rows written per table."""
    target_root = target_root or f"{checkpoint_root(spark)}/rxlens/tables"
    return R.full_refresh(spark, source_dir, target_root)


def incremental_refresh(spark: SparkSession, source_dir: str, target_root: str | None = None) -> DataFrame:
    """Bring the published tables up to date, rewriting only files with removed rows; changes per table."""
    target_root = target_root or f"{checkpoint_root(spark)}/rxlens/tables"
    return increments.incremental_refresh(spark, source_dir, target_root)


# -- medication-safety analyses ----------------------------------------------------------------


def fill_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.fill_gaps(loaders.open_tables(spark, source_dir).medications)


def patient_drug_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.gap_summary(A.fill_gaps(loaders.open_tables(spark, source_dir).medications))


def medication_adherence(spark: SparkSession, source_dir: str) -> DataFrame:
    t = loaders.open_tables(spark, source_dir)
    return A.adherence(t.medications, t.patients)


def days_covered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of days on which each patient had supply of a drug, early refills carried forward."""
    return supply.days_covered(loaders.open_tables(spark, source_dir).medications)


def treatment_persistence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of patients still on each drug after each number of days."""
    t = loaders.open_tables(spark, source_dir)
    return T.persistence(T.treatments(t.medications, t.patients))


def persistence_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether patients stay on one drug longer than on another, for every two drugs."""
    t = loaders.open_tables(spark, source_dir)
    return T.persistence_comparison(T.treatments(t.medications, t.patients))


def _hospital_visits(t):
    # Only inpatient and emergency visits are read past the scan.
    return t.where("encounters", encounterclass=E.HOSPITAL_CLASSES)


def encounter_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    t = loaders.open_tables(spark, source_dir)
    return E.exposures(_hospital_visits(t), t.medications)


def concurrent_medications(spark: SparkSession, source_dir: str) -> DataFrame:
    t = loaders.open_tables(spark, source_dir)
    return E.concurrent_medications(_hospital_visits(t), t.medications)


def exposure_distinct_drugs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per hospital visit, distinct drugs active at its start beside the medication rows."""
    t = loaders.open_tables(spark, source_dir)
    return E.distinct_drugs(_hospital_visits(t), t.medications)


def adverse_events(spark: SparkSession, source_dir: str) -> DataFrame:
    t = loaders.open_tables(spark, source_dir)
    return E.adverse_events(_hospital_visits(t), t.medications, t.patients)


def drug_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.classify(loaders.open_tables(spark, source_dir).medications)


def overlapping_medications(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.overlapping_medications(loaders.open_tables(spark, source_dir).medications)


def drug_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    t = loaders.open_tables(spark, source_dir)
    return I.interactions(spark, t.medications, t.patients)


def gap_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each lapse of more than 30 days in the oral-tablet series with five or more fills."""
    return A.gap_episodes(loaders.open_tables(spark, source_dir).medications)


def interaction_overlap_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start, end and length in days of the overlap of each interacting prescription pair."""
    return I.interaction_overlaps(spark, loaders.open_tables(spark, source_dir).medications)


def allergy_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prescriptions of a drug to which the patient already had a recorded allergy."""
    t = loaders.open_tables(spark, source_dir)
    return allergies.allergy_conflicts(t.table("allergies"), t.medications)


def coprescribed_ingredients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingredients that patients take at the same time, and the interaction rule that covers them."""
    return G.coprescribed_ingredients(spark, loaders.open_tables(spark, source_dir).medications)


def safety_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Diagnoses recorded more often at hospital visits with an ingredient active than at others."""
    t = loaders.open_tables(spark, source_dir)
    return G.safety_signals(E.exposures(_hospital_visits(t), t.medications), t.table("conditions"))


def first_use_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age, earlier hospital visits, diagnoses and blood pressure of patients new to a drug class."""
    t = loaders.open_tables(spark, source_dir)
    pressures = t.where("observations", code=(cohorts.SYSTOLIC_PRESSURE,))
    return cohorts.first_use_baseline(t.patients, _hospital_visits(t), t.medications, t.table("conditions"), pressures)


def hospital_visit_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per drug class, hospital visits on days its users are covered by it and on their other days."""
    t = loaders.open_tables(spark, source_dir)
    return cohorts.hospital_visit_rates(t.encounters, t.medications)


def measurement_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lab values and vital signs before and after patients first use a drug class."""
    t = loaders.open_tables(spark, source_dir)
    return cohorts.measurement_changes(t.medications, t.table("observations"))


def prescription_cascades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingredients that patients start in one order more often than chance explains."""
    return cascades.prescription_cascades(loaders.open_tables(spark, source_dir).medications)


def drug_combinations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sets of three or more ingredients that many patients take at one time."""
    return combinations.drug_combinations(loaders.open_tables(spark, source_dir).medications)


def _matched(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Hospital visits by drug class and exposure, their pairs, both written for reuse."""
    use_checkpoint_root(spark)
    t = loaders.open_tables(spark, source_dir)
    visits = matching.exposed_visits(_hospital_visits(t), t.medications, t.patients).checkpoint()
    return visits, matching.matched_visits(visits).checkpoint()


def matched_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hospital visits on a drug class, each with a comparable one off it; logs how comparable both sides are."""
    visits, pairs = _matched(spark, source_dir)
    for row in matching.matching_balance(visits, pairs).orderBy("drug_class", "exposed", "stage").collect():  # a few rows per class
        logging.getLogger(__name__).info("balance: %s", row.asDict())
    return pairs


def matching_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age, gender and visit class of exposed and unexposed visits before and after pairing."""
    return matching.matching_balance(*_matched(spark, source_dir))


# -- summaries ------------------------------------------------------------------------------------


def _adherence(spark: SparkSession, source_dir: str) -> DataFrame:
    t = loaders.open_tables(spark, source_dir)
    return A.adherence(t.medications, t.patients, sort=False)


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    t = loaders.open_tables(spark, source_dir)
    return E.adverse_events(_hospital_visits(t), t.medications, t.patients, sort=False)


def _pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    t = loaders.open_tables(spark, source_dir)
    return I.interactions(spark, t.medications, t.patients, sort=False)


def adherence_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.adherence_overview(_adherence(spark, source_dir))


def longest_gaps(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return S.longest_gaps(_adherence(spark, source_dir), k)


def nonadherence_by_drug(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return S.nonadherence_by_drug(_adherence(spark, source_dir), k)


def adverse_event_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.adverse_event_overview(_events(spark, source_dir))


def adverse_events_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.events_by(_events(spark, source_dir), "encounterclass")


def adverse_events_by_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.events_by(_events(spark, source_dir), "severity")


def implicated_drugs(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return S.implicated_drugs(_events(spark, source_dir), k)


def interactions_by_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.interactions_by_risk(_pairs(spark, source_dir))


def interaction_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.interaction_overview(_pairs(spark, source_dir))


def interactions_by_rule(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.interactions_by_rule(spark, _pairs(spark, source_dir))


def ingredient_rankings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingredients ranked by patients with a lapse in treatment and by exposures at hospital visits."""
    t = loaders.open_tables(spark, source_dir)
    return G.ingredient_rankings(t.medications, _adherence(spark, t), _events(spark, t))


def patient_safety_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    t = loaders.open_tables(spark, source_dir)
    # Per-patient counts need no patient attributes; patients are joined once, at the end.
    return S.patient_safety_summary(
        A.labelled_series(t.medications),
        E.counted_exposures(_hospital_visits(t), t.medications),
        I.interacting_pairs(spark, t.medications),
        t.patients,
    )


# -- data quality -----------------------------------------------------------------------------------


def _check(spark: SparkSession, source_dir: str, key: str) -> DataFrame:
    t = loaders.open_tables(spark, source_dir)
    check = Q.BY_KEY[key]
    # A population given by exact values is read with that filter pushed into the scan.
    source = t.where(check.table, **dict(check.keep)) if check.keep else None
    return Q.flagged(t, check, source)


def check_missing_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lab and vital-sign observations without units."""
    return _check(spark, source_dir, "missing_units")


def check_death_before_birth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients whose death date precedes their birth date."""
    return _check(spark, source_dir, "death_before_birth")


def check_span_conditions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conditions that stop before they start."""
    return _check(spark, source_dir, "span_conditions")


def check_span_medications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Medication fills that stop before they start."""
    return _check(spark, source_dir, "span_medications")


def check_span_careplans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Care plans that stop before they start."""
    return _check(spark, source_dir, "span_careplans")


def check_span_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounters that stop before they start."""
    return _check(spark, source_dir, "span_encounters")


def check_encounter_after_death(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounters starting on a day after the patient's death date."""
    return _check(spark, source_dir, "encounter_after_death")


def check_negative_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients with a negative income, expense or coverage amount."""
    return _check(spark, source_dir, "negative_amount")


def check_age_at_death(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deceased patients who lived more than 120 years."""
    return _check(spark, source_dir, "age_at_death")


def check_height(spark: SparkSession, source_dir: str) -> DataFrame:
    """Body-height observations outside 0 to 300."""
    return _check(spark, source_dir, "height")


def check_pain_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pain-severity observations outside 0 to 10."""
    return _check(spark, source_dir, "pain_score")


def check_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_rates(loaders.open_tables(spark, source_dir))


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.row_counts(loaders.open_tables(spark, source_dir))


def reasoncode_null_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.null_rates(loaders.open_tables(spark, source_dir).medications)


def quality_score(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = loaders.open_tables(spark, source_dir)
    return Q.quality_score(Q.row_counts(tables), Q.check_rates(tables))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.quality_report(loaders.open_tables(spark, source_dir))


def validation_log(spark: SparkSession, source_dir: str, target_root: str | None = None,
                   run_ts: dt.datetime | None = None) -> DataFrame:
    """Rebuild the issue log, publish it as a new run, and return the stored log."""
    target_root = target_root or f"{checkpoint_root(spark)}/rxlens/validation_log"
    log = Q.validation_log(loaders.open_tables(spark, source_dir), run_ts)
    run_id = new_run_id()
    publish(spark, {"validation_log": log}, target_root, run_id)
    return spark.read.parquet(f"{run_dir(target_root, run_id)}/validation_log")


def delivery_findings(spark: SparkSession, source_dir: str, target_root: str | None = None) -> DataFrame:
    """Load and publish a delivery, rebuild its issue log, and report the headline figures of all analyses.

    One row per section and metric. The figures are read from the tables just published, so the
    delivery is parsed once; a delivery that breaks a constraint fails and replaces nothing.
    """
    target_root = target_root or f"{checkpoint_root(spark)}/rxlens"
    run_id = new_run_id()
    R.full_refresh(spark, source_dir, f"{target_root}/tables", run_id)
    t = loaders.PublishedTables(spark, f"{target_root}/tables", run_id)
    validation_log(spark, t, f"{target_root}/validation_log")
    events, risks = _events(spark, t), interactions_by_risk(spark, t)
    sections = [
        S.figures_by("rows", table_row_counts(spark, t), "table_name", "row_count"),
        S.figures("quality", quality_score(spark, t), "total_violations", "score"),
        S.figures("adherence", adherence_overview(spark, t), "pairs", "patients", "adherent_pairs", "nonadherent_pairs",
                  "nonadherent_patients"),
        S.figures("exposure", S.adverse_event_overview(events), "flagged_encounters", "exposure_rows", "max_concurrent"),
        S.figures_by("class", S.events_by(events, "encounterclass"), "encounterclass", "encounters"),
        S.figures_by("severity", S.events_by(events, "severity"), "severity", "encounters"),
        S.figures("interactions", interaction_overview(spark, t), "pairs", "patients"),
        S.figures_by("risk_pairs", risks, "interaction_risk", "pairs"),
        S.figures_by("risk_patients", risks, "interaction_risk", "patients"),
    ]
    return reduce(DataFrame.unionByName, sections)


# -- constraints ---------------------------------------------------------------------------------------


def constraint_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.not_null(loaders.open_tables(spark, source_dir))


def constraint_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.primary_keys(loaders.open_tables(spark, source_dir))


def constraint_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.foreign_keys(loaders.open_tables(spark, source_dir))


def constraint_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    t = loaders.open_tables(spark, source_dir)
    return integrity.domains(t.all(), t.raw("patient_extract"))


# -- profiling -----------------------------------------------------------------------------------------


def _raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    t = loaders.open_tables(spark, source_dir)
    return {n: t.raw(n) for n in P.EXTRACTS}


def profile_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.profile_nulls(_raw(spark, source_dir))


def profile_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.profile_lengths(_raw(spark, source_dir))


def profile_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.profile_duplicate_keys(_raw(spark, source_dir))


def profile_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.profile_vocabulary(_raw(spark, source_dir))


def profile_top_values(spark: SparkSession, source_dir: str, extract: str = "condition_extract",
                       column: str = "description", k: int = 10) -> DataFrame:
    return P.profile_top_values(loaders.open_tables(spark, source_dir).raw(extract), column, k)


def profile_ingredient_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.ingredient_coverage(loaders.open_tables(spark, source_dir).medications)


def column_dependencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which columns of the event tables determine others."""
    return dependencies.column_dependencies(spark, loaders.open_tables(spark, source_dir))


def duplicate_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients registered twice under different ids."""
    return linkage.duplicate_patients(loaders.open_tables(spark, source_dir).raw("patient_extract"))
