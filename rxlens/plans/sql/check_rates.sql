-- Violations, applicable rows and the violation percentage of each of the eleven checks.
, rates AS (
SELECT 'missing_units_on_measurement' AS check_name, 'observations' AS table_name, 'Completeness' AS category,
       COUNT(*) FILTER (WHERE (category IN ('laboratory','vital-signs')) AND (units IS NULL)) AS violations,
       COUNT(*) FILTER (WHERE category IN ('laboratory','vital-signs')) AS applicable
FROM observations
UNION ALL
SELECT 'deathdate_before_birthdate' AS check_name, 'patients' AS table_name, 'Consistency' AS category,
       COUNT(*) FILTER (WHERE (TRUE) AND (deathdate < birthdate)) AS violations,
       COUNT(*) FILTER (WHERE TRUE) AS applicable
FROM patients
UNION ALL
SELECT 'stop_before_start' AS check_name, 'conditions' AS table_name, 'Consistency' AS category,
       COUNT(*) FILTER (WHERE (stop IS NOT NULL) AND (stop < start)) AS violations,
       COUNT(*) FILTER (WHERE stop IS NOT NULL) AS applicable
FROM conditions
UNION ALL
SELECT 'stop_before_start' AS check_name, 'medications' AS table_name, 'Consistency' AS category,
       COUNT(*) FILTER (WHERE (stop IS NOT NULL) AND (stop < start)) AS violations,
       COUNT(*) FILTER (WHERE stop IS NOT NULL) AS applicable
FROM medications
UNION ALL
SELECT 'stop_before_start' AS check_name, 'careplans' AS table_name, 'Consistency' AS category,
       COUNT(*) FILTER (WHERE (stop IS NOT NULL) AND (stop < start)) AS violations,
       COUNT(*) FILTER (WHERE stop IS NOT NULL) AS applicable
FROM careplans
UNION ALL
SELECT 'stop_before_start' AS check_name, 'encounters' AS table_name, 'Consistency' AS category,
       COUNT(*) FILTER (WHERE (stop IS NOT NULL) AND (stop < start)) AS violations,
       COUNT(*) FILTER (WHERE stop IS NOT NULL) AS applicable
FROM encounters
UNION ALL
SELECT 'encounter_after_death' AS check_name, 'encounters' AS table_name, 'Consistency' AS category,
       COUNT(*) FILTER (WHERE p.deathdate IS NOT NULL AND CAST(e.start AS DATE) > p.deathdate) AS violations,
       COUNT(*) FILTER (WHERE p.deathdate IS NOT NULL) AS applicable
FROM encounters e LEFT JOIN patients p ON p.id = e.patient_id
UNION ALL
SELECT 'negative_dollar_amount' AS check_name, 'patients' AS table_name, 'Plausibility' AS category,
       COUNT(*) FILTER (WHERE (TRUE) AND ((income < 0 OR healthcare_expenses < 0 OR healthcare_coverage < 0))) AS violations,
       COUNT(*) FILTER (WHERE TRUE) AS applicable
FROM patients
UNION ALL
SELECT 'implausible_age_at_death' AS check_name, 'patients' AS table_name, 'Plausibility' AS category,
       COUNT(*) FILTER (WHERE (deathdate IS NOT NULL) AND ((deathdate - birthdate) > 43830)) AS violations,
       COUNT(*) FILTER (WHERE deathdate IS NOT NULL) AS applicable
FROM patients
UNION ALL
SELECT 'implausible_height' AS check_name, 'observations' AS table_name, 'Plausibility' AS category,
       COUNT(*) FILTER (WHERE (code = '8302-2') AND ((value_numeric < 0 OR value_numeric > 300))) AS violations,
       COUNT(*) FILTER (WHERE code = '8302-2') AS applicable
FROM observations
UNION ALL
SELECT 'implausible_pain_severity' AS check_name, 'observations' AS table_name, 'Plausibility' AS category,
       COUNT(*) FILTER (WHERE (code = '72514-3') AND ((value_numeric < 0 OR value_numeric > 10))) AS violations,
       COUNT(*) FILTER (WHERE code = '72514-3') AS applicable
FROM observations
)
SELECT check_name, table_name, category, CAST(violations AS BIGINT) AS violations, CAST(applicable AS BIGINT) AS applicable,
       CASE WHEN applicable = 0 THEN 0.0 ELSE 100.0 * violations / applicable END AS rate
FROM rates
