-- Nulls in every required column of the seven loaded tables.
SELECT 'patients' AS table_name, 'id' AS column_name, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violations FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'birthdate' AS column_name, CAST(COUNT(*) FILTER (WHERE birthdate IS NULL) AS BIGINT) AS violations FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'race' AS column_name, CAST(COUNT(*) FILTER (WHERE race IS NULL) AS BIGINT) AS violations FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'ethnicity' AS column_name, CAST(COUNT(*) FILTER (WHERE ethnicity IS NULL) AS BIGINT) AS violations FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'gender' AS column_name, CAST(COUNT(*) FILTER (WHERE gender IS NULL) AS BIGINT) AS violations FROM patients
UNION ALL
SELECT 'encounters' AS table_name, 'id' AS column_name, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violations FROM encounters
UNION ALL
SELECT 'encounters' AS table_name, 'patient_id' AS column_name, CAST(COUNT(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) AS violations FROM encounters
UNION ALL
SELECT 'encounters' AS table_name, 'start' AS column_name, CAST(COUNT(*) FILTER (WHERE start IS NULL) AS BIGINT) AS violations FROM encounters
UNION ALL
SELECT 'encounters' AS table_name, 'encounterclass' AS column_name, CAST(COUNT(*) FILTER (WHERE encounterclass IS NULL) AS BIGINT) AS violations FROM encounters
UNION ALL
SELECT 'conditions' AS table_name, 'id' AS column_name, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violations FROM conditions
UNION ALL
SELECT 'conditions' AS table_name, 'patient_id' AS column_name, CAST(COUNT(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) AS violations FROM conditions
UNION ALL
SELECT 'conditions' AS table_name, 'encounter_id' AS column_name, CAST(COUNT(*) FILTER (WHERE encounter_id IS NULL) AS BIGINT) AS violations FROM conditions
UNION ALL
SELECT 'conditions' AS table_name, 'start' AS column_name, CAST(COUNT(*) FILTER (WHERE start IS NULL) AS BIGINT) AS violations FROM conditions
UNION ALL
SELECT 'conditions' AS table_name, 'code' AS column_name, CAST(COUNT(*) FILTER (WHERE code IS NULL) AS BIGINT) AS violations FROM conditions
UNION ALL
SELECT 'conditions' AS table_name, 'description' AS column_name, CAST(COUNT(*) FILTER (WHERE description IS NULL) AS BIGINT) AS violations FROM conditions
UNION ALL
SELECT 'medications' AS table_name, 'id' AS column_name, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violations FROM medications
UNION ALL
SELECT 'medications' AS table_name, 'patient_id' AS column_name, CAST(COUNT(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) AS violations FROM medications
UNION ALL
SELECT 'medications' AS table_name, 'encounter_id' AS column_name, CAST(COUNT(*) FILTER (WHERE encounter_id IS NULL) AS BIGINT) AS violations FROM medications
UNION ALL
SELECT 'medications' AS table_name, 'code' AS column_name, CAST(COUNT(*) FILTER (WHERE code IS NULL) AS BIGINT) AS violations FROM medications
UNION ALL
SELECT 'medications' AS table_name, 'description' AS column_name, CAST(COUNT(*) FILTER (WHERE description IS NULL) AS BIGINT) AS violations FROM medications
UNION ALL
SELECT 'medications' AS table_name, 'start' AS column_name, CAST(COUNT(*) FILTER (WHERE start IS NULL) AS BIGINT) AS violations FROM medications
UNION ALL
SELECT 'observations' AS table_name, 'id' AS column_name, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violations FROM observations
UNION ALL
SELECT 'observations' AS table_name, 'patient_id' AS column_name, CAST(COUNT(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) AS violations FROM observations
UNION ALL
SELECT 'observations' AS table_name, 'date' AS column_name, CAST(COUNT(*) FILTER (WHERE date IS NULL) AS BIGINT) AS violations FROM observations
UNION ALL
SELECT 'observations' AS table_name, 'code' AS column_name, CAST(COUNT(*) FILTER (WHERE code IS NULL) AS BIGINT) AS violations FROM observations
UNION ALL
SELECT 'observations' AS table_name, 'description' AS column_name, CAST(COUNT(*) FILTER (WHERE description IS NULL) AS BIGINT) AS violations FROM observations
UNION ALL
SELECT 'careplans' AS table_name, 'id' AS column_name, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violations FROM careplans
UNION ALL
SELECT 'careplans' AS table_name, 'patient_id' AS column_name, CAST(COUNT(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) AS violations FROM careplans
UNION ALL
SELECT 'careplans' AS table_name, 'encounter_id' AS column_name, CAST(COUNT(*) FILTER (WHERE encounter_id IS NULL) AS BIGINT) AS violations FROM careplans
UNION ALL
SELECT 'careplans' AS table_name, 'start' AS column_name, CAST(COUNT(*) FILTER (WHERE start IS NULL) AS BIGINT) AS violations FROM careplans
UNION ALL
SELECT 'careplans' AS table_name, 'description' AS column_name, CAST(COUNT(*) FILTER (WHERE description IS NULL) AS BIGINT) AS violations FROM careplans
UNION ALL
SELECT 'allergies' AS table_name, 'id' AS column_name, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violations FROM allergies
UNION ALL
SELECT 'allergies' AS table_name, 'patient_id' AS column_name, CAST(COUNT(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) AS violations FROM allergies
UNION ALL
SELECT 'allergies' AS table_name, 'encounter_id' AS column_name, CAST(COUNT(*) FILTER (WHERE encounter_id IS NULL) AS BIGINT) AS violations FROM allergies
UNION ALL
SELECT 'allergies' AS table_name, 'start' AS column_name, CAST(COUNT(*) FILTER (WHERE start IS NULL) AS BIGINT) AS violations FROM allergies
UNION ALL
SELECT 'allergies' AS table_name, 'code' AS column_name, CAST(COUNT(*) FILTER (WHERE code IS NULL) AS BIGINT) AS violations FROM allergies
UNION ALL
SELECT 'allergies' AS table_name, 'description' AS column_name, CAST(COUNT(*) FILTER (WHERE description IS NULL) AS BIGINT) AS violations FROM allergies
