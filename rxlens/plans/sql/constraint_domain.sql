-- Text longer than its limit, and money that does not fit decimal(10,2).
SELECT 'patients' AS table_name, 'id' AS column_name, CAST(COUNT(*) FILTER (WHERE length(id) > 36) AS BIGINT) AS violations FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'marital' AS column_name, CAST(COUNT(*) FILTER (WHERE length(marital) > 1) AS BIGINT) AS violations FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'race' AS column_name, CAST(COUNT(*) FILTER (WHERE length(race) > 20) AS BIGINT) AS violations FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'ethnicity' AS column_name, CAST(COUNT(*) FILTER (WHERE length(ethnicity) > 20) AS BIGINT) AS violations FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'gender' AS column_name, CAST(COUNT(*) FILTER (WHERE length(gender) > 1) AS BIGINT) AS violations FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'city' AS column_name, CAST(COUNT(*) FILTER (WHERE length(city) > 100) AS BIGINT) AS violations FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'state' AS column_name, CAST(COUNT(*) FILTER (WHERE length(state) > 100) AS BIGINT) AS violations FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'county' AS column_name, CAST(COUNT(*) FILTER (WHERE length(county) > 100) AS BIGINT) AS violations FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'zip' AS column_name, CAST(COUNT(*) FILTER (WHERE length(zip) > 10) AS BIGINT) AS violations FROM patients
UNION ALL
SELECT 'encounters' AS table_name, 'id' AS column_name, CAST(COUNT(*) FILTER (WHERE length(id) > 36) AS BIGINT) AS violations FROM encounters
UNION ALL
SELECT 'encounters' AS table_name, 'patient_id' AS column_name, CAST(COUNT(*) FILTER (WHERE length(patient_id) > 36) AS BIGINT) AS violations FROM encounters
UNION ALL
SELECT 'encounters' AS table_name, 'encounterclass' AS column_name, CAST(COUNT(*) FILTER (WHERE length(encounterclass) > 20) AS BIGINT) AS violations FROM encounters
UNION ALL
SELECT 'conditions' AS table_name, 'patient_id' AS column_name, CAST(COUNT(*) FILTER (WHERE length(patient_id) > 36) AS BIGINT) AS violations FROM conditions
UNION ALL
SELECT 'conditions' AS table_name, 'encounter_id' AS column_name, CAST(COUNT(*) FILTER (WHERE length(encounter_id) > 36) AS BIGINT) AS violations FROM conditions
UNION ALL
SELECT 'conditions' AS table_name, 'code' AS column_name, CAST(COUNT(*) FILTER (WHERE length(code) > 20) AS BIGINT) AS violations FROM conditions
UNION ALL
SELECT 'conditions' AS table_name, 'description' AS column_name, CAST(COUNT(*) FILTER (WHERE length(description) > 100) AS BIGINT) AS violations FROM conditions
UNION ALL
SELECT 'medications' AS table_name, 'patient_id' AS column_name, CAST(COUNT(*) FILTER (WHERE length(patient_id) > 36) AS BIGINT) AS violations FROM medications
UNION ALL
SELECT 'medications' AS table_name, 'encounter_id' AS column_name, CAST(COUNT(*) FILTER (WHERE length(encounter_id) > 36) AS BIGINT) AS violations FROM medications
UNION ALL
SELECT 'medications' AS table_name, 'code' AS column_name, CAST(COUNT(*) FILTER (WHERE length(code) > 20) AS BIGINT) AS violations FROM medications
UNION ALL
SELECT 'medications' AS table_name, 'reasoncode' AS column_name, CAST(COUNT(*) FILTER (WHERE length(reasoncode) > 20) AS BIGINT) AS violations FROM medications
UNION ALL
SELECT 'observations' AS table_name, 'patient_id' AS column_name, CAST(COUNT(*) FILTER (WHERE length(patient_id) > 36) AS BIGINT) AS violations FROM observations
UNION ALL
SELECT 'observations' AS table_name, 'encounter_id' AS column_name, CAST(COUNT(*) FILTER (WHERE length(encounter_id) > 36) AS BIGINT) AS violations FROM observations
UNION ALL
SELECT 'observations' AS table_name, 'category' AS column_name, CAST(COUNT(*) FILTER (WHERE length(category) > 20) AS BIGINT) AS violations FROM observations
UNION ALL
SELECT 'observations' AS table_name, 'code' AS column_name, CAST(COUNT(*) FILTER (WHERE length(code) > 20) AS BIGINT) AS violations FROM observations
UNION ALL
SELECT 'observations' AS table_name, 'units' AS column_name, CAST(COUNT(*) FILTER (WHERE length(units) > 20) AS BIGINT) AS violations FROM observations
UNION ALL
SELECT 'careplans' AS table_name, 'id' AS column_name, CAST(COUNT(*) FILTER (WHERE length(id) > 36) AS BIGINT) AS violations FROM careplans
UNION ALL
SELECT 'careplans' AS table_name, 'patient_id' AS column_name, CAST(COUNT(*) FILTER (WHERE length(patient_id) > 36) AS BIGINT) AS violations FROM careplans
UNION ALL
SELECT 'careplans' AS table_name, 'encounter_id' AS column_name, CAST(COUNT(*) FILTER (WHERE length(encounter_id) > 36) AS BIGINT) AS violations FROM careplans
UNION ALL
SELECT 'careplans' AS table_name, 'description' AS column_name, CAST(COUNT(*) FILTER (WHERE length(description) > 100) AS BIGINT) AS violations FROM careplans
UNION ALL
SELECT 'careplans' AS table_name, 'reasondescription' AS column_name, CAST(COUNT(*) FILTER (WHERE length(reasondescription) > 100) AS BIGINT) AS violations FROM careplans
UNION ALL
SELECT 'allergies' AS table_name, 'patient_id' AS column_name, CAST(COUNT(*) FILTER (WHERE length(patient_id) > 36) AS BIGINT) AS violations FROM allergies
UNION ALL
SELECT 'allergies' AS table_name, 'encounter_id' AS column_name, CAST(COUNT(*) FILTER (WHERE length(encounter_id) > 36) AS BIGINT) AS violations FROM allergies
UNION ALL
SELECT 'allergies' AS table_name, 'code' AS column_name, CAST(COUNT(*) FILTER (WHERE length(code) > 20) AS BIGINT) AS violations FROM allergies
UNION ALL
SELECT 'allergies' AS table_name, 'type' AS column_name, CAST(COUNT(*) FILTER (WHERE length(type) > 20) AS BIGINT) AS violations FROM allergies
UNION ALL
SELECT 'allergies' AS table_name, 'category' AS column_name, CAST(COUNT(*) FILTER (WHERE length(category) > 20) AS BIGINT) AS violations FROM allergies
UNION ALL
SELECT 'allergies' AS table_name, 'reaction1' AS column_name, CAST(COUNT(*) FILTER (WHERE length(reaction1) > 20) AS BIGINT) AS violations FROM allergies
UNION ALL
SELECT 'allergies' AS table_name, 'severity1' AS column_name, CAST(COUNT(*) FILTER (WHERE length(severity1) > 20) AS BIGINT) AS violations FROM allergies
UNION ALL
SELECT 'allergies' AS table_name, 'reaction2' AS column_name, CAST(COUNT(*) FILTER (WHERE length(reaction2) > 20) AS BIGINT) AS violations FROM allergies
UNION ALL
SELECT 'allergies' AS table_name, 'severity2' AS column_name, CAST(COUNT(*) FILTER (WHERE length(severity2) > 20) AS BIGINT) AS violations FROM allergies
UNION ALL
SELECT 'patients' AS table_name, 'healthcare_expenses' AS column_name, CAST(COUNT(*) FILTER (WHERE abs(TRY_CAST(CASE WHEN healthcare_expenses IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE healthcare_expenses END AS DECIMAL(38,2))) >= 100000000) AS BIGINT) AS violations FROM patient_extract
UNION ALL
SELECT 'patients' AS table_name, 'healthcare_coverage' AS column_name, CAST(COUNT(*) FILTER (WHERE abs(TRY_CAST(CASE WHEN healthcare_coverage IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE healthcare_coverage END AS DECIMAL(38,2))) >= 100000000) AS BIGINT) AS violations FROM patient_extract
UNION ALL
SELECT 'patients' AS table_name, 'income' AS column_name, CAST(COUNT(*) FILTER (WHERE abs(TRY_CAST(CASE WHEN income IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE income END AS DECIMAL(38,2))) >= 100000000) AS BIGINT) AS violations FROM patient_extract
