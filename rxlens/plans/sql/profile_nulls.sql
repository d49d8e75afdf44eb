-- Missing values per column of every raw extract.
SELECT 'patient_extract' AS table_name, 'id' AS column_name, CAST(COUNT(*) FILTER (WHERE (id IS NULL OR id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'birthdate' AS column_name, CAST(COUNT(*) FILTER (WHERE (birthdate IS NULL OR birthdate IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'deathdate' AS column_name, CAST(COUNT(*) FILTER (WHERE (deathdate IS NULL OR deathdate IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'ssn' AS column_name, CAST(COUNT(*) FILTER (WHERE (ssn IS NULL OR ssn IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'drivers' AS column_name, CAST(COUNT(*) FILTER (WHERE (drivers IS NULL OR drivers IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'passport' AS column_name, CAST(COUNT(*) FILTER (WHERE (passport IS NULL OR passport IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'prefix' AS column_name, CAST(COUNT(*) FILTER (WHERE (prefix IS NULL OR prefix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'first' AS column_name, CAST(COUNT(*) FILTER (WHERE (first IS NULL OR first IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'middle' AS column_name, CAST(COUNT(*) FILTER (WHERE (middle IS NULL OR middle IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'last' AS column_name, CAST(COUNT(*) FILTER (WHERE (last IS NULL OR last IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'suffix' AS column_name, CAST(COUNT(*) FILTER (WHERE (suffix IS NULL OR suffix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'maiden' AS column_name, CAST(COUNT(*) FILTER (WHERE (maiden IS NULL OR maiden IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'marital' AS column_name, CAST(COUNT(*) FILTER (WHERE (marital IS NULL OR marital IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'race' AS column_name, CAST(COUNT(*) FILTER (WHERE (race IS NULL OR race IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'ethnicity' AS column_name, CAST(COUNT(*) FILTER (WHERE (ethnicity IS NULL OR ethnicity IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'gender' AS column_name, CAST(COUNT(*) FILTER (WHERE (gender IS NULL OR gender IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'birthplace' AS column_name, CAST(COUNT(*) FILTER (WHERE (birthplace IS NULL OR birthplace IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'address' AS column_name, CAST(COUNT(*) FILTER (WHERE (address IS NULL OR address IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'city' AS column_name, CAST(COUNT(*) FILTER (WHERE (city IS NULL OR city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'state' AS column_name, CAST(COUNT(*) FILTER (WHERE (state IS NULL OR state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'county' AS column_name, CAST(COUNT(*) FILTER (WHERE (county IS NULL OR county IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'fips' AS column_name, CAST(COUNT(*) FILTER (WHERE (fips IS NULL OR fips IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'zip' AS column_name, CAST(COUNT(*) FILTER (WHERE (zip IS NULL OR zip IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'lat' AS column_name, CAST(COUNT(*) FILTER (WHERE (lat IS NULL OR lat IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'lon' AS column_name, CAST(COUNT(*) FILTER (WHERE (lon IS NULL OR lon IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'healthcare_expenses' AS column_name, CAST(COUNT(*) FILTER (WHERE (healthcare_expenses IS NULL OR healthcare_expenses IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'healthcare_coverage' AS column_name, CAST(COUNT(*) FILTER (WHERE (healthcare_coverage IS NULL OR healthcare_coverage IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'income' AS column_name, CAST(COUNT(*) FILTER (WHERE (income IS NULL OR income IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM patient_extract
UNION ALL
SELECT 'encounter_extract' AS table_name, 'id' AS column_name, CAST(COUNT(*) FILTER (WHERE (id IS NULL OR id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM encounter_extract
UNION ALL
SELECT 'encounter_extract' AS table_name, 'start' AS column_name, CAST(COUNT(*) FILTER (WHERE (start IS NULL OR start IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM encounter_extract
UNION ALL
SELECT 'encounter_extract' AS table_name, 'stop' AS column_name, CAST(COUNT(*) FILTER (WHERE (stop IS NULL OR stop IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM encounter_extract
UNION ALL
SELECT 'encounter_extract' AS table_name, 'patient' AS column_name, CAST(COUNT(*) FILTER (WHERE (patient IS NULL OR patient IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM encounter_extract
UNION ALL
SELECT 'encounter_extract' AS table_name, 'organization' AS column_name, CAST(COUNT(*) FILTER (WHERE (organization IS NULL OR organization IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM encounter_extract
UNION ALL
SELECT 'encounter_extract' AS table_name, 'provider' AS column_name, CAST(COUNT(*) FILTER (WHERE (provider IS NULL OR provider IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM encounter_extract
UNION ALL
SELECT 'encounter_extract' AS table_name, 'payer' AS column_name, CAST(COUNT(*) FILTER (WHERE (payer IS NULL OR payer IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM encounter_extract
UNION ALL
SELECT 'encounter_extract' AS table_name, 'encounterclass' AS column_name, CAST(COUNT(*) FILTER (WHERE (encounterclass IS NULL OR encounterclass IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM encounter_extract
UNION ALL
SELECT 'encounter_extract' AS table_name, 'code' AS column_name, CAST(COUNT(*) FILTER (WHERE (code IS NULL OR code IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM encounter_extract
UNION ALL
SELECT 'encounter_extract' AS table_name, 'description' AS column_name, CAST(COUNT(*) FILTER (WHERE (description IS NULL OR description IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM encounter_extract
UNION ALL
SELECT 'encounter_extract' AS table_name, 'base_encounter_cost' AS column_name, CAST(COUNT(*) FILTER (WHERE (base_encounter_cost IS NULL OR base_encounter_cost IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM encounter_extract
UNION ALL
SELECT 'encounter_extract' AS table_name, 'total_claim_cost' AS column_name, CAST(COUNT(*) FILTER (WHERE (total_claim_cost IS NULL OR total_claim_cost IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM encounter_extract
UNION ALL
SELECT 'encounter_extract' AS table_name, 'payer_coverage' AS column_name, CAST(COUNT(*) FILTER (WHERE (payer_coverage IS NULL OR payer_coverage IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM encounter_extract
UNION ALL
SELECT 'encounter_extract' AS table_name, 'reasoncode' AS column_name, CAST(COUNT(*) FILTER (WHERE (reasoncode IS NULL OR reasoncode IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM encounter_extract
UNION ALL
SELECT 'encounter_extract' AS table_name, 'reasondescription' AS column_name, CAST(COUNT(*) FILTER (WHERE (reasondescription IS NULL OR reasondescription IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM encounter_extract
UNION ALL
SELECT 'condition_extract' AS table_name, 'start' AS column_name, CAST(COUNT(*) FILTER (WHERE (start IS NULL OR start IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM condition_extract
UNION ALL
SELECT 'condition_extract' AS table_name, 'stop' AS column_name, CAST(COUNT(*) FILTER (WHERE (stop IS NULL OR stop IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM condition_extract
UNION ALL
SELECT 'condition_extract' AS table_name, 'patient' AS column_name, CAST(COUNT(*) FILTER (WHERE (patient IS NULL OR patient IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM condition_extract
UNION ALL
SELECT 'condition_extract' AS table_name, 'encounter' AS column_name, CAST(COUNT(*) FILTER (WHERE (encounter IS NULL OR encounter IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM condition_extract
UNION ALL
SELECT 'condition_extract' AS table_name, 'system' AS column_name, CAST(COUNT(*) FILTER (WHERE (system IS NULL OR system IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM condition_extract
UNION ALL
SELECT 'condition_extract' AS table_name, 'code' AS column_name, CAST(COUNT(*) FILTER (WHERE (code IS NULL OR code IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM condition_extract
UNION ALL
SELECT 'condition_extract' AS table_name, 'description' AS column_name, CAST(COUNT(*) FILTER (WHERE (description IS NULL OR description IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM condition_extract
UNION ALL
SELECT 'medication_extract' AS table_name, 'start' AS column_name, CAST(COUNT(*) FILTER (WHERE (start IS NULL OR start IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM medication_extract
UNION ALL
SELECT 'medication_extract' AS table_name, 'stop' AS column_name, CAST(COUNT(*) FILTER (WHERE (stop IS NULL OR stop IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM medication_extract
UNION ALL
SELECT 'medication_extract' AS table_name, 'patient' AS column_name, CAST(COUNT(*) FILTER (WHERE (patient IS NULL OR patient IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM medication_extract
UNION ALL
SELECT 'medication_extract' AS table_name, 'payer' AS column_name, CAST(COUNT(*) FILTER (WHERE (payer IS NULL OR payer IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM medication_extract
UNION ALL
SELECT 'medication_extract' AS table_name, 'encounter' AS column_name, CAST(COUNT(*) FILTER (WHERE (encounter IS NULL OR encounter IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM medication_extract
UNION ALL
SELECT 'medication_extract' AS table_name, 'code' AS column_name, CAST(COUNT(*) FILTER (WHERE (code IS NULL OR code IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM medication_extract
UNION ALL
SELECT 'medication_extract' AS table_name, 'description' AS column_name, CAST(COUNT(*) FILTER (WHERE (description IS NULL OR description IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM medication_extract
UNION ALL
SELECT 'medication_extract' AS table_name, 'base_cost' AS column_name, CAST(COUNT(*) FILTER (WHERE (base_cost IS NULL OR base_cost IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM medication_extract
UNION ALL
SELECT 'medication_extract' AS table_name, 'payer_coverage' AS column_name, CAST(COUNT(*) FILTER (WHERE (payer_coverage IS NULL OR payer_coverage IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM medication_extract
UNION ALL
SELECT 'medication_extract' AS table_name, 'dispenses' AS column_name, CAST(COUNT(*) FILTER (WHERE (dispenses IS NULL OR dispenses IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM medication_extract
UNION ALL
SELECT 'medication_extract' AS table_name, 'totalcost' AS column_name, CAST(COUNT(*) FILTER (WHERE (totalcost IS NULL OR totalcost IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM medication_extract
UNION ALL
SELECT 'medication_extract' AS table_name, 'reasoncode' AS column_name, CAST(COUNT(*) FILTER (WHERE (reasoncode IS NULL OR reasoncode IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM medication_extract
UNION ALL
SELECT 'medication_extract' AS table_name, 'reasondescription' AS column_name, CAST(COUNT(*) FILTER (WHERE (reasondescription IS NULL OR reasondescription IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM medication_extract
UNION ALL
SELECT 'observation_extract' AS table_name, 'date' AS column_name, CAST(COUNT(*) FILTER (WHERE (date IS NULL OR date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM observation_extract
UNION ALL
SELECT 'observation_extract' AS table_name, 'patient' AS column_name, CAST(COUNT(*) FILTER (WHERE (patient IS NULL OR patient IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM observation_extract
UNION ALL
SELECT 'observation_extract' AS table_name, 'encounter' AS column_name, CAST(COUNT(*) FILTER (WHERE (encounter IS NULL OR encounter IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM observation_extract
UNION ALL
SELECT 'observation_extract' AS table_name, 'category' AS column_name, CAST(COUNT(*) FILTER (WHERE (category IS NULL OR category IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM observation_extract
UNION ALL
SELECT 'observation_extract' AS table_name, 'code' AS column_name, CAST(COUNT(*) FILTER (WHERE (code IS NULL OR code IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM observation_extract
UNION ALL
SELECT 'observation_extract' AS table_name, 'description' AS column_name, CAST(COUNT(*) FILTER (WHERE (description IS NULL OR description IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM observation_extract
UNION ALL
SELECT 'observation_extract' AS table_name, 'value' AS column_name, CAST(COUNT(*) FILTER (WHERE (value IS NULL OR value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM observation_extract
UNION ALL
SELECT 'observation_extract' AS table_name, 'units' AS column_name, CAST(COUNT(*) FILTER (WHERE (units IS NULL OR units IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM observation_extract
UNION ALL
SELECT 'observation_extract' AS table_name, 'type' AS column_name, CAST(COUNT(*) FILTER (WHERE (type IS NULL OR type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM observation_extract
UNION ALL
SELECT 'careplan_extract' AS table_name, 'id' AS column_name, CAST(COUNT(*) FILTER (WHERE (id IS NULL OR id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM careplan_extract
UNION ALL
SELECT 'careplan_extract' AS table_name, 'start' AS column_name, CAST(COUNT(*) FILTER (WHERE (start IS NULL OR start IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM careplan_extract
UNION ALL
SELECT 'careplan_extract' AS table_name, 'stop' AS column_name, CAST(COUNT(*) FILTER (WHERE (stop IS NULL OR stop IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM careplan_extract
UNION ALL
SELECT 'careplan_extract' AS table_name, 'patient' AS column_name, CAST(COUNT(*) FILTER (WHERE (patient IS NULL OR patient IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM careplan_extract
UNION ALL
SELECT 'careplan_extract' AS table_name, 'encounter' AS column_name, CAST(COUNT(*) FILTER (WHERE (encounter IS NULL OR encounter IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM careplan_extract
UNION ALL
SELECT 'careplan_extract' AS table_name, 'code' AS column_name, CAST(COUNT(*) FILTER (WHERE (code IS NULL OR code IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM careplan_extract
UNION ALL
SELECT 'careplan_extract' AS table_name, 'description' AS column_name, CAST(COUNT(*) FILTER (WHERE (description IS NULL OR description IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM careplan_extract
UNION ALL
SELECT 'careplan_extract' AS table_name, 'reasoncode' AS column_name, CAST(COUNT(*) FILTER (WHERE (reasoncode IS NULL OR reasoncode IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM careplan_extract
UNION ALL
SELECT 'careplan_extract' AS table_name, 'reasondescription' AS column_name, CAST(COUNT(*) FILTER (WHERE (reasondescription IS NULL OR reasondescription IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM careplan_extract
UNION ALL
SELECT 'allergy_extract' AS table_name, 'start' AS column_name, CAST(COUNT(*) FILTER (WHERE (start IS NULL OR start IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM allergy_extract
UNION ALL
SELECT 'allergy_extract' AS table_name, 'stop' AS column_name, CAST(COUNT(*) FILTER (WHERE (stop IS NULL OR stop IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM allergy_extract
UNION ALL
SELECT 'allergy_extract' AS table_name, 'patient' AS column_name, CAST(COUNT(*) FILTER (WHERE (patient IS NULL OR patient IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM allergy_extract
UNION ALL
SELECT 'allergy_extract' AS table_name, 'encounter' AS column_name, CAST(COUNT(*) FILTER (WHERE (encounter IS NULL OR encounter IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM allergy_extract
UNION ALL
SELECT 'allergy_extract' AS table_name, 'code' AS column_name, CAST(COUNT(*) FILTER (WHERE (code IS NULL OR code IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM allergy_extract
UNION ALL
SELECT 'allergy_extract' AS table_name, 'system' AS column_name, CAST(COUNT(*) FILTER (WHERE (system IS NULL OR system IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM allergy_extract
UNION ALL
SELECT 'allergy_extract' AS table_name, 'description' AS column_name, CAST(COUNT(*) FILTER (WHERE (description IS NULL OR description IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM allergy_extract
UNION ALL
SELECT 'allergy_extract' AS table_name, 'type' AS column_name, CAST(COUNT(*) FILTER (WHERE (type IS NULL OR type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM allergy_extract
UNION ALL
SELECT 'allergy_extract' AS table_name, 'category' AS column_name, CAST(COUNT(*) FILTER (WHERE (category IS NULL OR category IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM allergy_extract
UNION ALL
SELECT 'allergy_extract' AS table_name, 'reaction1' AS column_name, CAST(COUNT(*) FILTER (WHERE (reaction1 IS NULL OR reaction1 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM allergy_extract
UNION ALL
SELECT 'allergy_extract' AS table_name, 'description1' AS column_name, CAST(COUNT(*) FILTER (WHERE (description1 IS NULL OR description1 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM allergy_extract
UNION ALL
SELECT 'allergy_extract' AS table_name, 'severity1' AS column_name, CAST(COUNT(*) FILTER (WHERE (severity1 IS NULL OR severity1 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM allergy_extract
UNION ALL
SELECT 'allergy_extract' AS table_name, 'reaction2' AS column_name, CAST(COUNT(*) FILTER (WHERE (reaction2 IS NULL OR reaction2 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM allergy_extract
UNION ALL
SELECT 'allergy_extract' AS table_name, 'description2' AS column_name, CAST(COUNT(*) FILTER (WHERE (description2 IS NULL OR description2 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM allergy_extract
UNION ALL
SELECT 'allergy_extract' AS table_name, 'severity2' AS column_name, CAST(COUNT(*) FILTER (WHERE (severity2 IS NULL OR severity2 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS row_count FROM allergy_extract
