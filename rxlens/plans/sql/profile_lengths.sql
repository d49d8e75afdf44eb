-- Longest non-missing value per column of every raw extract, in characters.
SELECT 'patient_extract' AS table_name, 'id' AS column_name, CAST(MAX(length(CASE WHEN id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE id END)) AS INTEGER) AS max_length FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'birthdate' AS column_name, CAST(MAX(length(CASE WHEN birthdate IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE birthdate END)) AS INTEGER) AS max_length FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'deathdate' AS column_name, CAST(MAX(length(CASE WHEN deathdate IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE deathdate END)) AS INTEGER) AS max_length FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'ssn' AS column_name, CAST(MAX(length(CASE WHEN ssn IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ssn END)) AS INTEGER) AS max_length FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'drivers' AS column_name, CAST(MAX(length(CASE WHEN drivers IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE drivers END)) AS INTEGER) AS max_length FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'passport' AS column_name, CAST(MAX(length(CASE WHEN passport IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE passport END)) AS INTEGER) AS max_length FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'prefix' AS column_name, CAST(MAX(length(CASE WHEN prefix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE prefix END)) AS INTEGER) AS max_length FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'first' AS column_name, CAST(MAX(length(CASE WHEN first IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE first END)) AS INTEGER) AS max_length FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'middle' AS column_name, CAST(MAX(length(CASE WHEN middle IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE middle END)) AS INTEGER) AS max_length FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'last' AS column_name, CAST(MAX(length(CASE WHEN last IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE last END)) AS INTEGER) AS max_length FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'suffix' AS column_name, CAST(MAX(length(CASE WHEN suffix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE suffix END)) AS INTEGER) AS max_length FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'maiden' AS column_name, CAST(MAX(length(CASE WHEN maiden IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE maiden END)) AS INTEGER) AS max_length FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'marital' AS column_name, CAST(MAX(length(CASE WHEN marital IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE marital END)) AS INTEGER) AS max_length FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'race' AS column_name, CAST(MAX(length(CASE WHEN race IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE race END)) AS INTEGER) AS max_length FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'ethnicity' AS column_name, CAST(MAX(length(CASE WHEN ethnicity IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ethnicity END)) AS INTEGER) AS max_length FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'gender' AS column_name, CAST(MAX(length(CASE WHEN gender IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE gender END)) AS INTEGER) AS max_length FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'birthplace' AS column_name, CAST(MAX(length(CASE WHEN birthplace IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE birthplace END)) AS INTEGER) AS max_length FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'address' AS column_name, CAST(MAX(length(CASE WHEN address IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE address END)) AS INTEGER) AS max_length FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'city' AS column_name, CAST(MAX(length(CASE WHEN city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE city END)) AS INTEGER) AS max_length FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'state' AS column_name, CAST(MAX(length(CASE WHEN state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE state END)) AS INTEGER) AS max_length FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'county' AS column_name, CAST(MAX(length(CASE WHEN county IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE county END)) AS INTEGER) AS max_length FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'fips' AS column_name, CAST(MAX(length(CASE WHEN fips IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE fips END)) AS INTEGER) AS max_length FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'zip' AS column_name, CAST(MAX(length(CASE WHEN zip IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE zip END)) AS INTEGER) AS max_length FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'lat' AS column_name, CAST(MAX(length(CASE WHEN lat IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE lat END)) AS INTEGER) AS max_length FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'lon' AS column_name, CAST(MAX(length(CASE WHEN lon IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE lon END)) AS INTEGER) AS max_length FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'healthcare_expenses' AS column_name, CAST(MAX(length(CASE WHEN healthcare_expenses IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE healthcare_expenses END)) AS INTEGER) AS max_length FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'healthcare_coverage' AS column_name, CAST(MAX(length(CASE WHEN healthcare_coverage IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE healthcare_coverage END)) AS INTEGER) AS max_length FROM patient_extract
UNION ALL
SELECT 'patient_extract' AS table_name, 'income' AS column_name, CAST(MAX(length(CASE WHEN income IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE income END)) AS INTEGER) AS max_length FROM patient_extract
UNION ALL
SELECT 'encounter_extract' AS table_name, 'id' AS column_name, CAST(MAX(length(CASE WHEN id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE id END)) AS INTEGER) AS max_length FROM encounter_extract
UNION ALL
SELECT 'encounter_extract' AS table_name, 'start' AS column_name, CAST(MAX(length(CASE WHEN start IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE start END)) AS INTEGER) AS max_length FROM encounter_extract
UNION ALL
SELECT 'encounter_extract' AS table_name, 'stop' AS column_name, CAST(MAX(length(CASE WHEN stop IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE stop END)) AS INTEGER) AS max_length FROM encounter_extract
UNION ALL
SELECT 'encounter_extract' AS table_name, 'patient' AS column_name, CAST(MAX(length(CASE WHEN patient IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE patient END)) AS INTEGER) AS max_length FROM encounter_extract
UNION ALL
SELECT 'encounter_extract' AS table_name, 'organization' AS column_name, CAST(MAX(length(CASE WHEN organization IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE organization END)) AS INTEGER) AS max_length FROM encounter_extract
UNION ALL
SELECT 'encounter_extract' AS table_name, 'provider' AS column_name, CAST(MAX(length(CASE WHEN provider IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE provider END)) AS INTEGER) AS max_length FROM encounter_extract
UNION ALL
SELECT 'encounter_extract' AS table_name, 'payer' AS column_name, CAST(MAX(length(CASE WHEN payer IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payer END)) AS INTEGER) AS max_length FROM encounter_extract
UNION ALL
SELECT 'encounter_extract' AS table_name, 'encounterclass' AS column_name, CAST(MAX(length(CASE WHEN encounterclass IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE encounterclass END)) AS INTEGER) AS max_length FROM encounter_extract
UNION ALL
SELECT 'encounter_extract' AS table_name, 'code' AS column_name, CAST(MAX(length(CASE WHEN code IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE code END)) AS INTEGER) AS max_length FROM encounter_extract
UNION ALL
SELECT 'encounter_extract' AS table_name, 'description' AS column_name, CAST(MAX(length(CASE WHEN description IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE description END)) AS INTEGER) AS max_length FROM encounter_extract
UNION ALL
SELECT 'encounter_extract' AS table_name, 'base_encounter_cost' AS column_name, CAST(MAX(length(CASE WHEN base_encounter_cost IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE base_encounter_cost END)) AS INTEGER) AS max_length FROM encounter_extract
UNION ALL
SELECT 'encounter_extract' AS table_name, 'total_claim_cost' AS column_name, CAST(MAX(length(CASE WHEN total_claim_cost IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE total_claim_cost END)) AS INTEGER) AS max_length FROM encounter_extract
UNION ALL
SELECT 'encounter_extract' AS table_name, 'payer_coverage' AS column_name, CAST(MAX(length(CASE WHEN payer_coverage IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payer_coverage END)) AS INTEGER) AS max_length FROM encounter_extract
UNION ALL
SELECT 'encounter_extract' AS table_name, 'reasoncode' AS column_name, CAST(MAX(length(CASE WHEN reasoncode IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE reasoncode END)) AS INTEGER) AS max_length FROM encounter_extract
UNION ALL
SELECT 'encounter_extract' AS table_name, 'reasondescription' AS column_name, CAST(MAX(length(CASE WHEN reasondescription IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE reasondescription END)) AS INTEGER) AS max_length FROM encounter_extract
UNION ALL
SELECT 'condition_extract' AS table_name, 'start' AS column_name, CAST(MAX(length(CASE WHEN start IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE start END)) AS INTEGER) AS max_length FROM condition_extract
UNION ALL
SELECT 'condition_extract' AS table_name, 'stop' AS column_name, CAST(MAX(length(CASE WHEN stop IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE stop END)) AS INTEGER) AS max_length FROM condition_extract
UNION ALL
SELECT 'condition_extract' AS table_name, 'patient' AS column_name, CAST(MAX(length(CASE WHEN patient IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE patient END)) AS INTEGER) AS max_length FROM condition_extract
UNION ALL
SELECT 'condition_extract' AS table_name, 'encounter' AS column_name, CAST(MAX(length(CASE WHEN encounter IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE encounter END)) AS INTEGER) AS max_length FROM condition_extract
UNION ALL
SELECT 'condition_extract' AS table_name, 'system' AS column_name, CAST(MAX(length(CASE WHEN system IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE system END)) AS INTEGER) AS max_length FROM condition_extract
UNION ALL
SELECT 'condition_extract' AS table_name, 'code' AS column_name, CAST(MAX(length(CASE WHEN code IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE code END)) AS INTEGER) AS max_length FROM condition_extract
UNION ALL
SELECT 'condition_extract' AS table_name, 'description' AS column_name, CAST(MAX(length(CASE WHEN description IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE description END)) AS INTEGER) AS max_length FROM condition_extract
UNION ALL
SELECT 'medication_extract' AS table_name, 'start' AS column_name, CAST(MAX(length(CASE WHEN start IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE start END)) AS INTEGER) AS max_length FROM medication_extract
UNION ALL
SELECT 'medication_extract' AS table_name, 'stop' AS column_name, CAST(MAX(length(CASE WHEN stop IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE stop END)) AS INTEGER) AS max_length FROM medication_extract
UNION ALL
SELECT 'medication_extract' AS table_name, 'patient' AS column_name, CAST(MAX(length(CASE WHEN patient IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE patient END)) AS INTEGER) AS max_length FROM medication_extract
UNION ALL
SELECT 'medication_extract' AS table_name, 'payer' AS column_name, CAST(MAX(length(CASE WHEN payer IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payer END)) AS INTEGER) AS max_length FROM medication_extract
UNION ALL
SELECT 'medication_extract' AS table_name, 'encounter' AS column_name, CAST(MAX(length(CASE WHEN encounter IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE encounter END)) AS INTEGER) AS max_length FROM medication_extract
UNION ALL
SELECT 'medication_extract' AS table_name, 'code' AS column_name, CAST(MAX(length(CASE WHEN code IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE code END)) AS INTEGER) AS max_length FROM medication_extract
UNION ALL
SELECT 'medication_extract' AS table_name, 'description' AS column_name, CAST(MAX(length(CASE WHEN description IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE description END)) AS INTEGER) AS max_length FROM medication_extract
UNION ALL
SELECT 'medication_extract' AS table_name, 'base_cost' AS column_name, CAST(MAX(length(CASE WHEN base_cost IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE base_cost END)) AS INTEGER) AS max_length FROM medication_extract
UNION ALL
SELECT 'medication_extract' AS table_name, 'payer_coverage' AS column_name, CAST(MAX(length(CASE WHEN payer_coverage IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payer_coverage END)) AS INTEGER) AS max_length FROM medication_extract
UNION ALL
SELECT 'medication_extract' AS table_name, 'dispenses' AS column_name, CAST(MAX(length(CASE WHEN dispenses IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE dispenses END)) AS INTEGER) AS max_length FROM medication_extract
UNION ALL
SELECT 'medication_extract' AS table_name, 'totalcost' AS column_name, CAST(MAX(length(CASE WHEN totalcost IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE totalcost END)) AS INTEGER) AS max_length FROM medication_extract
UNION ALL
SELECT 'medication_extract' AS table_name, 'reasoncode' AS column_name, CAST(MAX(length(CASE WHEN reasoncode IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE reasoncode END)) AS INTEGER) AS max_length FROM medication_extract
UNION ALL
SELECT 'medication_extract' AS table_name, 'reasondescription' AS column_name, CAST(MAX(length(CASE WHEN reasondescription IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE reasondescription END)) AS INTEGER) AS max_length FROM medication_extract
UNION ALL
SELECT 'observation_extract' AS table_name, 'date' AS column_name, CAST(MAX(length(CASE WHEN date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE date END)) AS INTEGER) AS max_length FROM observation_extract
UNION ALL
SELECT 'observation_extract' AS table_name, 'patient' AS column_name, CAST(MAX(length(CASE WHEN patient IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE patient END)) AS INTEGER) AS max_length FROM observation_extract
UNION ALL
SELECT 'observation_extract' AS table_name, 'encounter' AS column_name, CAST(MAX(length(CASE WHEN encounter IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE encounter END)) AS INTEGER) AS max_length FROM observation_extract
UNION ALL
SELECT 'observation_extract' AS table_name, 'category' AS column_name, CAST(MAX(length(CASE WHEN category IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE category END)) AS INTEGER) AS max_length FROM observation_extract
UNION ALL
SELECT 'observation_extract' AS table_name, 'code' AS column_name, CAST(MAX(length(CASE WHEN code IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE code END)) AS INTEGER) AS max_length FROM observation_extract
UNION ALL
SELECT 'observation_extract' AS table_name, 'description' AS column_name, CAST(MAX(length(CASE WHEN description IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE description END)) AS INTEGER) AS max_length FROM observation_extract
UNION ALL
SELECT 'observation_extract' AS table_name, 'value' AS column_name, CAST(MAX(length(CASE WHEN value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE value END)) AS INTEGER) AS max_length FROM observation_extract
UNION ALL
SELECT 'observation_extract' AS table_name, 'units' AS column_name, CAST(MAX(length(CASE WHEN units IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE units END)) AS INTEGER) AS max_length FROM observation_extract
UNION ALL
SELECT 'observation_extract' AS table_name, 'type' AS column_name, CAST(MAX(length(CASE WHEN type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE type END)) AS INTEGER) AS max_length FROM observation_extract
UNION ALL
SELECT 'careplan_extract' AS table_name, 'id' AS column_name, CAST(MAX(length(CASE WHEN id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE id END)) AS INTEGER) AS max_length FROM careplan_extract
UNION ALL
SELECT 'careplan_extract' AS table_name, 'start' AS column_name, CAST(MAX(length(CASE WHEN start IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE start END)) AS INTEGER) AS max_length FROM careplan_extract
UNION ALL
SELECT 'careplan_extract' AS table_name, 'stop' AS column_name, CAST(MAX(length(CASE WHEN stop IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE stop END)) AS INTEGER) AS max_length FROM careplan_extract
UNION ALL
SELECT 'careplan_extract' AS table_name, 'patient' AS column_name, CAST(MAX(length(CASE WHEN patient IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE patient END)) AS INTEGER) AS max_length FROM careplan_extract
UNION ALL
SELECT 'careplan_extract' AS table_name, 'encounter' AS column_name, CAST(MAX(length(CASE WHEN encounter IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE encounter END)) AS INTEGER) AS max_length FROM careplan_extract
UNION ALL
SELECT 'careplan_extract' AS table_name, 'code' AS column_name, CAST(MAX(length(CASE WHEN code IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE code END)) AS INTEGER) AS max_length FROM careplan_extract
UNION ALL
SELECT 'careplan_extract' AS table_name, 'description' AS column_name, CAST(MAX(length(CASE WHEN description IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE description END)) AS INTEGER) AS max_length FROM careplan_extract
UNION ALL
SELECT 'careplan_extract' AS table_name, 'reasoncode' AS column_name, CAST(MAX(length(CASE WHEN reasoncode IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE reasoncode END)) AS INTEGER) AS max_length FROM careplan_extract
UNION ALL
SELECT 'careplan_extract' AS table_name, 'reasondescription' AS column_name, CAST(MAX(length(CASE WHEN reasondescription IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE reasondescription END)) AS INTEGER) AS max_length FROM careplan_extract
UNION ALL
SELECT 'allergy_extract' AS table_name, 'start' AS column_name, CAST(MAX(length(CASE WHEN start IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE start END)) AS INTEGER) AS max_length FROM allergy_extract
UNION ALL
SELECT 'allergy_extract' AS table_name, 'stop' AS column_name, CAST(MAX(length(CASE WHEN stop IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE stop END)) AS INTEGER) AS max_length FROM allergy_extract
UNION ALL
SELECT 'allergy_extract' AS table_name, 'patient' AS column_name, CAST(MAX(length(CASE WHEN patient IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE patient END)) AS INTEGER) AS max_length FROM allergy_extract
UNION ALL
SELECT 'allergy_extract' AS table_name, 'encounter' AS column_name, CAST(MAX(length(CASE WHEN encounter IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE encounter END)) AS INTEGER) AS max_length FROM allergy_extract
UNION ALL
SELECT 'allergy_extract' AS table_name, 'code' AS column_name, CAST(MAX(length(CASE WHEN code IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE code END)) AS INTEGER) AS max_length FROM allergy_extract
UNION ALL
SELECT 'allergy_extract' AS table_name, 'system' AS column_name, CAST(MAX(length(CASE WHEN system IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE system END)) AS INTEGER) AS max_length FROM allergy_extract
UNION ALL
SELECT 'allergy_extract' AS table_name, 'description' AS column_name, CAST(MAX(length(CASE WHEN description IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE description END)) AS INTEGER) AS max_length FROM allergy_extract
UNION ALL
SELECT 'allergy_extract' AS table_name, 'type' AS column_name, CAST(MAX(length(CASE WHEN type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE type END)) AS INTEGER) AS max_length FROM allergy_extract
UNION ALL
SELECT 'allergy_extract' AS table_name, 'category' AS column_name, CAST(MAX(length(CASE WHEN category IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE category END)) AS INTEGER) AS max_length FROM allergy_extract
UNION ALL
SELECT 'allergy_extract' AS table_name, 'reaction1' AS column_name, CAST(MAX(length(CASE WHEN reaction1 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE reaction1 END)) AS INTEGER) AS max_length FROM allergy_extract
UNION ALL
SELECT 'allergy_extract' AS table_name, 'description1' AS column_name, CAST(MAX(length(CASE WHEN description1 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE description1 END)) AS INTEGER) AS max_length FROM allergy_extract
UNION ALL
SELECT 'allergy_extract' AS table_name, 'severity1' AS column_name, CAST(MAX(length(CASE WHEN severity1 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE severity1 END)) AS INTEGER) AS max_length FROM allergy_extract
UNION ALL
SELECT 'allergy_extract' AS table_name, 'reaction2' AS column_name, CAST(MAX(length(CASE WHEN reaction2 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE reaction2 END)) AS INTEGER) AS max_length FROM allergy_extract
UNION ALL
SELECT 'allergy_extract' AS table_name, 'description2' AS column_name, CAST(MAX(length(CASE WHEN description2 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE description2 END)) AS INTEGER) AS max_length FROM allergy_extract
UNION ALL
SELECT 'allergy_extract' AS table_name, 'severity2' AS column_name, CAST(MAX(length(CASE WHEN severity2 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE severity2 END)) AS INTEGER) AS max_length FROM allergy_extract
