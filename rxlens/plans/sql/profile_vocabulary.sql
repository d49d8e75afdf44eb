-- Distinct values (missing as NULL) and their counts for the categorical columns.
SELECT 'patient_extract' AS table_name, 'marital' AS column_name, CASE WHEN marital IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE marital END AS value, CAST(COUNT(*) AS BIGINT) AS n FROM patient_extract GROUP BY 3
UNION ALL
SELECT 'patient_extract' AS table_name, 'race' AS column_name, CASE WHEN race IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE race END AS value, CAST(COUNT(*) AS BIGINT) AS n FROM patient_extract GROUP BY 3
UNION ALL
SELECT 'patient_extract' AS table_name, 'ethnicity' AS column_name, CASE WHEN ethnicity IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ethnicity END AS value, CAST(COUNT(*) AS BIGINT) AS n FROM patient_extract GROUP BY 3
UNION ALL
SELECT 'patient_extract' AS table_name, 'gender' AS column_name, CASE WHEN gender IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE gender END AS value, CAST(COUNT(*) AS BIGINT) AS n FROM patient_extract GROUP BY 3
UNION ALL
SELECT 'patient_extract' AS table_name, 'state' AS column_name, CASE WHEN state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE state END AS value, CAST(COUNT(*) AS BIGINT) AS n FROM patient_extract GROUP BY 3
UNION ALL
SELECT 'encounter_extract' AS table_name, 'encounterclass' AS column_name, CASE WHEN encounterclass IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE encounterclass END AS value, CAST(COUNT(*) AS BIGINT) AS n FROM encounter_extract GROUP BY 3
UNION ALL
SELECT 'observation_extract' AS table_name, 'category' AS column_name, CASE WHEN category IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE category END AS value, CAST(COUNT(*) AS BIGINT) AS n FROM observation_extract GROUP BY 3
UNION ALL
SELECT 'observation_extract' AS table_name, 'type' AS column_name, CASE WHEN type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE type END AS value, CAST(COUNT(*) AS BIGINT) AS n FROM observation_extract GROUP BY 3
UNION ALL
SELECT 'observation_extract' AS table_name, 'units' AS column_name, CASE WHEN units IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE units END AS value, CAST(COUNT(*) AS BIGINT) AS n FROM observation_extract GROUP BY 3
UNION ALL
SELECT 'condition_extract' AS table_name, 'system' AS column_name, CASE WHEN system IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE system END AS value, CAST(COUNT(*) AS BIGINT) AS n FROM condition_extract GROUP BY 3
UNION ALL
SELECT 'allergy_extract' AS table_name, 'system' AS column_name, CASE WHEN system IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE system END AS value, CAST(COUNT(*) AS BIGINT) AS n FROM allergy_extract GROUP BY 3
UNION ALL
SELECT 'allergy_extract' AS table_name, 'type' AS column_name, CASE WHEN type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE type END AS value, CAST(COUNT(*) AS BIGINT) AS n FROM allergy_extract GROUP BY 3
UNION ALL
SELECT 'allergy_extract' AS table_name, 'category' AS column_name, CASE WHEN category IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE category END AS value, CAST(COUNT(*) AS BIGINT) AS n FROM allergy_extract GROUP BY 3
UNION ALL
SELECT 'allergy_extract' AS table_name, 'severity1' AS column_name, CASE WHEN severity1 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE severity1 END AS value, CAST(COUNT(*) AS BIGINT) AS n FROM allergy_extract GROUP BY 3
UNION ALL
SELECT 'allergy_extract' AS table_name, 'severity2' AS column_name, CASE WHEN severity2 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE severity2 END AS value, CAST(COUNT(*) AS BIGINT) AS n FROM allergy_extract GROUP BY 3
UNION ALL
SELECT 'careplan_extract' AS table_name, 'code' AS column_name, CASE WHEN code IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE code END AS value, CAST(COUNT(*) AS BIGINT) AS n FROM careplan_extract GROUP BY 3
