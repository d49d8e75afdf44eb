-- Repeats on the natural key of each event extract without a source id.
SELECT 'condition_extract' AS table_name, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_groups, CAST(COALESCE(SUM(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS surplus_rows FROM (SELECT COUNT(*) AS n FROM (SELECT patient, CASE WHEN encounter IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE encounter END AS encounter, code, start FROM condition_extract) s GROUP BY patient, encounter, code, start) g
UNION ALL
SELECT 'medication_extract' AS table_name, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_groups, CAST(COALESCE(SUM(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS surplus_rows FROM (SELECT COUNT(*) AS n FROM (SELECT patient, CASE WHEN encounter IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE encounter END AS encounter, code, start FROM medication_extract) s GROUP BY patient, encounter, code, start) g
UNION ALL
SELECT 'observation_extract' AS table_name, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_groups, CAST(COALESCE(SUM(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS surplus_rows FROM (SELECT COUNT(*) AS n FROM (SELECT patient, CASE WHEN encounter IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE encounter END AS encounter, code, date FROM observation_extract) s GROUP BY patient, encounter, code, date) g
UNION ALL
SELECT 'allergy_extract' AS table_name, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_groups, CAST(COALESCE(SUM(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS surplus_rows FROM (SELECT COUNT(*) AS n FROM (SELECT patient, CASE WHEN encounter IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE encounter END AS encounter, code, start FROM allergy_extract) s GROUP BY patient, encounter, code, start) g
