-- The ten most frequent condition descriptions, ties by text.
SELECT value, CAST(COUNT(*) AS BIGINT) AS n FROM (SELECT CASE WHEN description IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE description END AS value FROM condition_extract) v
WHERE value IS NOT NULL GROUP BY value ORDER BY n DESC, value LIMIT 10
