-- Rows written per table by a full refresh (every extract row is kept).
SELECT 'patients' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM patients
UNION ALL
SELECT 'encounters' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM encounters
UNION ALL
SELECT 'conditions' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM conditions
UNION ALL
SELECT 'medications' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM medications
UNION ALL
SELECT 'observations' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM observations
UNION ALL
SELECT 'careplans' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM careplans
UNION ALL
SELECT 'allergies' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM allergies
