-- Source ids held by more than one row, or null.
SELECT 'patients' AS table_name, CAST(id AS VARCHAR) AS id, CAST(COUNT(*) AS BIGINT) AS n FROM patients GROUP BY id HAVING COUNT(*) > 1 OR id IS NULL
UNION ALL
SELECT 'encounters' AS table_name, CAST(id AS VARCHAR) AS id, CAST(COUNT(*) AS BIGINT) AS n FROM encounters GROUP BY id HAVING COUNT(*) > 1 OR id IS NULL
UNION ALL
SELECT 'careplans' AS table_name, CAST(id AS VARCHAR) AS id, CAST(COUNT(*) AS BIGINT) AS n FROM careplans GROUP BY id HAVING COUNT(*) > 1 OR id IS NULL
