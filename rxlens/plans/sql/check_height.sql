-- Rows flagged by the implausible_height check on observations.
SELECT 'implausible_height' AS check_name, 'observations' AS table_name, CAST(id AS VARCHAR) AS record_id,
       'Body Height value ' || CAST(value_numeric AS VARCHAR) || ' ' || COALESCE(units, '') || ' is outside 0-300cm' AS issue_description
FROM observations
WHERE (code = '8302-2') AND ((value_numeric < 0 OR value_numeric > 300))
