-- Rows flagged by the missing_units_on_measurement check on observations.
SELECT 'missing_units_on_measurement' AS check_name, 'observations' AS table_name, CAST(id AS VARCHAR) AS record_id,
       'Lab/vital-sign observation (' || code || ' - ' || description || ') has no units recorded' AS issue_description
FROM observations
WHERE (category IN ('laboratory','vital-signs')) AND (units IS NULL)
