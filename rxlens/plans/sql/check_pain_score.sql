-- Rows flagged by the implausible_pain_severity check on observations.
SELECT 'implausible_pain_severity' AS check_name, 'observations' AS table_name, CAST(id AS VARCHAR) AS record_id,
       'Pain severity value ' || CAST(value_numeric AS VARCHAR) || ' is outside the 0-10 scale' AS issue_description
FROM observations
WHERE (code = '72514-3') AND ((value_numeric < 0 OR value_numeric > 10))
