-- Rows flagged by the stop_before_start check on conditions.
SELECT 'stop_before_start' AS check_name, 'conditions' AS table_name, CAST(id AS VARCHAR) AS record_id,
       'Stop (' || CAST(stop AS VARCHAR) || ') is before start (' || CAST(start AS VARCHAR) || ')' AS issue_description
FROM conditions
WHERE (stop IS NOT NULL) AND (stop < start)
