-- Rows flagged by the stop_before_start check on encounters.
SELECT 'stop_before_start' AS check_name, 'encounters' AS table_name, CAST(id AS VARCHAR) AS record_id,
       'Stop (' || strftime(stop, '%Y-%m-%d %H:%M:%S') || ') is before start (' || strftime(start, '%Y-%m-%d %H:%M:%S') || ')' AS issue_description
FROM encounters
WHERE (stop IS NOT NULL) AND (stop < start)
