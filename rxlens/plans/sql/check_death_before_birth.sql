-- Rows flagged by the deathdate_before_birthdate check on patients.
SELECT 'deathdate_before_birthdate' AS check_name, 'patients' AS table_name, CAST(id AS VARCHAR) AS record_id,
       'Deathdate (' || CAST(deathdate AS VARCHAR) || ') is before birthdate (' || CAST(birthdate AS VARCHAR) || ')' AS issue_description
FROM patients
WHERE (TRUE) AND (deathdate < birthdate)
