-- Rows flagged by the implausible_age_at_death check on patients.
SELECT 'implausible_age_at_death' AS check_name, 'patients' AS table_name, CAST(id AS VARCHAR) AS record_id,
       'Age at death is ' || CAST(((deathdate - birthdate) * 80 + 1461) // 2922 // 10 AS VARCHAR) || '.' || CAST(((deathdate - birthdate) * 80 + 1461) // 2922 % 10 AS VARCHAR) || ' years' AS issue_description
FROM patients
WHERE (deathdate IS NOT NULL) AND ((deathdate - birthdate) > 43830)
