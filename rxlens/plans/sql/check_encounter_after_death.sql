-- Encounters that start on a calendar day after the patient's death date.
SELECT 'encounter_after_death' AS check_name, 'encounters' AS table_name, CAST(e.id AS VARCHAR) AS record_id,
       'Encounter start (' || CAST(CAST(e.start AS DATE) AS VARCHAR) || ') is after patient deathdate (' || CAST(p.deathdate AS VARCHAR) || ')' AS issue_description
FROM encounters e JOIN patients p ON p.id = e.patient_id
WHERE p.deathdate IS NOT NULL AND CAST(e.start AS DATE) > p.deathdate
