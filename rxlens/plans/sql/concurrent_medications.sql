-- Per hospital visit with any active medication row: the number of such rows.
SELECT e.id AS encounter_id, e.patient_id, e.encounterclass, e.start AS encounter_start,
       CAST(COUNT(*) AS BIGINT) AS concurrent_medication_count
FROM encounters e
JOIN medications m
  ON m.patient_id = e.patient_id
 AND m.start <= e.start
 AND (m.stop IS NULL OR e.start <= m.stop)
 AND m.encounter_id <> e.id
WHERE e.encounterclass IN ('inpatient', 'emergency')
GROUP BY e.id, e.patient_id, e.encounterclass, e.start
