-- Hospital visits paired with the patient's medication rows active at the visit's start.
SELECT e.id AS encounter_id, m.id AS medication_id, e.patient_id, e.encounterclass,
       e.start AS encounter_start, m.code AS medication_code,
       m.description AS medication_description
FROM encounters e
JOIN medications m
  ON m.patient_id = e.patient_id
 AND m.start <= e.start
 AND (m.stop IS NULL OR e.start <= m.stop)
 AND m.encounter_id <> e.id
WHERE e.encounterclass IN ('inpatient', 'emergency')
