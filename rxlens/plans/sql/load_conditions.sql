-- The typed conditions table.
SELECT id, patient_id, encounter_id, start, stop, code, description FROM conditions
