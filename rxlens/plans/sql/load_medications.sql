-- The typed medications table.
SELECT id, patient_id, encounter_id, code, description, start, stop, dispenses, reasoncode, reasondescription FROM medications
