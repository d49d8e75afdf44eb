-- The typed careplans table.
SELECT id, patient_id, encounter_id, start, stop, description, reasondescription FROM careplans
