-- The typed allergies table.
SELECT id, patient_id, encounter_id, start, stop, code, description, type, category, reaction1, description1, severity1, reaction2, description2, severity2 FROM allergies
