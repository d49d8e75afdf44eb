-- The typed observations table.
SELECT id, patient_id, encounter_id, date, category, code, description, value_numeric, value_text, units FROM observations
