-- The typed encounters table.
SELECT id, patient_id, start, stop, encounterclass, description, reasondescription FROM encounters
