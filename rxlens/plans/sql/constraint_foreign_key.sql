-- Child rows whose non-null reference matches no parent id.
SELECT 'encounters' AS table_name, 'patient_id' AS column_name, CAST(x.id AS VARCHAR) AS record_id, x.patient_id AS value FROM encounters x WHERE x.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients y WHERE y.id = x.patient_id)
UNION ALL
SELECT 'conditions' AS table_name, 'patient_id' AS column_name, CAST(x.id AS VARCHAR) AS record_id, x.patient_id AS value FROM conditions x WHERE x.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients y WHERE y.id = x.patient_id)
UNION ALL
SELECT 'conditions' AS table_name, 'encounter_id' AS column_name, CAST(x.id AS VARCHAR) AS record_id, x.encounter_id AS value FROM conditions x WHERE x.encounter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM encounters y WHERE y.id = x.encounter_id)
UNION ALL
SELECT 'medications' AS table_name, 'patient_id' AS column_name, CAST(x.id AS VARCHAR) AS record_id, x.patient_id AS value FROM medications x WHERE x.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients y WHERE y.id = x.patient_id)
UNION ALL
SELECT 'medications' AS table_name, 'encounter_id' AS column_name, CAST(x.id AS VARCHAR) AS record_id, x.encounter_id AS value FROM medications x WHERE x.encounter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM encounters y WHERE y.id = x.encounter_id)
UNION ALL
SELECT 'observations' AS table_name, 'patient_id' AS column_name, CAST(x.id AS VARCHAR) AS record_id, x.patient_id AS value FROM observations x WHERE x.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients y WHERE y.id = x.patient_id)
UNION ALL
SELECT 'observations' AS table_name, 'encounter_id' AS column_name, CAST(x.id AS VARCHAR) AS record_id, x.encounter_id AS value FROM observations x WHERE x.encounter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM encounters y WHERE y.id = x.encounter_id)
UNION ALL
SELECT 'careplans' AS table_name, 'patient_id' AS column_name, CAST(x.id AS VARCHAR) AS record_id, x.patient_id AS value FROM careplans x WHERE x.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients y WHERE y.id = x.patient_id)
UNION ALL
SELECT 'careplans' AS table_name, 'encounter_id' AS column_name, CAST(x.id AS VARCHAR) AS record_id, x.encounter_id AS value FROM careplans x WHERE x.encounter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM encounters y WHERE y.id = x.encounter_id)
UNION ALL
SELECT 'allergies' AS table_name, 'patient_id' AS column_name, CAST(x.id AS VARCHAR) AS record_id, x.patient_id AS value FROM allergies x WHERE x.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients y WHERE y.id = x.patient_id)
UNION ALL
SELECT 'allergies' AS table_name, 'encounter_id' AS column_name, CAST(x.id AS VARCHAR) AS record_id, x.encounter_id AS value FROM allergies x WHERE x.encounter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM encounters y WHERE y.id = x.encounter_id)
