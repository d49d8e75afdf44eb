-- Oral-tablet fills with the previous fill's stop (same patient and code, ordered by start
-- then id) and the calendar days since it.
, fills AS (
  SELECT id AS medication_id, patient_id, code, description, start, stop
  FROM medications WHERE description ILIKE '%oral tablet%'
)
SELECT medication_id, patient_id, code, description, start,
       previous_stop,
       CAST(CAST(start AS DATE) - CAST(previous_stop AS DATE) AS INTEGER) AS gap_days
FROM (
  SELECT *, LAG(stop) OVER (PARTITION BY patient_id, code ORDER BY start, medication_id) AS previous_stop
  FROM fills
) t
