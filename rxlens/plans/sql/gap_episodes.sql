-- Lapses over 30 days in oral-tablet series (patient, code, description) with five or more fills.
, gaps AS (
  SELECT id AS medication_id, patient_id, code, description, start,
         LAG(stop) OVER w AS previous_stop,
         CAST(CAST(start AS DATE) - CAST(LAG(stop) OVER w AS DATE) AS INTEGER) AS gap_days
  FROM medications
  WHERE description ILIKE '%oral tablet%'
  WINDOW w AS (PARTITION BY patient_id, code ORDER BY start, id)
), series AS (
  SELECT patient_id, code, description
  FROM gaps WHERE previous_stop IS NOT NULL
  GROUP BY patient_id, code, description
  HAVING COUNT(*) + 1 >= 5
)
SELECT g.patient_id, g.code, g.description, g.medication_id, g.previous_stop, g.start, g.gap_days
FROM gaps g
JOIN series s ON s.patient_id = g.patient_id AND s.code = g.code AND s.description = g.description
WHERE g.gap_days > 30
