-- Share of patients still on each oral-tablet drug after each number of days (Kaplan-Meier).
, fills AS (
  SELECT id, patient_id, code, start, stop,
         lag(stop) OVER (PARTITION BY patient_id, code ORDER BY start, id) AS previous_stop
  FROM medications WHERE description ILIKE '%oral tablet%'
), numbered AS (
  SELECT *, count(*) FILTER (WHERE CAST(start AS DATE) - CAST(previous_stop AS DATE) > 30)
              OVER (PARTITION BY patient_id, code ORDER BY start, id) AS lapses
  FROM fills
), series AS (
  SELECT patient_id, code, CAST(min(start) AS DATE) AS first_day,
         CAST(last(stop ORDER BY start, id) AS DATE) AS ended
  FROM numbered WHERE lapses = 0 GROUP BY patient_id, code
), followed AS (
  SELECT s.*, least((SELECT CAST(max(start) AS DATE) FROM medications), p.deathdate) AS followed_to
  FROM series s LEFT JOIN patients p ON p.id = s.patient_id
), treatments AS (
  SELECT code, coalesce(followed_to - ended > 30, false) AS discontinued,
         greatest(least(ended, followed_to) - first_day, 0) AS day
  FROM followed WHERE first_day <= followed_to
), days AS (
  SELECT code, day, count(*) AS n, count(*) FILTER (WHERE discontinued) AS discontinued
  FROM treatments GROUP BY code, day
), risks AS (
  SELECT code, day, CAST(sum(n) OVER (PARTITION BY code ORDER BY day DESC) AS BIGINT) AS at_risk, discontinued FROM days
)
SELECT code, CAST(day AS INTEGER) AS day, at_risk, discontinued,
       product(1 - discontinued / at_risk) OVER (PARTITION BY code ORDER BY day) AS share_on_treatment
FROM risks WHERE discontinued > 0
