-- Log-rank test of every two oral-tablet drugs: do patients stay on one longer than on the other?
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
), codes AS (
  SELECT code, sum(discontinued) AS discontinued FROM days GROUP BY code
), compared AS (
  SELECT a.code AS code_a, b.code AS code_b, a.discontinued AS discontinued_a, t.day,
         (SELECT coalesce(sum(n), 0) FROM days r WHERE r.code = a.code AND r.day >= t.day) AS a,
         (SELECT coalesce(sum(n), 0) FROM days r WHERE r.code = b.code AND r.day >= t.day) AS b,
         (SELECT coalesce(sum(discontinued), 0) FROM days r WHERE r.code IN (a.code, b.code) AND r.day = t.day) AS d
  FROM codes a JOIN codes b ON a.code < b.code LEFT JOIN (SELECT DISTINCT day FROM days WHERE discontinued > 0) t ON true
), terms AS (
  SELECT *, a + b AS n FROM compared WHERE d > 0
)
SELECT c.code_a, c.code_b, CAST(any_value(c.discontinued_a) AS BIGINT) AS discontinued_a,
       coalesce(sum(t.d * t.a / t.n), 0.0) AS expected_a,
       CASE WHEN sum(CASE WHEN t.n > 1 THEN t.d * t.a * t.b * (t.n - t.d) / (t.n * t.n * (t.n - 1)) END) > 0
            THEN (any_value(c.discontinued_a) - sum(t.d * t.a / t.n)) ** 2
                 / sum(CASE WHEN t.n > 1 THEN t.d * t.a * t.b * (t.n - t.d) / (t.n * t.n * (t.n - 1)) END) END AS chi_square
FROM (SELECT DISTINCT code_a, code_b, discontinued_a FROM compared) c LEFT JOIN terms t USING (code_a, code_b)
GROUP BY c.code_a, c.code_b
