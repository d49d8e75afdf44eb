-- Days with supply left between the first and the last oral-tablet fill of a patient and code. A
-- treatment day t (counted from the first fill) has supply left unless, at some fill day up to
-- the last, more days had passed than were supplied; the largest such excess is the number of
-- days without.
, fills AS (
  SELECT DISTINCT patient_id, code, start, stop FROM medications WHERE description ILIKE '%oral tablet%'
), supplies AS (
  SELECT patient_id, code, CAST(start AS DATE) AS day,
         CASE WHEN stop IS NULL THEN 1000000000 ELSE greatest(CAST(stop AS DATE) - CAST(start AS DATE), 0) END AS supply
  FROM fills
), stocks AS (
  SELECT patient_id, code, day, day - min(day) OVER (PARTITION BY patient_id, code) AS passed,
         coalesce(sum(supply) OVER (PARTITION BY patient_id, code ORDER BY day
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS supplied
  FROM supplies
)
SELECT patient_id, code, count(*) AS fills, max(passed) AS period_days,
       CAST(max(passed) - max(passed - supplied) AS BIGINT) AS covered_days,
       CAST(max(passed) - max(passed - supplied) AS DOUBLE) / max(passed) AS coverage
FROM stocks GROUP BY patient_id, code
HAVING count(*) >= 5 AND max(passed) > 0
