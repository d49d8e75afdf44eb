-- Patients' last value before the first use of a drug class against the first value after it.
, classed AS (
  SELECT patient_id, start, CASE
    WHEN contains(lower(description), 'warfarin') THEN 'anticoagulant'
    WHEN contains(lower(description), 'clopidogrel') THEN 'antiplatelet'
    WHEN regexp_matches(lower(description), 'ibuprofen|naproxen|aspirin') THEN 'NSAID'
    WHEN regexp_matches(lower(description), 'lisinopril|enalapril|ramipril') THEN 'ACE_inhibitor'
    WHEN regexp_matches(lower(description), 'diazepam|lorazepam|clonazepam') THEN 'benzodiazepine'
    WHEN regexp_matches(lower(description), 'hydrocodone|oxycodone|tramadol') THEN 'opioid'
    WHEN contains(lower(description), 'verapamil') THEN 'calcium_channel_blocker'
    WHEN regexp_matches(lower(description), 'simvastatin|atorvastatin') THEN 'statin' END AS drug_class
  FROM medications
), firsts AS (
  SELECT patient_id, drug_class, CAST(min(start) AS DATE) AS index_date
  FROM classed WHERE drug_class IS NOT NULL GROUP BY ALL
), near AS (
  SELECT f.patient_id, f.drug_class, o.code, o.units, o.date, o.id, o.value_numeric,
         CAST(o.date AS DATE) - f.index_date AS passed
  FROM firsts f JOIN observations o USING (patient_id)
  WHERE o.value_numeric IS NOT NULL AND abs(CAST(o.date AS DATE) - f.index_date) BETWEEN 1 AND 365
), sides AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id, drug_class, code, units, passed > 0
                               ORDER BY CASE WHEN passed < 0 THEN date END DESC, date, id DESC) AS place
  FROM near
), changes AS (
  SELECT patient_id, drug_class, code, units,
         max(value_numeric) FILTER (WHERE passed < 0) AS before, max(value_numeric) FILTER (WHERE passed > 0) AS after
  FROM sides WHERE place = 1 GROUP BY ALL HAVING count(*) = 2
)
SELECT drug_class, code, units, count(*) AS patients, avg(before) AS mean_before, avg(after) AS mean_after,
       count(*) FILTER (WHERE after > before) AS risen, count(*) FILTER (WHERE after < before) AS fallen
FROM changes GROUP BY ALL
