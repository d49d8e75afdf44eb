-- Percent of medication rows without a reason code, overall and among active fills.
SELECT CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * COUNT(*) FILTER (WHERE reasoncode IS NULL) / COUNT(*) END AS overall_rate,
       CASE WHEN COUNT(*) FILTER (WHERE stop IS NULL) = 0 THEN NULL
            ELSE 100.0 * COUNT(*) FILTER (WHERE stop IS NULL AND reasoncode IS NULL) / COUNT(*) FILTER (WHERE stop IS NULL) END AS active_rate
FROM medications
