-- Rows flagged by the negative_dollar_amount check on patients.
SELECT 'negative_dollar_amount' AS check_name, 'patients' AS table_name, CAST(id AS VARCHAR) AS record_id,
       CASE WHEN income < 0 THEN 'income is negative (' || CAST(income AS VARCHAR) || ')' WHEN healthcare_expenses < 0 THEN 'healthcare_expenses is negative (' || CAST(healthcare_expenses AS VARCHAR) || ')' WHEN healthcare_coverage < 0 THEN 'healthcare_coverage is negative (' || CAST(healthcare_coverage AS VARCHAR) || ')' END AS issue_description
FROM patients
WHERE (TRUE) AND ((income < 0 OR healthcare_expenses < 0 OR healthcare_coverage < 0))
