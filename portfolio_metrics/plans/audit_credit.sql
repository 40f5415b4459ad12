-- Distinct term-loan balances per customer on 2023-09-30 and 2024-09-30.
WITH src AS (SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM term_loan_features)
SELECT DISTINCT uen, CAST(balance_new_1 AS DOUBLE) AS balance_new_1, d AS rpt_prd_end_dt
FROM src
WHERE d IN (DATE '2023-09-30', DATE '2024-09-30') AND uen IS NOT NULL
