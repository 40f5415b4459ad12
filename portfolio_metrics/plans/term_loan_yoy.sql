-- Term-loan balance on 2024-09-30 against the same loan on 2023-09-30.
WITH src AS (SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM term_loan_features),
cur AS (SELECT DISTINCT acct_id, uen, balance_new_1 FROM src WHERE d = DATE '2024-09-30'),
prev AS (SELECT DISTINCT acct_id, balance_new_1 FROM src WHERE d = DATE '2023-09-30')
SELECT c.acct_id, c.uen,
       CAST(c.balance_new_1 AS DOUBLE) AS balance_curr,
       CAST(p.balance_new_1 AS DOUBLE) AS balance_prev,
       CASE WHEN p.balance_new_1 <> 0 THEN (CAST(c.balance_new_1 AS DOUBLE) - CAST(p.balance_new_1 AS DOUBLE)) / CAST(p.balance_new_1 AS DOUBLE) END AS balance_change
FROM cur c LEFT JOIN prev p ON c.acct_id = p.acct_id
