-- One customer's deposits, term-loan balances and products at two audit dates, and its incoming credits between them.
WITH snaps AS (
    SELECT uen, ac_tp_cd, balance, lvl3_prod_dsc,
           CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d
    FROM account_snapshots WHERE uen = '10000001'
),
loans AS (
    SELECT uen, balance_new_1,
           CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d
    FROM term_loan_features WHERE uen = '10000001'
),
txns AS (
    SELECT uen, load_ts, sum_credit_trans_ext1 AS amount,
           CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d
    FROM incoming_txn_monthly WHERE uen = '10000001'
)
SELECT uen, 'deposits' AS check_name, d AS rpt_prd_end_dt, NULL::VARCHAR AS product, CAST(sum(balance) AS DOUBLE) AS amount,
       NULL::DOUBLE AS running_sum
FROM snaps WHERE d IN (DATE '2023-09-30', DATE '2024-09-30') AND ac_tp_cd IN ('D', 'T') GROUP BY uen, d
UNION ALL
SELECT DISTINCT uen, 'credit', d, NULL, CAST(balance_new_1 AS DOUBLE), NULL::DOUBLE
FROM loans WHERE d IN (DATE '2023-09-30', DATE '2024-09-30')
UNION ALL
SELECT DISTINCT uen, 'products', d, lvl3_prod_dsc, NULL::DOUBLE, NULL::DOUBLE
FROM snaps WHERE d IN (DATE '2023-09-30', DATE '2024-09-30')
UNION ALL
SELECT uen, 'transactions', d, NULL, CAST(amount AS DOUBLE),
       CAST(sum(amount) OVER (PARTITION BY uen ORDER BY d, load_ts, amount NULLS FIRST ROWS UNBOUNDED PRECEDING) AS DOUBLE)
FROM txns WHERE d BETWEEN DATE '2023-09-30' AND DATE '2024-09-30'
