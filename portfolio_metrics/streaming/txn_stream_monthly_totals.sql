-- Monthly incoming-credit totals per customer over distinct transaction rows.
WITH src AS (SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM (SELECT DISTINCT * FROM incoming_txn_monthly))
SELECT uen, d AS rpt_prd_end_dt, CAST(sum(sum_credit_trans1) AS DOUBLE) AS total_cad,
       CAST(sum(sum_credit_trans1 * exg_rate_val) AS DOUBLE) AS total_usd, CAST(count(*) AS BIGINT) AS n_rows
FROM src WHERE d IS NOT NULL
GROUP BY uen, d
