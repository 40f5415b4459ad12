-- Running total of external incoming credits per customer over all dated rows.
WITH src AS (SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM incoming_txn_monthly)
SELECT uen, d AS rpt_prd_end_dt, load_ts, CAST(sum_credit_trans_ext1 AS DOUBLE) AS sum_credit_trans_ext1,
       CAST(sum(sum_credit_trans_ext1) OVER (PARTITION BY uen ORDER BY d, load_ts, sum_credit_trans_ext1 NULLS FIRST
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_sum
FROM src WHERE d IS NOT NULL
