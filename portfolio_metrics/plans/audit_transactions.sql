-- External incoming credits per customer from 2023-09-30 to 2024-09-30 with a running total, in date order.
WITH src AS (SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM incoming_txn_monthly)
SELECT uen, CAST(sum_credit_trans_ext1 AS DOUBLE) AS sum_credit_trans_ext1, d AS rpt_prd_end_dt,
       CAST(sum(sum_credit_trans_ext1) OVER (PARTITION BY uen ORDER BY d, load_ts, sum_credit_trans_ext1 NULLS FIRST
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_sum
FROM src WHERE d BETWEEN DATE '2023-09-30' AND DATE '2024-09-30' AND uen IS NOT NULL
ORDER BY rpt_prd_end_dt
