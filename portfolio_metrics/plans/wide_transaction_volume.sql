-- Wide volume per row: month 1, months 1-12 and the percent change against months 13-18, USD at 0.75.
WITH t AS (SELECT uen, rpt_prd_end_dt, sum_credit_trans1 AS curr,
                  sum_credit_trans1 + sum_credit_trans2 + sum_credit_trans3 + sum_credit_trans4 + sum_credit_trans5 + sum_credit_trans6 + sum_credit_trans7 + sum_credit_trans8 + sum_credit_trans9 + sum_credit_trans10 + sum_credit_trans11 + sum_credit_trans12 AS twelve,
                  sum_credit_trans13 + sum_credit_trans14 + sum_credit_trans15 + sum_credit_trans16 + sum_credit_trans17 + sum_credit_trans18 AS older
           FROM incoming_txn_wide)
SELECT uen, rpt_prd_end_dt,
       CAST(curr * 0.75 AS DOUBLE) AS inc_trx_curr_usd, CAST(curr AS DOUBLE) AS inc_trx_curr_cad,
       CAST(twelve * 0.75 AS DOUBLE) AS inc_trx_prev_usd, CAST(twelve AS DOUBLE) AS inc_trx_prev_cad,
       CASE WHEN older <> 0 THEN (CAST(twelve AS DOUBLE) - CAST(older AS DOUBLE)) / CAST(older AS DOUBLE) * 100 END AS inc_trx_yoy
FROM t
