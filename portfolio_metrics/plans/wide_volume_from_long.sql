-- Wide volume report computed from the long monthly feed for report month December 2024.
WITH src AS (SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM incoming_txn_monthly),
rows AS (SELECT *, (2024 * 12 + 12) - (year(d) * 12 + month(d)) + 1 AS i FROM src
         WHERE d >= DATE '2023-07-01' AND d < DATE '2025-01-01'),
wide AS (
    SELECT uen,
           coalesce(sum(CASE WHEN i = 1 THEN sum_credit_trans1 END), 0) AS m1,
           coalesce(sum(CASE WHEN i = 2 THEN sum_credit_trans1 END), 0) AS m2,
           coalesce(sum(CASE WHEN i = 3 THEN sum_credit_trans1 END), 0) AS m3,
           coalesce(sum(CASE WHEN i = 4 THEN sum_credit_trans1 END), 0) AS m4,
           coalesce(sum(CASE WHEN i = 5 THEN sum_credit_trans1 END), 0) AS m5,
           coalesce(sum(CASE WHEN i = 6 THEN sum_credit_trans1 END), 0) AS m6,
           coalesce(sum(CASE WHEN i = 7 THEN sum_credit_trans1 END), 0) AS m7,
           coalesce(sum(CASE WHEN i = 8 THEN sum_credit_trans1 END), 0) AS m8,
           coalesce(sum(CASE WHEN i = 9 THEN sum_credit_trans1 END), 0) AS m9,
           coalesce(sum(CASE WHEN i = 10 THEN sum_credit_trans1 END), 0) AS m10,
           coalesce(sum(CASE WHEN i = 11 THEN sum_credit_trans1 END), 0) AS m11,
           coalesce(sum(CASE WHEN i = 12 THEN sum_credit_trans1 END), 0) AS m12,
           coalesce(sum(CASE WHEN i = 13 THEN sum_credit_trans1 END), 0) AS m13,
           coalesce(sum(CASE WHEN i = 14 THEN sum_credit_trans1 END), 0) AS m14,
           coalesce(sum(CASE WHEN i = 15 THEN sum_credit_trans1 END), 0) AS m15,
           coalesce(sum(CASE WHEN i = 16 THEN sum_credit_trans1 END), 0) AS m16,
           coalesce(sum(CASE WHEN i = 17 THEN sum_credit_trans1 END), 0) AS m17,
           coalesce(sum(CASE WHEN i = 18 THEN sum_credit_trans1 END), 0) AS m18
    FROM rows GROUP BY uen
),
t AS (SELECT uen, m1 AS curr, m1 + m2 + m3 + m4 + m5 + m6 + m7 + m8 + m9 + m10 + m11 + m12 AS twelve, m13 + m14 + m15 + m16 + m17 + m18 AS older FROM wide)
SELECT uen, DATE '2024-12-31' AS rpt_prd_end_dt,
       CAST(curr * 0.75 AS DOUBLE) AS inc_trx_curr_usd, CAST(curr AS DOUBLE) AS inc_trx_curr_cad,
       CAST(twelve * 0.75 AS DOUBLE) AS inc_trx_prev_usd, CAST(twelve AS DOUBLE) AS inc_trx_prev_cad,
       CASE WHEN older <> 0 THEN (CAST(twelve AS DOUBLE) - CAST(older AS DOUBLE)) / CAST(older AS DOUBLE) * 100 END AS inc_trx_yoy
FROM t
