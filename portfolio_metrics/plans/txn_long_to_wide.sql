-- Month-per-column history for report month December 2024 (1 = 2024-12, 18 = 2023-07).
WITH src AS (SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM incoming_txn_monthly),
rows AS (SELECT *, (2024 * 12 + 12) - (year(d) * 12 + month(d)) + 1 AS i FROM src
         WHERE d >= DATE '2023-07-01' AND d < DATE '2025-01-01')
SELECT uen, DATE '2024-12-31' AS rpt_prd_end_dt,
       CAST(coalesce(sum(CASE WHEN i = 1 THEN sum_credit_trans1 END), 0) AS DOUBLE) AS sum_credit_trans1,
       CAST(coalesce(sum(CASE WHEN i = 2 THEN sum_credit_trans1 END), 0) AS DOUBLE) AS sum_credit_trans2,
       CAST(coalesce(sum(CASE WHEN i = 3 THEN sum_credit_trans1 END), 0) AS DOUBLE) AS sum_credit_trans3,
       CAST(coalesce(sum(CASE WHEN i = 4 THEN sum_credit_trans1 END), 0) AS DOUBLE) AS sum_credit_trans4,
       CAST(coalesce(sum(CASE WHEN i = 5 THEN sum_credit_trans1 END), 0) AS DOUBLE) AS sum_credit_trans5,
       CAST(coalesce(sum(CASE WHEN i = 6 THEN sum_credit_trans1 END), 0) AS DOUBLE) AS sum_credit_trans6,
       CAST(coalesce(sum(CASE WHEN i = 7 THEN sum_credit_trans1 END), 0) AS DOUBLE) AS sum_credit_trans7,
       CAST(coalesce(sum(CASE WHEN i = 8 THEN sum_credit_trans1 END), 0) AS DOUBLE) AS sum_credit_trans8,
       CAST(coalesce(sum(CASE WHEN i = 9 THEN sum_credit_trans1 END), 0) AS DOUBLE) AS sum_credit_trans9,
       CAST(coalesce(sum(CASE WHEN i = 10 THEN sum_credit_trans1 END), 0) AS DOUBLE) AS sum_credit_trans10,
       CAST(coalesce(sum(CASE WHEN i = 11 THEN sum_credit_trans1 END), 0) AS DOUBLE) AS sum_credit_trans11,
       CAST(coalesce(sum(CASE WHEN i = 12 THEN sum_credit_trans1 END), 0) AS DOUBLE) AS sum_credit_trans12,
       CAST(coalesce(sum(CASE WHEN i = 13 THEN sum_credit_trans1 END), 0) AS DOUBLE) AS sum_credit_trans13,
       CAST(coalesce(sum(CASE WHEN i = 14 THEN sum_credit_trans1 END), 0) AS DOUBLE) AS sum_credit_trans14,
       CAST(coalesce(sum(CASE WHEN i = 15 THEN sum_credit_trans1 END), 0) AS DOUBLE) AS sum_credit_trans15,
       CAST(coalesce(sum(CASE WHEN i = 16 THEN sum_credit_trans1 END), 0) AS DOUBLE) AS sum_credit_trans16,
       CAST(coalesce(sum(CASE WHEN i = 17 THEN sum_credit_trans1 END), 0) AS DOUBLE) AS sum_credit_trans17,
       CAST(coalesce(sum(CASE WHEN i = 18 THEN sum_credit_trans1 END), 0) AS DOUBLE) AS sum_credit_trans18
FROM rows GROUP BY uen
