-- Calendar-year report for 2024 against 2023 (bags of product names), restated in plain SQL.
WITH src AS (SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM account_snapshots),
rows AS (SELECT * FROM src WHERE d >= DATE '2023-01-01' AND d < DATE '2025-01-01'),
cur AS (
    SELECT uen, d,
           sum(CASE WHEN lvl1_prod_dsc = 'deposits' THEN balance * exg_rate_val END) AS du,
           sum(CASE WHEN lvl1_prod_dsc = 'deposits' THEN balance END) AS dc,
           sum(CASE WHEN lvl1_prod_dsc = 'loans' THEN balance * exg_rate_val END) AS lu,
           sum(CASE WHEN lvl1_prod_dsc = 'loans' THEN balance END) AS lc
    FROM rows WHERE d >= DATE '2024-01-01'
    GROUP BY uen, d
    HAVING count(*) FILTER (WHERE lvl1_prod_dsc = 'deposits') > 0
),
prev AS (
    SELECT uen,
           sum(CASE WHEN lvl1_prod_dsc = 'deposits' THEN balance * exg_rate_val END) AS pdu,
           sum(CASE WHEN lvl1_prod_dsc = 'deposits' THEN balance END) AS pdc,
           sum(CASE WHEN lvl1_prod_dsc = 'loans' THEN balance * exg_rate_val END) AS plu,
           sum(CASE WHEN lvl1_prod_dsc = 'loans' THEN balance END) AS plc
    FROM rows WHERE d < DATE '2024-01-01'
    GROUP BY uen
),
prods AS (
    SELECT uen, coalesce(list_sort(list(prod_nm) FILTER (WHERE prod_nm IS NOT NULL AND d >= DATE '2024-01-01')), []) AS prd_curr, coalesce(list_sort(list(prod_nm) FILTER (WHERE prod_nm IS NOT NULL AND d < DATE '2024-01-01')), []) AS prd_prev
    FROM rows GROUP BY uen
)
SELECT c.uen, c.d AS rpt_prd_end_date,
       CAST(c.du AS DOUBLE) AS dep_bal_curr_usd, CAST(c.dc AS DOUBLE) AS dep_bal_curr_cad,
       CAST(p.pdu AS DOUBLE) AS dep_bal_prev_usd, CAST(p.pdc AS DOUBLE) AS dep_bal_prev_cad,
       CASE WHEN p.pdu <> 0 THEN (CAST(c.du AS DOUBLE) - CAST(p.pdu AS DOUBLE)) / CAST(p.pdu AS DOUBLE) END AS dep_bal_yoy,
       CAST(c.lu AS DOUBLE) AS crd_bal_curr_usd, CAST(c.lc AS DOUBLE) AS crd_bal_curr_cad,
       CAST(p.plu AS DOUBLE) AS crd_bal_prev_usd, CAST(p.plc AS DOUBLE) AS crd_bal_prev_cad,
       CASE WHEN p.plu <> 0 THEN (CAST(c.lu AS DOUBLE) - CAST(p.plu AS DOUBLE)) / CAST(p.plu AS DOUBLE) END AS crd_bal_yoy,
       coalesce(pr.prd_curr, []) AS prd_curr, coalesce(pr.prd_prev, []) AS prd_prev,
       CASE WHEN len(coalesce(pr.prd_prev, [])) > 0
            THEN (len(coalesce(pr.prd_curr, [])) - len(pr.prd_prev)) / CAST(len(pr.prd_prev) AS DOUBLE) END AS prd_penetration
FROM cur c
LEFT JOIN prev p ON c.uen IS NOT DISTINCT FROM p.uen
LEFT JOIN prods pr ON c.uen IS NOT DISTINCT FROM pr.uen
