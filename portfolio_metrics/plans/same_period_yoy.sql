-- Balances and products per customer, December 2024 against December 2023.
WITH src AS (SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM account_snapshots),
rows AS (SELECT *, d >= DATE '2024-12-01' AS is_curr FROM src
         WHERE (d >= DATE '2024-12-01' AND d < DATE '2025-01-01') OR (d >= DATE '2023-12-01' AND d < DATE '2024-01-01')),
agg AS (
    SELECT uen,
           sum(CASE WHEN is_curr AND lvl1_prod_dsc = 'deposits' THEN balance * exg_rate_val END) AS cdu,
           sum(CASE WHEN is_curr AND lvl1_prod_dsc = 'deposits' THEN balance END) AS cdc,
           sum(CASE WHEN NOT is_curr AND lvl1_prod_dsc = 'deposits' THEN balance * exg_rate_val END) AS pdu,
           sum(CASE WHEN NOT is_curr AND lvl1_prod_dsc = 'deposits' THEN balance END) AS pdc,
           sum(CASE WHEN is_curr AND lvl1_prod_dsc = 'loans' THEN balance * exg_rate_val END) AS clu,
           sum(CASE WHEN is_curr AND lvl1_prod_dsc = 'loans' THEN balance END) AS clc,
           sum(CASE WHEN NOT is_curr AND lvl1_prod_dsc = 'loans' THEN balance * exg_rate_val END) AS plu,
           sum(CASE WHEN NOT is_curr AND lvl1_prod_dsc = 'loans' THEN balance END) AS plc,
           coalesce(list_sort(list_distinct(list(prod_nm) FILTER (WHERE is_curr AND prod_nm IS NOT NULL))), []) AS prd_curr,
           coalesce(list_sort(list_distinct(list(prod_nm) FILTER (WHERE NOT is_curr AND prod_nm IS NOT NULL))), []) AS prd_prev
    FROM rows GROUP BY uen
)
SELECT uen,
       CAST(cdu AS DOUBLE) AS dep_bal_curr_usd, CAST(cdc AS DOUBLE) AS dep_bal_curr_cad,
       CAST(pdu AS DOUBLE) AS dep_bal_prev_usd, CAST(pdc AS DOUBLE) AS dep_bal_prev_cad,
       CASE WHEN pdu <> 0 THEN (CAST(cdu AS DOUBLE) - CAST(pdu AS DOUBLE)) / CAST(pdu AS DOUBLE) END AS dep_bal_yoy,
       CAST(clu AS DOUBLE) AS crd_bal_curr_usd, CAST(clc AS DOUBLE) AS crd_bal_curr_cad,
       CAST(plu AS DOUBLE) AS crd_bal_prev_usd, CAST(plc AS DOUBLE) AS crd_bal_prev_cad,
       CASE WHEN plu <> 0 THEN (CAST(clu AS DOUBLE) - CAST(plu AS DOUBLE)) / CAST(plu AS DOUBLE) END AS crd_bal_yoy,
       prd_curr, prd_prev,
       CASE WHEN len(prd_prev) > 0 THEN (len(prd_curr) - len(prd_prev)) / CAST(len(prd_prev) AS DOUBLE) END AS prd_penetration
FROM agg
