-- Balances at each customer's latest strict period date against the trailing 365 days.
WITH src AS (SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM account_snapshots),
rows AS (SELECT * FROM src WHERE d IS NOT NULL),
lat AS (SELECT uen, max(d) AS l FROM rows GROUP BY uen),
j AS (SELECT r.*, lat.l FROM rows r JOIN lat ON r.uen IS NOT DISTINCT FROM lat.uen),
agg AS (
    SELECT uen, max(l) AS l,
           sum(CASE WHEN d = l AND lvl1_prod_dsc = 'deposits' THEN balance * exg_rate_val END) AS du,
           sum(CASE WHEN d = l AND lvl1_prod_dsc = 'deposits' THEN balance END) AS dc,
           sum(CASE WHEN d = l AND lvl1_prod_dsc = 'loans' THEN balance * exg_rate_val END) AS lu,
           sum(CASE WHEN d = l AND lvl1_prod_dsc = 'loans' THEN balance END) AS lc,
           sum(CASE WHEN d > l - 365 AND lvl1_prod_dsc = 'deposits' THEN balance * exg_rate_val END) AS rdu,
           sum(CASE WHEN d > l - 365 AND lvl1_prod_dsc = 'deposits' THEN balance END) AS rdc,
           sum(CASE WHEN d > l - 365 AND lvl1_prod_dsc = 'loans' THEN balance * exg_rate_val END) AS rlu,
           sum(CASE WHEN d > l - 365 AND lvl1_prod_dsc = 'loans' THEN balance END) AS rlc,
           coalesce(list_sort(list_distinct(list(prod_nm) FILTER (WHERE d > l - 365 AND prod_nm IS NOT NULL))), []) AS rolling_prd_list
    FROM j GROUP BY uen
)
SELECT uen,
       CAST(du AS DOUBLE) AS dep_bal_usd, CAST(dc AS DOUBLE) AS dep_bal_cad,
       CAST(lu AS DOUBLE) AS crd_bal_usd, CAST(lc AS DOUBLE) AS crd_bal_cad,
       CAST(rdu AS DOUBLE) AS rolling_dep_bal_usd, CAST(rdc AS DOUBLE) AS rolling_dep_bal_cad,
       CAST(rlu AS DOUBLE) AS rolling_crd_bal_usd, CAST(rlc AS DOUBLE) AS rolling_crd_bal_cad,
       rolling_prd_list,
       l AS last_rpt_prd_end_dt,
       CASE WHEN rdu <> 0 THEN (CAST(du AS DOUBLE) - CAST(rdu AS DOUBLE)) / CAST(rdu AS DOUBLE) END AS dep_bal_yoy,
       CASE WHEN rlu <> 0 THEN (CAST(lu AS DOUBLE) - CAST(rlu AS DOUBLE)) / CAST(rlu AS DOUBLE) END AS crd_bal_yoy,
       CAST(CASE WHEN du > 0 OR lu > 0 THEN 1 ELSE 0 END AS INTEGER) AS data_availability_indicator
FROM agg
