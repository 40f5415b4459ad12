-- Deposit and loan sums per customer and strict period date, restated in plain SQL.
WITH src AS (SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM account_snapshots)
SELECT uen, d AS rpt_prd_end_dt,
       CAST(sum(CASE WHEN lvl1_prod_dsc = 'deposits' THEN balance END) AS DOUBLE) AS dep_bal_cad,
       CAST(sum(CASE WHEN lvl1_prod_dsc = 'deposits' THEN balance * exg_rate_val END) AS DOUBLE) AS dep_bal_usd,
       CAST(sum(CASE WHEN lvl1_prod_dsc = 'loans' THEN balance END) AS DOUBLE) AS crd_bal_cad,
       CAST(sum(CASE WHEN lvl1_prod_dsc = 'loans' THEN balance * exg_rate_val END) AS DOUBLE) AS crd_bal_usd,
       CAST(count(*) AS BIGINT) AS n_rows
FROM src WHERE d IS NOT NULL
GROUP BY uen, d
