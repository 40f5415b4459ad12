-- Balances per customer and level-1 category: December 2024 against 2023-12-02 <= d < 2024-12-01.
WITH src AS (SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM account_snapshots),
rows AS (SELECT *, d >= DATE '2024-12-01' AS is_curr FROM src WHERE d >= DATE '2023-12-02' AND d < DATE '2025-01-01'),
agg AS (
    SELECT uen, lvl1_prod_dsc,
           sum(CASE WHEN is_curr THEN balance * exg_rate_val END) AS cu, sum(CASE WHEN is_curr THEN balance END) AS cc,
           sum(CASE WHEN NOT is_curr THEN balance * exg_rate_val END) AS pu, sum(CASE WHEN NOT is_curr THEN balance END) AS pc
    FROM rows GROUP BY uen, lvl1_prod_dsc
)
SELECT uen, lvl1_prod_dsc,
       CAST(cu AS DOUBLE) AS curr_bal_usd, CAST(cc AS DOUBLE) AS curr_bal_cad,
       CAST(pu AS DOUBLE) AS prev_bal_usd, CAST(pc AS DOUBLE) AS prev_bal_cad,
       CASE WHEN pu <> 0 THEN (CAST(cu AS DOUBLE) - CAST(pu AS DOUBLE)) / CAST(pu AS DOUBLE) END AS bal_yoy,
       DATE '2024-12-31' AS rpt_prd_end_dt
FROM agg
