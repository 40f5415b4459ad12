-- December 2024 non-revolving balances per customer, converted by each row's currency code.
WITH src AS (SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM account_snapshots),
cur AS (
    SELECT *,
           contains(lvl1_prod_dsc, 'deposits') AND NOT contains(lower(lvl2_prod_dsc), 'revolving') AS is_dep,
           contains(lvl1_prod_dsc, 'loans') AND NOT contains(lower(lvl2_prod_dsc), 'revolving') AS is_loan,
           CASE WHEN ccy = 'USD' THEN CAST(balance AS DOUBLE)
                WHEN ccy = 'CAD' THEN CAST(balance * exg_rate_val AS DOUBLE) END AS usd,
           CASE WHEN ccy = 'CAD' THEN CAST(balance AS DOUBLE)
                WHEN ccy = 'USD' AND exg_rate_val <> 0 THEN CAST(balance AS DOUBLE) / CAST(exg_rate_val AS DOUBLE) END AS cad
    FROM src WHERE d >= DATE '2024-12-01' AND d < DATE '2025-01-01'
)
SELECT uen,
       sum(CASE WHEN is_dep THEN usd END) AS curr_dep_bal_usd,
       sum(CASE WHEN is_dep THEN cad END) AS curr_dep_bal_cad,
       sum(CASE WHEN is_loan THEN usd END) AS curr_crd_bal_usd,
       sum(CASE WHEN is_loan THEN cad END) AS curr_crd_bal_cad
FROM cur GROUP BY uen
