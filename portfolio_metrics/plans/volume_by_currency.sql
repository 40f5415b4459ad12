-- Incoming volume by account currency, December 2024 against December 2023, per customer.
WITH src AS (SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM account_snapshots),
rows AS (SELECT *, d >= DATE '2024-12-01' AS is_curr FROM src
         WHERE (d >= DATE '2024-12-01' AND d < DATE '2025-01-01') OR (d >= DATE '2023-12-01' AND d < DATE '2024-01-01')),
agg AS (
    SELECT uen,
           sum(CASE WHEN is_curr AND ccy = 'USD' THEN txn_vol END) AS cu,
           sum(CASE WHEN is_curr AND ccy = 'CAD' THEN txn_vol END) AS cc,
           sum(CASE WHEN NOT is_curr AND ccy = 'USD' THEN txn_vol END) AS pu,
           sum(CASE WHEN NOT is_curr AND ccy = 'CAD' THEN txn_vol END) AS pc
    FROM rows GROUP BY uen
)
SELECT uen,
       CAST(cu AS DOUBLE) AS inc_txn_vol_curr_usd, CAST(cc AS DOUBLE) AS inc_txn_vol_curr_cad,
       CAST(pu AS DOUBLE) AS inc_txn_vol_prev_usd, CAST(pc AS DOUBLE) AS inc_txn_vol_prev_cad,
       CASE WHEN pu <> 0 THEN (CAST(cu AS DOUBLE) - CAST(pu AS DOUBLE)) / CAST(pu AS DOUBLE) * 100 END AS inc_txn_vol_yoy_change_usd,
       CASE WHEN pc <> 0 THEN (CAST(cc AS DOUBLE) - CAST(pc AS DOUBLE)) / CAST(pc AS DOUBLE) * 100 END AS inc_txn_vol_yoy_change_cad
FROM agg
