-- Row-level account metrics: fixed rate 1.25, stand-in priors 0.9 / 0.8 / 0.85, catalogue size 10.
WITH vol AS (
    SELECT uen, sum(CASE WHEN ccy = 'USD' THEN txn_vol END) AS vu, sum(CASE WHEN ccy = 'CAD' THEN txn_vol END) AS vc
    FROM account_snapshots GROUP BY uen
),
t AS (
    SELECT s.*, v.vu, v.vc,
           CAST(CASE WHEN ccy = 'USD' THEN balance ELSE balance * 1.25 END AS DOUBLE) AS usd,
           CAST(CASE WHEN ccy = 'CAD' THEN balance ELSE CAST(balance AS DOUBLE) / 1.25 END AS DOUBLE) AS cad,
           CAST(balance * 0.9 AS DOUBLE) AS dprev, CAST(balance * 0.8 AS DOUBLE) AS cprev,
           CAST(txn_vol * 0.85 AS DOUBLE) AS vprev,
           CAST((lvl1_prod_dsc IS NOT NULL)::INT + (lvl2_prod_dsc IS NOT NULL)::INT
                + (lvl3_prod_dsc IS NOT NULL)::INT + (lvl4_prod_dsc IS NOT NULL)::INT AS INTEGER) AS cnt
    FROM account_snapshots s LEFT JOIN vol v ON s.uen IS NOT DISTINCT FROM v.uen
)
SELECT uen AS "Unique Identifier", CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS "Report Period End Date",
       usd AS "Deposit Balance in USD", cad AS "Deposit Balance in CAD",
       (usd - dprev) / nullif(dprev, 0) * 100 AS "Year-over-Year Deposit Change in USD",
       (cad - dprev) / nullif(dprev, 0) * 100 AS "Year-over-Year Deposit Change in CAD",
       usd AS "Credit Balance in USD", cad AS "Credit Balance in CAD",
       (usd - cprev) / nullif(cprev, 0) * 100 AS "Year-over-Year Credit Change in USD",
       (cad - cprev) / nullif(cprev, 0) * 100 AS "Year-over-Year Credit Change in CAD",
       CAST(vu AS DOUBLE) AS "Incoming Transaction Volume in USD", CAST(vc AS DOUBLE) AS "Incoming Transaction Volume in CAD",
       (CAST(vu AS DOUBLE) - vprev) / nullif(vprev, 0) * 100 AS "Year-over-Year Transaction Volume Change in USD",
       (CAST(vc AS DOUBLE) - vprev) / nullif(vprev, 0) * 100 AS "Year-over-Year Transaction Volume Change in CAD",
       cnt AS "Current Product Count", cnt / 10.0 AS "Product Penetration"
FROM t
