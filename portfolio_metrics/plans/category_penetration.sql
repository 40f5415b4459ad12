-- Customers per period and level-1 category, and their share of the period's customers.
WITH src AS (SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM account_snapshots),
rows AS (SELECT d, lvl1_prod_dsc, uen FROM src WHERE d IS NOT NULL AND uen IS NOT NULL),
by_cat AS (SELECT d, lvl1_prod_dsc, count(DISTINCT uen) AS n FROM rows GROUP BY d, lvl1_prod_dsc),
by_period AS (SELECT d, count(DISTINCT uen) AS n_all FROM rows GROUP BY d)
SELECT c.d AS rpt_prd_end_dt, c.lvl1_prod_dsc, CAST(c.n AS BIGINT) AS n_customers,
       CAST(c.n AS DOUBLE) / p.n_all AS share
FROM by_cat c JOIN by_period p ON c.d = p.d
