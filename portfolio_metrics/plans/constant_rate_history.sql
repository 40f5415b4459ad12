-- Deposits and loans per customer and period, at the rates of the time and at those of 2024-12-31.
WITH src AS (SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM account_snapshots),
current AS (
    SELECT uen, d, lvl1_prod_dsc, CAST(balance AS DOUBLE) AS balance, coalesce(upper(trim(ccy)), 'CAD') AS ccy
    FROM src WHERE d IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY acct_id, d ORDER BY load_ts DESC) = 1
),
days AS (SELECT DISTINCT d FROM current UNION SELECT DATE '2024-12-31'),
rates AS (
    SELECT upper(trim(x.ccy)) AS ccy, days.d AS day,
           CAST(first(x.usd_per_unit ORDER BY x.rate_dt DESC, x.published_ts DESC, x.rate_id DESC) AS DOUBLE) AS rate
    FROM days JOIN exchange_rates x ON x.rate_dt <= days.d AND x.usd_per_unit > 0 AND upper(trim(x.ccy)) <> 'USD'
    GROUP BY 1, 2
    UNION ALL SELECT 'USD', d, 1.0 FROM days
),
priced AS (
    SELECT c.uen, c.d, c.lvl1_prod_dsc AS kind, c.balance * t.rate AS usd_then, c.balance * r.rate AS usd_restated
    FROM current c
    LEFT JOIN rates t ON t.ccy = c.ccy AND t.day = c.d
    LEFT JOIN rates r ON r.ccy = c.ccy AND r.day = DATE '2024-12-31'
),
sums AS (
    SELECT uen, d,
           sum(usd_then) FILTER (kind = 'deposits') AS dep_then, sum(usd_restated) FILTER (kind = 'deposits') AS dep_restated,
           sum(usd_then) FILTER (kind = 'loans') AS crd_then, sum(usd_restated) FILTER (kind = 'loans') AS crd_restated
    FROM priced GROUP BY uen, d
)
SELECT s.uen, s.d AS rpt_prd_end_dt,
       dep_then AS dep_usd_then, dep_restated AS dep_usd_restated,
       dep_then / t.rate AS dep_cad_then, dep_restated / r.rate AS dep_cad_restated,
       crd_then AS crd_usd_then, crd_restated AS crd_usd_restated,
       crd_then / t.rate AS crd_cad_then, crd_restated / r.rate AS crd_cad_restated
FROM sums s
LEFT JOIN rates t ON t.ccy = 'CAD' AND t.day = s.d
LEFT JOIN rates r ON r.ccy = 'CAD' AND r.day = DATE '2024-12-31'
