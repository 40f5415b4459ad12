-- Overdrawn deposit accounts per customer and strict period date, on each account's latest load.
WITH src AS (SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM account_snapshots),
latest AS (
    SELECT acct_id, d,
           first(uen ORDER BY load_ts DESC) AS uen,
           first(lvl1_prod_dsc ORDER BY load_ts DESC) AS lvl1_prod_dsc,
           first(balance ORDER BY load_ts DESC) AS balance,
           first(exg_rate_val ORDER BY load_ts DESC) AS exg_rate_val
    FROM src WHERE d IS NOT NULL
    GROUP BY acct_id, d
)
SELECT uen, d AS rpt_prd_end_dt, CAST(count(DISTINCT acct_id) AS BIGINT) AS n_overdrawn_accounts,
       CAST(-sum(balance) AS DOUBLE) AS overdrawn_cad, CAST(-sum(balance * exg_rate_val) AS DOUBLE) AS overdrawn_usd
FROM latest
WHERE lvl1_prod_dsc = 'deposits' AND balance < 0
GROUP BY uen, d
