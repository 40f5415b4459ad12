-- One row per account and strict period date: the row with the latest load.
WITH src AS (SELECT *, CASE WHEN regexp_full_match(rpt_prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rpt_prd_end_dt AS DATE) END AS d FROM account_snapshots)
SELECT acct_id, d AS rpt_prd_end_dt, first(uen ORDER BY load_ts DESC) AS uen, first(prod_cd ORDER BY load_ts DESC) AS prod_cd,
       first(ccy ORDER BY load_ts DESC) AS ccy, CAST(first(balance ORDER BY load_ts DESC) AS DOUBLE) AS balance,
       CAST(first(exg_rate_val ORDER BY load_ts DESC) AS DOUBLE) AS exg_rate_val, max(load_ts) AS load_ts
FROM src WHERE d IS NOT NULL
GROUP BY acct_id, d
